"""Find license texts and notices in documents by the places of their rarest words.

Each known license text is a template with key phrases that must stand in it. All
documents tell how rare the templates' words are. For each template the rarest of its
words are indexed with their places. Of each document, only indexed words are looked up. A
word at place 50 that stands at place 3 of a template says that the template may begin at
47; where several words say the same, the template is a candidate, and it counts if one of
its key phrases stands just there. Other words may differ, such as names and years.

License names on their own are short phrases, found the same way by their rarest word.

Everything is DataFrame expressions. Documents are read twice: once to count words, which
gives one row for each word of the templates, and once to look words up. What is shuffled
are the places of indexed words, for each distinct text once.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands between words: ASCII characters other than letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: License names that are labels wherever they stand.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


@dataclass(frozen=True)
class Template:
    """A license text or notice; one of the key phrases must stand at its place in it."""

    label: str
    text: str
    keys: tuple[str, ...]


#: How common licenses are declared, and how their texts begin.
TEMPLATES = (
    Template("mit", "Released under the MIT License", ("mit license",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
        ("permission is hereby granted free of charge", "deal in the software without restriction"),
    ),
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0", ("apache license version 2 0",)),
    Template("apache-2.0", "Apache License Version 2.0, January 2004", ("apache license version 2 0",)),
    Template("gpl-3.0", "This work is licensed under the GNU General Public License, version 3", ("general public license version 3",)),
    Template("gpl-2.0", "This work is licensed under the GNU General Public License, version 2", ("general public license version 2",)),
    Template(
        "gpl-3.0",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
        "Free Software Foundation, either version 3 of the License, or (at your option) any later version",
        ("either version 3 of the license",),
    ),
    Template(
        "gpl-2.0",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
        "Free Software Foundation; either version 2 of the License, or (at your option) any later version",
        ("either version 2 of the license",),
    ),
    Template("cc-by-4.0", "Licensed under CC BY 4.0", ("cc by 4 0",)),
    Template("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", ("cc by sa 4 0",)),
    Template("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", ("cc by nc 4 0",)),
    Template(
        "cc-by-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        ("creative commons attribution 4 0 international",),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
        ("redistribution and use in source and binary forms",),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        ("for any purpose with or without fee",),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public license v 2 0",),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered software",),
    ),
)


def phrase_words(phrase: str) -> list[str]:
    """The words of a phrase, as ``document_words`` finds them."""
    return [word.lower() for word in re.split(BETWEEN, phrase) if word]


def document_words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; a null text has none."""
    # These two are the only other characters whose lower case holds an ASCII letter.
    kept = F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ")), F.lit("İ"), F.lit("ĸ"))
    return F.array_remove(F.split(F.lower(kept), BETWEEN), "")


def word_rarity(docs: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """How rare each word of ``vocabulary`` is among all documents, as inverse document frequency."""
    known = F.array_intersect(F.array(*map(F.lit, vocabulary)), document_words(F.col("text")))
    # The empty word stands for every document.
    counts = docs.select(F.explode(F.array_append(known, F.lit(""))).alias("word")).groupBy("word").count().collect()
    n = {row["word"]: row["count"] for row in counts}
    return {word: math.log((n.get("", 0) + 1) / (n.get(word, 0) + 0.5)) for word in vocabulary}


def _stands(words: Column, phrase: list[str], at: Column) -> Column:
    """Whether the words of a phrase follow each other from a place on."""
    same = F.lit(True)
    for i, word in enumerate(phrase):
        same = same & F.coalesce(F.get(words, at + i) == word, F.lit(False))
    return (at >= 0) & same


def _rarest(words: list[str], rarity: dict[str, float]) -> int:
    return max(range(len(words)), key=lambda i: (rarity[words[i]], -i))


def looked_up(docs: DataFrame, words: list[str], phrases: list[list[str]], rarity: dict[str, float]) -> DataFrame:
    """``(doc_id, version, n_words, hits)``: where ``words`` stand in each document.

    Hits are structs of the place ``at``, the ``word``, and ``phrases``: the numbers of the
    phrases whose rarest word this is and that stand here in full. ``version`` is a hash
    of the text.
    """
    by_word: dict[str, list[Column]] = {}

    def described(words_of: Column, at: Column) -> Column:
        word = F.get(words_of, at)
        by_word.clear()
        for number, phrase in enumerate(phrases):
            rarest = _rarest(phrase, rarity)
            found = F.when(_stands(words_of, phrase, at - rarest), F.lit(number))
            by_word.setdefault(phrase[rarest], []).append(found)
        standing = F.array().cast("array<int>")
        for anchor, found in by_word.items():
            standing = F.when(word == anchor, F.array_compact(F.array(*found))).otherwise(standing)
        return F.struct(at.alias("at"), word.alias("word"), standing.alias("phrases"))

    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda at: F.get("words", at).isin(words))
    hits = F.when(F.arrays_overlap("words", F.array(*map(F.lit, words))), F.transform(places, lambda at: described(F.col("words"), at)))
    return docs.select("doc_id", F.xxhash64("text").alias("version"), document_words(F.col("text")).alias("words")).select(
        "doc_id", "version", F.size("words").cast("bigint").alias("n_words"), hits.alias("hits")
    )


def find_licenses(
    docs: DataFrame,
    templates: tuple[Template, ...] = TEMPLATES,
    names: dict[str, str] = NAMES,
    indexed: int = 8,
    agreeing: float = 0.7,
) -> DataFrame:
    """One row for each document: which licenses it names, declares or contains.

    ``n_words``; ``n_base``, the places where one of ``names`` stands, and the first and the
    last of them as word numbers from 0 (null if none); ``base_labels`` for these;
    ``labels``, with those of the templates found; and ``score``, the share of its best
    template that was found, by rarity, but half for a name alone, and 0 without a license.
    Labels are distinct, sorted and joined by commas.

    The ``indexed`` rarest words of each template are looked up. A template is found if words
    with a share of ``agreeing`` of their rarity stand at their places, and one of its key
    phrases does. Null and empty texts have no words. All rows are kept, repeated ones and those
    without ``doc_id`` too. Needs a checkpoint folder.
    """
    spark = docs.sparkSession
    texts = [phrase_words(template.text) for template in templates]
    named = [phrase_words(name) for name in names]
    rarity = word_rarity(docs, sorted({word for words in [*texts, *named] for word in words}))

    phrases, postings, keys = list(named), [], []
    for number, (template, words) in enumerate(zip(templates, texts)):
        chosen = sorted(set(words), key=lambda word: (-rarity[word], word))[:indexed]
        places = [(at, word) for at, word in enumerate(words) if word in chosen]
        whole = sum(rarity[word] for _, word in places)
        postings += [(word, number, at, rarity[word] / whole) for at, word in places]
        for key in map(phrase_words, template.keys):
            starts = [i for i in range(len(words)) if words[i : i + len(key)] == key]
            keys += [(len(phrases), number, start + _rarest(key, rarity)) for start in starts]
            phrases.append(key)
    index = spark.createDataFrame(postings, "word string, template int, place int, share double")
    at_key = spark.createDataFrame(keys, "phrase int, template int, place int")

    words = sorted({word for word, *_ in postings} | {phrase[_rarest(phrase, rarity)] for phrase in phrases})
    scanned = looked_up(docs, words, phrases, rarity).checkpoint()
    # Copies of a text are one text from here on.
    hits = scanned.filter(F.size("hits") > 0).select("version", F.explode("hits").alias("hit")).select("version", "hit.*").distinct()

    begins = (F.col("at") - F.col("place")).alias("begins")
    verified = hits.select("version", "at", F.explode("phrases").alias("phrase")).join(F.broadcast(at_key), "phrase")
    supported = (
        hits.join(F.broadcast(index), "word")
        .select("version", "template", begins, "share", F.lit(False).alias("key"))
        .union(verified.select("version", "template", begins, F.lit(0.0), F.lit(True)))
        .groupBy("version", "template", "begins")
        .agg(F.sum("share").alias("share"), F.max("key").alias("key"))
        .filter(F.col("key") & (F.col("share") >= agreeing))
    )
    label_of = F.element_at(F.array(*[F.lit(t.label) for t in templates]), F.col("template") + 1)
    nothing = F.lit(None).cast("bigint")
    found = supported.select("version", nothing.alias("at"), F.lit(None).cast("string").alias("base"), label_of.alias("label"), "share")

    name_of = F.element_at(F.array(*map(F.lit, names.values())), F.col("phrase") + 1)
    starts = F.element_at(F.array(*[F.lit(_rarest(name, rarity)) for name in named]), F.col("phrase") + 1)
    standing = hits.select("version", "at", F.explode("phrases").alias("phrase")).filter(F.col("phrase") < len(named))
    bases = standing.select("version", (F.col("at") - starts).cast("bigint"), name_of, name_of, F.lit(0.5))

    def listed(label: str) -> Column:
        return F.array_join(F.array_sort(F.collect_set(label)), ",").alias(f"{label}_labels")

    licenses = (
        bases.union(found)
        .toDF("version", "at", "base", "label", "share")
        .groupBy("version")
        .agg(F.count("at").alias("n_base"), F.min("at").alias("first_word"), F.max("at").alias("last_word"), listed("base"), listed("label"), F.max("share").alias("score"))
    )
    # Stored, so that a join can split a text that very many documents have.
    return scanned.drop("hits").join(licenses.checkpoint(), "version", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("label_labels", F.lit("")).alias("labels"),
        F.round(F.coalesce("score", F.lit(0.0)), 6).alias("score"),
    )

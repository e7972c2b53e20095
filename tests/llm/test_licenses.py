"""License scans against plain searches for names, and with changed, cut and scattered texts."""

import re

from pyspark.sql import functions as F

from agora.llm import licenses

GRANT = licenses.TEMPLATES[1].text


def named(text):
    """Word count and ``(place, label)`` of every license name, by going through all words."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = []
    for name, label in licenses.NAMES.items():
        phrase = name.split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
    return len(words), places


def test_names_and_templates(spark):
    texts = {
        1: "nothing to see here, by the way",
        2: "Released under the MIT License.",
        3: f"# Copyright 2020\n\n{GRANT.upper()}, subject to the following",
        4: "See the Apache-License; the apache\nlicense; GNU General Public License. mit license mit license",
        5: None,
        6: "",
        7: "This work is licensed under the GNU General Public License, version 3.",
        8: "This work is licensed under the GNU General Public License, version 9.",
        9: " ".join(sorted(GRANT.split())),  # the same words in another order
        10: "Licensed under CC BY-NC 4.0.",
        11: "MIT LİCENSE and mit license and Apache Licenses, cc bye",  # look-alikes only
        12: "license " * 50 + "gnu general public",
        13: "Permission is hereby granted, free of charge, to any school obtaining a copy of this fine software and associated files",
    }
    rows = [*texts.items(), (2, texts[2]), (None, texts[2]), (2, texts[1])]
    rows += [(100 + i, f"a quiet river {i} ran under the bridge of stone") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("score", F.lit("x")).withColumn("version", F.lit(1))
    got = licenses.find_licenses(docs).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got if r.doc_id != 2}
    for i, text in texts.items():
        if i == 2:
            continue
        n_words, places = named(text)
        row = by_id[i]
        assert (row.n_words, row.n_base, row.base_labels) == (n_words, len(places), ",".join(sorted({label for _, label in places})))
        starts = [at for at, _ in places] or [None]
        assert (row.first_word, row.last_word) == (min(starts), max(starts))
        assert {label for _, label in places} <= set(row.labels.split(",")) and 0 <= row.score <= 1
    labels = {i: row.labels for i, row in by_id.items()}
    assert {i: found for i, found in labels.items() if found} == {
        None: "mit",
        3: "mit",
        4: "apache,gpl,mit",
        7: "gpl,gpl-3.0",
        8: "gpl",
        10: "cc-by,cc-by-nc-4.0",
        11: "mit",
    }
    assert by_id[3].score == by_id[7].score == 1 and by_id[8].score == 0.5
    assert sorted(r.labels for r in got if r.doc_id == 2) == ["", "mit", "mit"]
    assert licenses.find_licenses(docs.limit(0)).count() == 0

"""Classifiers on held-out texts, rules against direct counts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from agora.llm import language, line_quality, line_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def direct_measures(text):
    words = WORD.findall(text or "")
    filled = [line for line in (text or "").split("\n") if WORD.search(line)]
    passages = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times, covered = Counter(passages), set()
    for i, passage in enumerate(passages):
        if times[passage] > 1:
            covered.update(range(i, i + 8))
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(filled) - len(set(filled)), len(covered)


def test_text_measures(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\n ", "é😀 # *\x0b|\x0c<>", "a\n a\na\n\n\na", "same " * 30, "one two three four five six seven eight " * 2]
    texts += ["".join(rng.choice("abc") + rng.choice(" \n\t") for _ in range(rng.randint(0, 120))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in line_rules.text_measures(docs).collect():
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == direct_measures(row.text)


def distinct_words(n, start):
    return " ".join(f"w{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}{'uvwxyzabcd'[i // 100 % 10]}x{'y' * (start % 97)}{start}" for i in range(n))


def test_common_lines_of_a_host_are_taken_out(spark):
    menu = "home  news 12 contact about imprint and a few more words for the menu of it"
    bare = "unrelated words here"
    rows = [(i, f"{distinct_words(25, i)}\n{menu.replace('12', str(i))}", "busy") for i in range(60)]
    rows += [(100, f"{menu}\n{distinct_words(12, 100)}", "busy"), (101, f"{menu.upper()}\n{bare}", "busy")]
    rows += [(200, f"{menu}\n{distinct_words(12, 200)}", "calm"), (201, None, "calm"), (202, distinct_words(30, 202), None)]
    rows += [(None, distinct_words(30, 300), "busy"), (202, distinct_words(30, 202), None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumn("host", F.lit(1))
    got = {r.doc_id: r for r in line_rules.judge(docs.drop("host")).collect()}
    assert len(got) == len(rows) - 1
    assert all(got[i].n_common_words == len(menu.split()) and got[i].kept for i in range(60))
    assert not got[100].base_failed and not got[100].kept  # twelve words are left
    assert not got[101].kept
    assert got[200].n_common_words == 0 and got[200].kept  # the other host has it once
    assert got[201].base_failed and got[202].kept and got[None].kept
    assert line_rules.judge(docs.drop("host").limit(0)).count() == 0


def prose(rng, n):
    return "\n".join(" ".join(rng.choice(["the", "river", "was", "calm", "and", "we", "walked"]) for _ in range(rng.randint(4, 15))) + "." for _ in range(n))


def junk(rng, n):
    return "\n".join(" ".join(rng.choice(["BUY!!", "NOW!!", "$$$", "||", "CLICK"]) for _ in range(rng.randint(4, 15))) for _ in range(n))


def test_line_classifier_on_held_out_texts(spark):
    """Junk and prose are made up for the test; a third is never shown to the model."""
    rng = random.Random(4)
    rows = [(i, (prose if i % 2 else junk)(rng, rng.randint(1, 12)), i % 2) for i in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, q, 0) for i, _, q in rows] + [(900, None, 0), (None, 1, 0)], "doc_id bigint, quality int, toxic int")
    model = line_quality.learn(docs, labels.filter("doc_id % 3 != 1"))
    scores = {r.doc_id: r.score for r in docs.select("doc_id", line_quality.score_column("text", model).alias("score")).collect()}
    held_out = [(scores[i] >= 0.5) == q for i, _, q in rows if i % 3 == 1]
    assert np.mean(held_out) > 0.97
    assert scores[900] == scores[901] and all(0 <= s <= 1 for s in scores.values())
    assert line_quality.learn(docs, labels.limit(0)) is None
    empty = docs.limit(0)
    assert empty.select(line_quality.score_column("text", line_quality.learn(empty, labels))).count() == 0


def test_the_end_of_a_long_text_teaches_too(spark):
    """Bad texts are made up: long prose that only ends in junk."""
    rng = random.Random(8)
    rows = [(i, prose(rng, 90) + ("\n" + junk(rng, 40) if i % 2 else ""), 1 - i % 2) for i in range(120)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id bigint, quality int")
    model = line_quality.learn(docs, labels)
    lines = line_quality.line_features(pa.array([prose(rng, 150) + "\n" + junk(rng, 60)]))
    scores = model.line_scores(lines)
    assert scores[:150].mean() > scores[150:].mean() + 0.3
    # No sample of lines: texts that do not fit the bound are left out whole.
    assert line_quality.learn(docs, labels, lines=50) is None


def test_a_million_short_lines():
    lines = line_quality.line_features(pa.array(["a b\n" * 1_000_000, "a b\n" * 3]))
    rng = np.random.default_rng(2)
    model = line_quality.LineModel(rng.normal(size=lines.features().shape[1]), rng.normal(size=(2, 2)))
    scores = model.line_scores(lines)
    assert scores[500_000] == pytest.approx(scores[400_000]) and scores[0] == pytest.approx(scores[1_000_001], abs=0.05)


def test_marginals_match_all_labellings():
    """Forward-backward against the sum over every way to label a text's lines."""
    rng = np.random.default_rng(1)
    texts = pa.array(["a b\nC D!!\n\n| |", "one", None, "x\ny\nz"])
    lines = line_quality.line_features(texts)
    model = line_quality.LineModel(rng.normal(size=lines.features().shape[1]), rng.normal(size=(2, 2)))
    odds = lines.features() @ model.weights
    assert lines.odds(model.weights) == pytest.approx(odds)
    got = model.line_scores(lines)
    assert np.diff(lines.first).tolist() == [4, 1, 1, 3]
    for start, end in zip(lines.first, lines.first[1:]):
        total, good = 0.0, np.zeros(end - start)
        for code in range(2 ** (end - start)):
            labels = np.array([code >> i & 1 for i in range(end - start)])
            weight = np.exp((labels * odds[start:end]).sum() + sum(model.tie[a, b] for a, b in zip(labels, labels[1:])))
            total, good = total + weight, good + weight * labels
        assert got[start:end] == pytest.approx(good / total)


def test_rare_languages_are_learned(spark):
    rare = [f"l{i}" for i in range(8)]
    docs = spark.range(60_000).select(F.concat(F.lit("the "), "id").alias("text"), F.lit("en").alias("lang"))
    docs = docs.union(spark.createDataFrame([(f"only text in {x}", x) for x in rare], "text string, lang string"))
    assert language.learn(docs).languages == ("en", *rare)


def test_language(spark):
    rng = random.Random(6)
    words = {"en": "the and was with from water", "de": "der und war mit von wasser", "fr": "le et était avec de l'eau"}
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=rng.randint(3, 40))), lang) for i in range(300) for lang in [rng.choice([*words])]]
    rows += [(900, None, "en"), (901, " 12 ?! ", "de"), (902, "", None), (903, "THE WATER", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.learn(docs.filter("doc_id % 5 != 0 and doc_id < 900"))
    assert model.languages == ("de", "en", "fr")
    got = {r.doc_id: r.found for r in docs.select("doc_id", language.identify_column("text", model).alias("found")).collect()}
    held_out = [got[i].lang == lang for i, _, lang in rows if i % 5 == 0 and i < 900]
    assert np.mean(held_out) > 0.95
    assert [(got[i].lang, got[i].score) for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert got[903].lang == "en" and all(0 <= f.score <= 1 for f in got.values())
    unknowing = language.learn(docs.limit(0))
    assert {r.found.lang for r in docs.select(language.identify_column("text", unknowing).alias("found")).collect()} == {"und"}


def test_language_scores_equal_direct_sums(spark, monkeypatch):
    """Every n-gram counted by itself, with texts longer than what is held at once."""
    rng = random.Random(9)
    texts = ["".join(rng.choices("ab cdé", k=n)) + "x" for n in (1, 2, 9, 500, 3000)]
    docs = spark.createDataFrame([(t, lang) for t in texts for lang in ("p", "q")] + [("abc de", "p")], "text string, lang string")
    model = language.learn(docs)
    counts = {"p": Counter(), "q": Counter()}

    def grams(text):
        padded = f" {' '.join(text.lower().split())} "
        return [padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)]

    for row in docs.collect():
        counts[row.lang].update(grams(row.text))
    total = {lang: sum(c.values()) + 0.5 * language.BUCKETS for lang, c in counts.items()}
    monkeypatch.setattr(language, "SLICE", 700)
    found = language._identified(pa.array(texts), model).to_pylist()
    for text, got in zip(texts, found):
        odds = {lang: sum(np.log((counts[lang][g] + 0.5) / total[lang]) for g in grams(text)) for lang in counts}
        best = max(odds, key=odds.get)
        assert got["lang"] == best
        assert got["score"] == pytest.approx(1 / sum(np.exp(o - odds[best]) for o in odds.values()), rel=1e-2)

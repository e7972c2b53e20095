"""Periodic runs against trying every period at every word."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from agora.llm import periodic


def direct(words, shortest):
    """``(start, end, period)`` of every run."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i > start and i + period - start >= max(shortest, 2 * period):
                found.setdefault((start, i + period), period)
            i += 1
    return sorted((start, end, period) for (start, end), period in found.items())


def left_over(words, runs):
    return [word for i, word in enumerate(words) if not any(start + period <= i < end for start, end, period in runs)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=12), st.integers(1, 90), st.dictionaries(st.integers(0, 89), st.integers(0, 3), max_size=3), st.integers(2, 16))
def test_every_run_is_found(period, length, changes, shortest):
    words = np.resize(period, length)
    for at, word in changes.items():
        words[at % length] = word
    found = periodic.find_runs(np.r_[words, 99], shortest)
    assert list(zip(*(f.tolist() for f in found))) == direct(words.tolist(), shortest)


def test_blocks_are_asked_in_parts(monkeypatch):
    words = np.resize(np.random.default_rng(1).integers(0, 50, 70), 1000)
    monkeypatch.setattr(periodic, "SPAN", 16)
    start, end, period = periodic.find_runs(np.r_[words, 99])
    assert (0, 1000, 70) in zip(start, end, period)


def test_documents(spark):
    rng = np.random.default_rng(3)
    prose = [f"w{i}" for i in rng.integers(0, 400, 300)]
    texts = {
        1: " ".join(prose),
        2: "ha " * 40,
        3: "\n" + " \t".join(["so"] + ["é", "ü", "日本"] * 5 + ["end"]) + "\n",
        4: None,
        5: "",
        6: " \n ",
        7: " ".join((prose[:50] * 4)[:170] + ["a", "b"] * 9 + prose),
        8: "one two three four five six one two three four five",  # a word short of two periods
    }
    rows = [*texts.items(), (None, texts[2]), (2, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("runs", F.lit(1)).withColumn("n", F.lit("kept"))
    got = periodic.collapse_runs(docs).collect()
    assert len(got) == len(rows) and got[0].n == "kept"
    for row in got:
        words = (row.text or "").split()
        runs = direct(words, 12)
        assert [(r.start, r.start + r.length, r.period) for r in row.runs] == runs
        assert row.collapsed == " ".join(left_over(words, runs))
    assert periodic.collapse_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("words", [["so"], ["a", "b", "c"]])
def test_a_very_long_text(spark, words):
    n = 2_000_001
    docs = spark.createDataFrame([(1, " ".join((words * n)[:n]))], "doc_id bigint, text string")
    row = periodic.collapse_runs(docs).first()
    assert [tuple(r) for r in row.runs] == [(0, n, len(words))] and row.collapsed == " ".join(words)

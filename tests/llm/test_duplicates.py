"""Near-duplicates, repeated line runs and repeated passages against direct searches."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from agora.llm import line_runs, repeats, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def direct_fingerprint(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def direct_groups(values, radius):
    """Smallest position that links within the radius lead to."""
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i in range(len(values)):
            for j in range(len(values)):
                if (values[i] ^ values[j]).bit_count() <= radius and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_fingerprints():
    for text in [None, "", " \n\t", "One", "one two", "ONE two\x0bthree É é", "a b c d e f g " * 40, "x y z w v"]:
        assert simhash.fingerprint(text) == direct_fingerprint(text)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_some_mask_leaves_out_any_few_bits(radius):
    masks = simhash.covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    rng = random.Random(1)
    for _ in range(3000):
        bits = sum(1 << b for b in rng.sample(range(64), radius))
        assert any(not mask & bits for mask in masks)


@pytest.mark.parametrize("compared", [simhash.COMPARED, 4])
def test_links_join_what_is_near(spark, monkeypatch, compared):
    """The same groups whether a bucket is compared pair by pair or looked up."""
    monkeypatch.setattr(simhash, "COMPARED", compared)
    rng = random.Random(compared)
    centres = [rng.getrandbits(64) for _ in range(6)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for c in centres for _ in range(40)}
    values = sorted(values)
    wanted = direct_groups(values, 2)
    frame = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fingerprint bigint")
    label = list(range(len(values)))
    place = {v: i for i, v in enumerate(values)}
    links = [(place[r.src % (1 << 64)], place[r.dst % (1 << 64)]) for r in simhash.linked_fingerprints(frame).collect()]
    assert all((values[a] ^ values[b]).bit_count() < 64 and wanted[a] == wanted[b] for a, b in links)
    for _ in values:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert label == wanted


def test_near_duplicate_groups(spark):
    rng = random.Random(5)
    long = [rng.choice("abcdefgh") + str(rng.randint(0, 999)) for _ in range(900)]
    texts = [None, "", "two words", "Two WORDS", " ".join(long), "\n".join(long), " ".join([*long[:-1], "other"]), "all else is new here"]
    rows = [(10 - i, t, "kept out") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id bigint, text string, component_id string")
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows) + 1
    prints = [direct_fingerprint(t) for t in texts]
    groups = direct_groups(prints, 2)
    for row in got:
        i = 10 - row.doc_id
        assert row.fingerprint % (1 << 64) == prints[i]
        assert row.component_id == min(10 - j for j in range(len(rows)) if groups[j] == groups[i])
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def direct_runs(texts, shortest):
    """Texts without line runs whose beginning stands earlier, by id and place."""
    first, gone = {}, {i: set() for i in texts}
    for i in sorted(texts):
        filled = [(n, line) for n, line in enumerate((texts[i] or "").split("\n")) if line.strip(" ")]
        for at in range(len(filled) - shortest + 1):
            key = tuple(line for _, line in filled[at : at + shortest])
            doc, place = first.setdefault(key, (i, at))
            if doc != i or at - place >= shortest:
                gone[i].update(range(filled[at][0], filled[at + shortest - 1][0] + 1))
    return {i: None if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if n not in gone[i]) for i, t in texts.items()}


@pytest.mark.parametrize("doublings", [0, 1, 2])
def test_repeated_line_runs(spark, doublings):
    rng = random.Random(doublings)
    runs = [[f"line {rng.randint(0, 30)}" for _ in range(rng.randint(3, 9))] for _ in range(5)]
    texts = {i: "\n".join(x for _ in range(rng.randint(0, 5)) for x in [*rng.choice(runs), *[""] * rng.randint(0, 1)]) for i in range(30)}
    texts |= {40: None, 41: "", 42: "\n\n\n\n\n", 43: "\n".join(["same"] * 25), 44: "\n".join(["same"] * 3)}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id bigint, text string, line string")
    got = line_runs.drop_repeated_runs(docs, doublings)
    wanted = direct_runs(texts, 1 << doublings)
    assert got.columns == ["doc_id", "text", "line", "n_lines", "n_removed"]
    for row in got.collect():
        before = [] if texts[row.doc_id] is None else texts[row.doc_id].split("\n")
        assert row.text == wanted[row.doc_id], row.doc_id
        assert row.n_lines == len(before)
    assert got.count() == len(texts)


def direct_long_runs(texts, lines, chars):
    """Texts without any repeated run, of whatever length, that has enough lines or characters."""
    first, gone = {}, {i: set() for i in texts}
    for i in sorted(texts):
        filled = [(n, line) for n, line in enumerate(texts[i].split("\n")) if line.strip(" ")]
        for at in range(len(filled)):
            for end in range(at + 1, len(filled) + 1):
                key = tuple(line for _, line in filled[at:end])
                if len(key) < lines and sum(map(len, key)) < chars:
                    continue
                doc, place = first.setdefault(key, (i, at))
                if doc != i or at - place >= len(key):
                    gone[i].update(range(filled[at][0], filled[end - 1][0] + 1))
    return {i: "\n".join(x for n, x in enumerate(t.split("\n")) if n not in gone[i]) for i, t in texts.items()}


@pytest.mark.parametrize("doublings", [1, 2, 3])
def test_long_runs_of_few_lines(spark, doublings):
    rng = random.Random(doublings)
    stock = [f"{i} " + "x" * rng.choice([0, 3, 8, 15, 40]) for i in range(25)]
    runs = [[rng.choice(stock) for _ in range(rng.randint(1, 6))] for _ in range(12)]
    texts = {i: "\n".join(x for _ in range(rng.randint(1, 5)) for x in [*rng.choice(runs), *[""] * rng.randint(0, 1)]) for i in range(60)}
    texts |= {70: "a long line " * 9, 71: "a long line " * 9, 72: "short", 73: "short"}
    got = line_runs.drop_repeated_runs(spark.createDataFrame([*texts.items()], "doc_id bigint, text string"), doublings, chars=30)
    wanted = direct_long_runs(texts, 1 << doublings, 30)
    assert {r.doc_id: r.text for r in got.collect()} == wanted
    assert wanted[71] == "" and wanted[73] == "short"


def test_line_runs_of_odd_rows(spark):
    text = "a\nb\nc\nd\ne"
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, "x\n" + text)], "doc_id bigint, text string")
    got = sorted(((r.doc_id or 0, r.text, r.n_removed) for r in line_runs.drop_repeated_runs(docs).collect()), key=str)
    assert got == [(0, text, 0), (1, text, 0), (1, text, 0), (2, "x", 5)]
    assert line_runs.drop_repeated_runs(docs.limit(0)).count() == 0


def direct_passages(texts, window):
    first, left = {}, {}
    for i in sorted(texts):
        words = WORD.findall(texts[i] or "")
        for at in range(len(words) - window + 1):
            first.setdefault(tuple(words[at : at + window]), i)
    for i, text in texts.items():
        words, gone = WORD.findall(text or ""), set()
        for at in range(len(words) - window + 1):
            if first[tuple(words[at : at + window])] < i:
                gone.update(range(at, at + window))
        left[i] = (len(words), len(gone), [w for n, w in enumerate(words) if n not in gone])
    return left


@pytest.mark.parametrize("slice_bytes, window", [(1, 6), (700, 6), (1 << 20, 7)])
def test_repeated_passages(spark, monkeypatch, slice_bytes, window):
    """The same result whether copies are read together or apart."""
    monkeypatch.setattr(repeats, "SLICE_BYTES", slice_bytes)
    rng = random.Random(window)
    stock = [[rng.choice("abcde") + "é" * rng.randint(0, 1) for _ in range(rng.randint(4, 20))] for _ in range(8)]
    gaps = [" ", "\n", " \t ", " "]
    texts = {
        i: "".join(w + rng.choice(gaps) for _ in range(rng.randint(0, 6)) for w in [*rng.choice(stock), str(rng.random())])
        for i in rng.sample(range(1000), 40)
    }
    texts |= {2000: None, 2001: "", 2002: "z " * 200, 2003: "z " * 30, 2004: " z" * 5}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id bigint, text string, slot int").repartition(5)
    got = repeats.drop_repeats(docs.checkpoint(), window, slots=3).collect()
    wanted = direct_passages(texts, window)
    assert len(got) == len(texts)
    for row in got:
        n_words, n_removed, words = wanted[row.doc_id]
        assert (row.n_words, row.n_removed, WORD.findall(row.text or "")) == (n_words, n_removed, words)
        assert (row.text is None) == (texts[row.doc_id] is None)
        if not n_removed:
            assert row.text == texts[row.doc_id]


def test_passages_of_odd_rows(spark):
    text = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (4, "new " + text)], "doc_id bigint, text string")
    got = sorted(((r.doc_id or 0, r.n_removed, r.text) for r in repeats.drop_repeats(docs).collect()))
    assert got == [(0, 0, text), (3, 0, text), (3, 0, text), (4, 60, "new ")]
    assert repeats.drop_repeats(docs.limit(0)).count() == 0


def test_hashes_survive_packing():
    values = np.unique(np.random.default_rng(0).integers(0, 1 << 63, 1000).astype(np.uint64) * np.uint64(2))
    assert (repeats.from_bytes(repeats.to_bytes(values)) == values).all()
    assert len(repeats.from_bytes(repeats.to_bytes(values[:0]))) == 0


def test_very_long_line_runs(spark):
    """Runs of many more lines than are needed, repeated whole, in part and with a change."""
    passage = [f"verse {i}" for i in range(70)]
    texts = {
        1: ["start", *passage, "end"],
        2: [*passage, "other end"],
        3: ["x", *passage[5:41], "y", *passage[41:43], "z"],
        4: [*passage[:33], "changed", *passage[34:]],
        5: passage[60:] + passage[:20],
    }
    texts = {i: "\n".join(lines) for i, lines in texts.items()}
    docs = spark.createDataFrame([*texts.items()], "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in line_runs.drop_repeated_runs(docs).collect()}
    assert got == direct_runs(texts, 4)
    assert got[2] == "other end" and got[3] == "x\ny\nverse 41\nverse 42\nz" and got[4] == "changed" and got[5] == ""


def test_columns_named_like_counts(spark):
    names = ["spans", "n_lines", "n_removed", "n_words", "at", "rank", "slice", "found"]
    text = "\n".join(f"one of {i} lines that stand in both of the documents here" for i in range(9))
    docs = spark.createDataFrame([(1, text), (2, text)], "doc_id bigint, text string").select("*", *[F.lit("own").alias(n) for n in names])
    for cut, counts in ((line_runs.drop_repeated_runs, ("n_lines", "n_removed")), (repeats.drop_repeats, ("n_words", "n_removed"))):
        replaced = cut(docs).collect()
        assert sorted((r.doc_id, r.text, r[counts[1]] > 0, r.spans) for r in replaced) == [(1, text, False, "own"), (2, "", True, "own")]
        beside = cut(docs, counts=("before", "gone"))
        assert beside.columns == [*docs.columns, "before", "gone"] and {r[n] for r in beside.collect() for n in names} == {"own"}

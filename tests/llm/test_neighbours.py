"""Approximate neighbours against all inner products."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from agora.llm import neighbours


def direct(vectors, queries, k):
    usable = {i: v for i, v in vectors.items() if v and None not in v and all(map(math.isfinite, v)) and any(v)}
    found = {}
    for q in (i for i in queries if i in usable):
        scores = [(-float(np.dot(usable[q], v)), i) for i, v in usable.items() if i != q]
        found[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return found


@pytest.mark.parametrize("block", [neighbours.BLOCK, 50])
def test_recall_and_exact_scores(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK", block)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 24))
    vectors = {i: (centres[i % 12] + rng.normal(size=24) * 0.6).astype(np.float32).tolist() for i in range(1200)}
    vectors |= {2000 + i: vectors[40] for i in range(30)}  # one vector many times
    vectors |= {3000: None, 3020: [0.0] * 24, 3040: [math.nan] * 24, 3060: [None] * 24, 3080: [1.0], 3100: []}
    frame = spark.createDataFrame([*vectors.items(), (40, vectors[40]), (None, vectors[40])], "vec_id bigint, embedding array<float>")
    frame = frame.withColumn("bucket", F.lit("x"))
    rows = neighbours.nearest(frame, F.col("vec_id") % 20 == 0, k=10).collect()
    usable = {i: v for i, v in vectors.items() if i < 3000}
    wanted = direct(usable, [i for i in usable if i % 20 == 0], 10)
    got = {}
    for row in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(got[row.query_id])
        assert row.score == pytest.approx(np.dot(np.float64(vectors[row.query_id]), np.float64(vectors[row.vec_id])), abs=1e-12)
    assert got.keys() == wanted.keys() and all(len(g) == 10 for g in got.values())
    recall = np.mean([i in {j for j, _ in got[q]} for q in wanted for i, _ in wanted[q]])
    assert recall >= 0.9
    assert [i for i, _ in got[40]] == list(range(2000, 2010))  # ties go to the smaller id


def found_of_nearest(spark, vectors, k):
    """For each vector, the share of its true nearest that is found."""
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    got = {}
    for row in neighbours.nearest(frame, F.lit(True), k=k).collect():
        got.setdefault(row.query_id, set()).add(row.vec_id)
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    best = np.argsort(-scores, axis=1)[:, : min(k, len(vectors) - 1)]
    return np.array([np.mean([j in got.get(i, ()) for j in row]) for i, row in enumerate(best.tolist())])


def test_all_are_found_if_there_are_few(spark):
    vectors = np.random.default_rng(3).normal(size=(18, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[:3] *= [[1e-3], [5], [40]]
    assert (found_of_nearest(spark, vectors, 20) == 1).all()


def test_a_long_vector_hides_no_others(spark):
    vectors = np.random.default_rng(4).normal(size=(1000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[7] *= 10
    found = found_of_nearest(spark, vectors, 20)
    assert found.min() >= 0.3 and found.mean() >= 0.9


def test_few_and_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [9.0, 0.0])], "vec_id bigint, embedding array<double>")
    rows = neighbours.nearest(frame, F.col("vec_id") == 0, k=5, probes=81, directions=4, step=50.0).collect()
    assert [(r.rank, r.vec_id, r.score) for r in sorted(rows, key=lambda r: r.rank)] == [(1, 2, 9.0), (2, 1, 0.5)]
    assert neighbours.nearest(frame.limit(0), F.lit(True)).count() == 0

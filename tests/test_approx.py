"""Sketch-based aggregates stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from agora.functions import approx
from agora.operators import metrics
from agora.sources.tables import read_forum


@pytest.fixture(params=["sf0.01", "odd"])
def forum(request, spark, data_root):
    return read_forum(spark, str(data_root / request.param))


def test_distinct_likers_error(forum):
    exact = {
        r.question_id: r.n
        for r in forum.likes.groupBy("question_id").agg(F.countDistinct("user_id").alias("n")).collect()
    }
    got = {r.question_id: r.distinct_likers for r in approx.approx_distinct_likers(forum.likes).collect()}
    assert got.keys() == exact.keys()
    errors = []
    for q, n in exact.items():
        if n <= 100:
            assert got[q] == n, (q, got[q], n)
        errors.append(abs(got[q] - n) / n)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_most_liked_heavy_hitters(forum):
    total = forum.likes.count()
    exact = {r.question_id: r.n for r in forum.likes.groupBy("question_id").agg(F.count("*").alias("n")).collect()}
    got = {r.question_id: r.num_likes for r in approx.approx_most_liked(forum.likes).collect()}
    for q, n in exact.items():
        if n >= 0.01 * total:
            assert q in got
    for q, n in got.items():
        assert exact[q] >= 0.005 * total
        assert abs(n - exact[q]) <= 0.001 * total


def test_quantiles_rank_error(forum):
    counts = metrics.num_likes(forum.questions, forum.likes)
    values = sorted(r.num_likes for r in counts.collect())
    q = len(values)
    got = {r.p: r.value for r in approx.approx_likes_per_question_quantiles(counts).collect()}
    assert got[1.0] == values[-1]
    for p in (0.5, 0.9, 0.99, 0.999):
        target = p * q
        ranks = [i + 1 for i, v in enumerate(values) if v == got[p]]
        assert ranks and min(abs(r - target) for r in ranks) <= max(0.001 * q, 1)


def test_active_users_error(forum):
    ids = (
        forum.questions.select(F.col("author_id").alias("u"))
        .union(forum.replies.select("user_id"))
        .union(forum.follows.select("user_id"))
        .union(forum.likes.select("user_id"))
    )
    exact = ids.distinct().filter(F.col("u").isNotNull()).count()
    got = approx.approx_active_users(forum.questions, forum.replies, forum.follows, forum.likes).first()[0]
    assert abs(got - exact) <= 0.02 * exact

"""Approximate aggregates: distinct counts, heavy hitters and quantiles.

Each uses a mergeable sketch or a partial aggregate, so a map task sends a
small summary rather than rows, and a hot key never gathers its rows in one
place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation: a 2% error is four deviations away.
OVERALL_RSD = 0.005
# Rank accuracy of percentile_approx: rank error at most 1/10000 of the rows.
QUANTILE_ACCURACY = 10000


def approx_distinct_likers(likes: DataFrame) -> DataFrame:
    """``(question_id, distinct_likers)``, with no error at any size.

    Repeated likes collapse in each task, and what is shuffled is spread by user and
    question, so a very popular question is no burden. A sketch for each question
    would be larger than the few likes that most questions have.
    """
    pairs = likes.select("question_id", "user_id").distinct()
    return pairs.groupBy("question_id").agg(F.count("user_id").alias("distinct_likers"))


def approx_most_liked(likes: DataFrame, share: float = 0.01) -> DataFrame:
    """``(question_id, num_likes)`` for questions holding at least ``share`` of all like rows.

    Counts come from one partial aggregation per question (map-side combine
    sends one row per question per task), so they are exact and the
    threshold is applied against the exact row total.
    """
    total = likes.count()
    counts = likes.groupBy("question_id").agg(F.count(F.lit(1)).alias("num_likes"))
    return counts.filter(F.col("num_likes") >= F.lit(share * total)).select(
        "question_id", F.col("num_likes").cast("bigint")
    )


def approx_likes_per_question_quantiles(
    like_counts: DataFrame, probabilities: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999)
) -> DataFrame:
    """``(p, value)`` quantiles of per-question like counts, plus ``p = 1.0`` the exact maximum."""
    summary = like_counts.agg(
        F.percentile_approx("num_likes", list(probabilities), QUANTILE_ACCURACY).alias("__q"),
        F.max("num_likes").alias("__max"),
    )
    levels = [
        F.struct(F.lit(float(p)).alias("p"), F.col("__q")[i].alias("value"))
        for i, p in enumerate(probabilities)
    ]
    levels.append(F.struct(F.lit(1.0).alias("p"), F.col("__max").alias("value")))
    return summary.select(F.explode(F.array(*levels)).alias("__level")).select(
        F.col("__level.p").cast("double").alias("p"), F.col("__level.value").cast("bigint").alias("value")
    )


def approx_active_users(
    questions: DataFrame, replies: DataFrame, follows: DataFrame, likes: DataFrame
) -> DataFrame:
    """One row: approximate number of distinct users who asked, replied, followed or liked."""
    ids = (
        questions.select(F.col("author_id").alias("user_id"))
        .unionByName(replies.select("user_id"))
        .unionByName(follows.select("user_id"))
        .unionByName(likes.select("user_id"))
    )
    return ids.agg(F.approx_count_distinct("user_id", OVERALL_RSD).cast("bigint").alias("active_users"))

"""Co-liking between questions.

Counting common likers for every pair of questions means pairing up each
user's liked questions, and one very active user would pair thousands of
questions on a single key. The ranking below needs only pairs that can reach
the top, so it first finds a safe lower bound on the final threshold and then
pairs up only questions popular enough to reach it. The result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.ordering import top_n

#: How many of the most-liked questions are counted against all others first.
LEADING = 3
#: How many questions of one user a task pairs with the user's others.
BLOCK = 500


def distinct_likers(likes: DataFrame) -> DataFrame:
    """One ``(user_id, question_id)`` row per liked pair; repeated likes collapse map-side."""
    return likes.select("user_id", "question_id").dropna().distinct()


def _pair_counts(liked: DataFrame) -> DataFrame:
    """Common likers of every two questions; a very active user is split into blocks."""
    per_user = liked.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    rows = liked.join(per_user, "user_id").checkpoint()
    left = rows.select("user_id", F.col("question_id").alias("q1"), F.pmod(F.hash("question_id"), "blocks").alias("block"))
    blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    right = rows.select("user_id", F.col("question_id").alias("q2"), blocks.alias("block"))
    pairs = left.join(right, ["user_id", "block"]).filter("q1 < q2")
    return pairs.groupBy("q1", "q2").agg(F.count(F.lit(1)).alias("co_likers"))


def _nth_best(liked: DataFrame, popularity: DataFrame, n: int) -> int:
    """A count that the ``n``-th best pair reaches: the ``n``-th best of the leading questions with any other."""
    leading = popularity.orderBy(F.col("likers").desc(), "question_id").limit(LEADING).select("question_id")
    # At most LEADING rows, so broadcasting them is safe.
    theirs = liked.join(F.broadcast(leading), "question_id").select("user_id", F.col("question_id").alias("leading"))
    counts = theirs.join(liked, "user_id").filter("leading != question_id").groupBy("leading", "question_id").count()
    pairs = counts.select(F.least("leading", "question_id"), F.greatest("leading", "question_id"), "count").distinct()
    best = pairs.orderBy(F.desc("count")).limit(n).agg(F.count(F.lit(1)).alias("pairs"), F.min("count").alias("least")).first()
    return best["least"] if n and best["pairs"] == n else 1


def co_liked_question_pairs(likes: DataFrame, n: int = 100) -> DataFrame:
    """``(rank, q1, q2, co_likers)``: the ``n`` question pairs with the most common likers.

    A pair's common likers never exceed either question's own likers. Counting the
    few most-liked questions against all others, which takes no more than a few rows
    for each like, gives a lower bound on the n-th best count. Only questions with at
    least that many likers are paired. Ties go to the lower ``q1``, then ``q2``.
    """
    liked = distinct_likers(likes).checkpoint()
    popularity = liked.groupBy("question_id").agg(F.count(F.lit(1)).alias("likers"))
    floor = _nth_best(liked, popularity, n)
    relevant = popularity.filter(F.col("likers") >= floor).select("question_id").checkpoint()
    candidates = _pair_counts(liked.join(relevant, "question_id", "left_semi")).filter(F.col("co_likers") >= floor)
    return top_n(candidates, [F.col("co_likers").desc(), F.col("q1"), F.col("q2")], n).select("rank", "q1", "q2", "co_likers")

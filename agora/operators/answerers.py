"""Who answers well, by who they answer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.sizes import broadcast_if_few
from agora.session import scratch_path

#: By how much the weight that is too small to hand on shrinks in a round.
CRUMBS = 0.9


def answer_links(users: DataFrame, questions: DataFrame, replies: DataFrame) -> DataFrame:
    """``(asker, answerer, replies)``: how often one existing user answered another.

    A reply answers the author of its parent, or of its question if it has no parent
    that exists.
    """
    top = replies.filter(F.col("parent_reply_id").isNull()).select("question_id", "user_id", F.lit(None).cast("bigint").alias("asker"))
    parents = replies.select(F.col("id").alias("parent_reply_id"), F.lit(True).alias("__found"), F.col("user_id").alias("asker"))
    nested = replies.filter(F.col("parent_reply_id").isNotNull()).join(parents, "parent_reply_id", "left")
    direct = nested.filter("__found").groupBy("asker", F.col("user_id").alias("answerer")).agg(F.count(F.lit(1)).alias("replies"))
    to_question = top.union(nested.filter("__found IS NULL").select("question_id", "user_id", "asker"))
    to_question = to_question.groupBy("question_id", F.col("user_id").alias("answerer")).agg(F.count(F.lit(1)).alias("replies"))
    authors = questions.select(F.col("id").alias("question_id"), F.col("author_id").alias("asker"))
    links = direct.union(to_question.join(authors, "question_id").select("asker", "answerer", "replies"))
    links = links.filter("asker != answerer").groupBy("asker", "answerer").agg(F.sum("replies").alias("replies"))
    for end in ("asker", "answerer"):
        links = links.join(users.select(F.col("id").alias(end)), end, "left_semi")
    return links


def rank_answerers(
    users: DataFrame, questions: DataFrame, replies: DataFrame, damping: float = 0.85, error: float = 5e-4
) -> DataFrame:
    """``(user_id, score)`` for every user; answering good answerers counts for more.

    Everyone starts with the same weight and hands ``damping`` of what arrives on to
    those who answered them, by their number of replies. A score is the share of all
    weight that passed through a user. Weight that reaches someone nobody answered is
    spread over all users, which changes no share, so it needn't be followed.

    Once no user is handed more than half of ``error`` in a round, all later rounds together
    add less than that fraction to any user, and the rounds end. The other half is for crumbs:
    weight is not handed on if it is so small that all of a user's, over all rounds, is below
    it. So after a few rounds only users who answer each other in circles hand on any, and
    these are few enough to be sent to the links, which then stay where they are.
    """
    spark = users.sparkSession
    links = answer_links(users, questions, replies).checkpoint()
    given = links.groupBy("asker").agg(F.sum("replies").alias("__all")).checkpoint()
    links = links.join(given, "asker").select("asker", "answerer", (damping * F.col("replies") / F.col("__all")).alias("share"))
    onward = given.select(F.col("asker").alias("answerer"), F.lit(True).alias("onward"))
    links = links.join(onward, "answerer", "left").select("asker", "answerer", "share", F.coalesce("onward", F.lit(False)).alias("onward"))
    links = links.checkpoint()

    rounds = scratch_path(spark, "answerers")
    schema = "user_id bigint, weight double, onward boolean"
    handing = given.select("asker", F.lit(1.0).alias("weight"))
    number, most = 0, 1.0
    while most > error / 2:
        handed = links.join(broadcast_if_few(handing), "asker").groupBy(F.col("answerer").alias("user_id"))
        written = f"{rounds}/round={number}"
        handed.agg(F.sum(F.col("share") * F.col("weight")).alias("weight"), F.first("onward").alias("onward")).write.parquet(written)
        weights = spark.read.schema(schema).parquet(written)
        # These bounds add up to half of the error over all rounds.
        crumb = error / 2 * (1 - CRUMBS) * CRUMBS**number
        handing = weights.filter(F.col("onward") & (F.col("weight") > crumb)).select(F.col("user_id").alias("asker"), "weight")
        number, most = number + 1, weights.agg(F.max("weight")).first()[0] or 0.0

    passed = spark.read.schema(schema).parquet(rounds).groupBy("user_id").agg(F.sum("weight").alias("weight"))
    totals = users.select(F.col("id").alias("user_id")).join(passed, "user_id", "left")
    totals = totals.select("user_id", (1 + F.coalesce("weight", F.lit(0.0))).alias("weight")).checkpoint()
    everything = totals.agg(F.sum("weight")).first()[0]
    return totals.select("user_id", (F.col("weight") / F.lit(everything)).alias("score"))

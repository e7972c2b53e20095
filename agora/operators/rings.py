"""Users who like each other's questions, and how tightly they are woven together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.session import drop_scratch, scratch_path


def partners(questions: DataFrame, likes: DataFrame) -> DataFrame:
    """``(user_id, partner_id, likes)``: pairs who each like a question of the other, both ways round.

    ``likes`` counts the partner's likes of the user's questions.
    """
    given = likes.groupBy("question_id", "user_id").agg(F.count(F.lit(1)).alias("likes"))
    authors = questions.select(F.col("id").alias("question_id"), "author_id")
    given = given.join(authors, "question_id").filter("user_id != author_id")
    given = given.groupBy(F.col("author_id").alias("user_id"), F.col("user_id").alias("partner_id")).agg(F.sum("likes").alias("likes"))
    given = given.checkpoint()
    back = given.select(F.col("partner_id").alias("user_id"), F.col("user_id").alias("partner_id"))
    return given.join(back, ["user_id", "partner_id"], "left_semi")


def strengths(pairs: DataFrame) -> DataFrame:
    """``(user_id, strength)``: the largest k for which a user is in a group whose members all have k partners in it.

    Everyone starts with the number of their partners. Then each takes the largest k for which
    k partners have at least k, again and again, until nothing changes: what is left is the
    strength. A round counts partners by their value, so a user with very many is a few rows.
    """
    spark = pairs.sparkSession
    schema = "user_id bigint, strength int"
    written = scratch_path(spark, "strengths")
    pairs.groupBy("user_id").agg(F.count(F.lit(1)).cast("int").alias("strength")).write.parquet(written)
    values = spark.read.schema(schema).parquet(written)
    total = values.agg(F.sum("strength")).first()[0]
    from_top = Window.partitionBy("user_id").orderBy(F.desc("value"))
    while total:
        theirs = values.select(F.col("user_id").alias("partner_id"), F.col("strength").alias("value"))
        held = pairs.join(theirs, "partner_id").groupBy("user_id", "value").agg(F.count(F.lit(1)).alias("n"))
        reached = F.least("value", F.sum("n").over(from_top)).alias("reached")
        lowered = held.select("user_id", reached).groupBy("user_id").agg(F.max("reached").cast("int").alias("strength"))
        last_written, written = written, scratch_path(spark, "strengths")
        lowered.write.parquet(written)
        values = spark.read.schema(schema).parquet(written)
        drop_scratch(spark, last_written)
        last_total, total = total, values.agg(F.sum("strength")).first()[0]
        if total == last_total:  # values only fall, so none has changed
            break
    return values


def find_like_rings(questions: DataFrame, likes: DataFrame) -> DataFrame:
    """``(user_id, num_partners, likes_from_partners, strength)`` for every user with a partner."""
    pairs = partners(questions, likes).checkpoint()
    counts = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("num_partners"), F.sum("likes").alias("likes_from_partners"))
    return counts.join(strengths(pairs), "user_id").select("user_id", "num_partners", "likes_from_partners", "strength")

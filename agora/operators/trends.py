"""Which questions gain likes over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.days import utc_day
from agora.operators.writes import complete_reaction, distinct_requests


def trending_questions(questions: DataFrame, reactions: DataFrame, n: int = 10, days: int = 7) -> DataFrame:
    """``(day, rank, question_id, title, num_likes)``: the ``n`` questions most liked in the days up to each day.

    A day's window holds it and the ``days - 1`` days before. Counted are likes of
    existing questions that name a user; ties go to the lower id. Every day from the
    first counted like to the last is ranked, those without a like of their own too.

    Likes are counted by day before they are spread over the windows that hold them,
    and Spark keeps only the first ``n`` rows of a day in each task before ranking.
    """
    likes = distinct_requests(reactions.filter((F.col("kind") == "like") & complete_reaction()), "event_id")
    daily = likes.groupBy(utc_day("occurred_at").alias("day"), "question_id").agg(F.count(F.lit(1)).alias("likes"))
    titles = questions.select(F.col("id").alias("question_id"), "title")
    daily = daily.join(titles, "question_id", "left_semi").checkpoint()
    last = daily.agg(F.max("day")).first()[0]
    windows = F.explode(F.sequence("day", F.least(F.date_add("day", days - 1), F.lit(last).cast("date"))))
    sums = daily.select(windows.alias("day"), "question_id", "likes").groupBy("day", "question_id").agg(
        F.sum("likes").alias("num_likes")
    )
    order = Window.partitionBy("day").orderBy(F.desc("num_likes"), "question_id")
    board = sums.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
    return board.join(titles, "question_id").select("day", "rank", "question_id", "title", "num_likes")

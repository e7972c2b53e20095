"""How questions changed over time, and what each version drew while it stood.

Edits and reactions are ordered within one day of one question at a time. What lies before
a day comes from a table with a row for each question and day, so a question that draws a
large part of all edits or reactions is the work of many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.days import utc_day
from agora.operators.writes import complete_reaction, distinct_requests

_DAY = ["question_id", "day"]


def _moments(edits: DataFrame, reactions: DataFrame) -> DataFrame:
    """Edits and reactions in one table: ``(question_id, day, moment, request_id, kind)``."""
    edited = edits.select("question_id", utc_day("requested_at").alias("day"), F.col("requested_at").alias("moment"), "request_id", F.lit("edit").alias("kind"))
    reacted = reactions.select("question_id", utc_day("occurred_at").alias("day"), "occurred_at", F.lit(None).cast("bigint"), "kind")
    return edited.union(reacted)


def _numbered(moments: DataFrame) -> DataFrame:
    """Add ``version``, the one that an edit makes or a reaction meets, and ``next_edit``, the moment of the edit after it."""
    edit = F.when(F.col("kind") == "edit", F.col("moment"))
    days = moments.groupBy(_DAY).agg(F.count(edit).alias("__edits"), F.min(edit).alias("__first"))
    by_day = Window.partitionBy("question_id").orderBy("day")
    later = by_day.rowsBetween(1, Window.unboundedFollowing)
    days = days.select(
        *_DAY,
        F.coalesce(F.sum("__edits").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"),
        F.min("__first").over(later).alias("__later"),
    )
    # Stored, so that a join can split a question with very many reactions in a day.
    placed = moments.join(days.checkpoint(), _DAY)
    # An edit comes before the reactions of its moment: they meet what it made.
    in_day = Window.partitionBy(_DAY).orderBy("moment", F.col("kind") != "edit", "request_id")
    so_far = F.count(edit).over(in_day.rowsBetween(Window.unboundedPreceding, 0))
    following = F.first(edit, ignorenulls=True).over(in_day.rowsBetween(1, Window.unboundedFollowing))
    return placed.select(
        "question_id", "moment", "request_id", "kind", (1 + F.col("__before") + so_far).cast("int").alias("version"), F.coalesce(following, "__later").alias("next_edit")
    )


def question_history(questions: DataFrame, saves: DataFrame, reactions: DataFrame) -> DataFrame:
    """Every version of every question, when it stood, and the likes and follows of that time.

    Version 1 is the stored row and stands from the beginning (null). Each save request
    that names a question and an author makes the next version, in the order of
    ``requested_at`` and ``request_id``; ``valid_to`` is when the one after it begins, null
    for the last. A reaction counts for the version that stands at its moment.
    """
    edits = distinct_requests(saves, "request_id").filter(F.col("author_id").isNotNull())
    edits = edits.join(questions.select(F.col("id").alias("question_id")), "question_id", "left_semi")
    counted = distinct_requests(reactions.filter(F.col("kind").isin("like", "follow") & complete_reaction()), "event_id")
    moments = _numbered(_moments(edits, counted)).checkpoint()

    counts = moments.filter("kind != 'edit'").groupBy("question_id", "version")
    counts = counts.agg(F.count_if(F.col("kind") == "like").alias("num_likes"), F.count_if(F.col("kind") == "follow").alias("num_follows"))
    made = moments.filter("kind = 'edit'").select("request_id", "version", F.col("moment").alias("valid_from"), F.col("next_edit").alias("valid_to"))
    made = edits.select("request_id", "question_id", "title", "body", "author_id").join(made, "request_id")
    first_edits = edits.groupBy("question_id").agg(F.min("requested_at").alias("valid_to"))
    stored = questions.withColumnRenamed("id", "question_id").join(first_edits, "question_id", "left")
    stored = stored.withColumn("version", F.lit(1)).withColumn("valid_from", F.lit(None).cast("timestamp"))

    columns = ["question_id", "version", "title", "body", "author_id", "valid_from", "valid_to"]
    versions = stored.select(columns).union(made.select(columns)).join(counts, ["question_id", "version"], "left")
    return versions.select(*columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("num_likes", "num_follows")])

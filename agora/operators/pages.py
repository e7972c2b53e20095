"""Whole discussions as finished pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.ordering import number_rows
from agora.operators.threads import reply_cycles, reply_thread_order
from agora.schema import Forum


def answers_within_questions(forum: Forum) -> DataFrame:
    """``(id, question_id, parent_reply_id)`` of replies to existing questions, as a forest.

    A parent that is missing or belongs to another question is none. In a loop the
    lowest id loses its parent.
    """
    known = forum.questions.select(F.col("id").alias("question_id"))
    replies = forum.replies.select("id", "question_id", "parent_reply_id").join(known, "question_id", "left_semi")
    parents = replies.select(F.col("id").alias("parent_reply_id"), "question_id", F.lit(True).alias("__same"))
    answers = replies.filter(F.col("parent_reply_id").isNotNull()).join(parents, ["parent_reply_id", "question_id"], "left")
    answers = answers.withColumn("parent_reply_id", F.when(F.col("__same"), F.col("parent_reply_id")))
    top = replies.filter(F.col("parent_reply_id").isNull())
    linked = answers.select(*replies.columns).union(top).checkpoint()
    first = reply_cycles(linked).filter("reply_id = cycle_id").select(F.col("reply_id").alias("id"), F.lit(True).alias("__first"))
    linked = linked.join(first, "id", "left")
    parent = F.when(F.col("__first").isNull(), F.col("parent_reply_id")).alias("parent_reply_id")
    return linked.select("id", "question_id", parent).checkpoint()


def thread_pages(forum: Forum, size: int = 50) -> DataFrame:
    """One row per page of ``size`` replies of each question, with all that a page shows.

    ``(question_id, page, num_pages, title, body, fname, lname, replies)``, where
    ``replies`` holds ``(reply_id, depth, fname, lname, body)`` in reading order: each
    reply is followed by its answers, those with smaller ids first. A question without
    replies has one empty page. Names of missing users are null.

    Places within a question come from one distributed sort of all replies, so that no
    task handles a whole discussion.
    """
    linked = answers_within_questions(forum)
    order = reply_thread_order(linked).join(linked.select(F.col("id").alias("reply_id"), "question_id"), "reply_id")
    numbered = number_rows(order.select("question_id", "root_id", "position", "reply_id", "depth"), ["question_id", "root_id", "position"], "place")
    spans = numbered.groupBy("question_id").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).checkpoint()
    placed = numbered.join(spans, "question_id").withColumn("place", F.col("place") - F.col("first"))

    names = forum.users.select(F.col("id").alias("user_id"), "fname", "lname")
    texts = forum.replies.select(F.col("id").alias("reply_id"), "user_id", "body").join(names, "user_id", "left")
    shown = F.struct("place", "reply_id", "depth", "fname", "lname", "body")
    pages = (
        placed.join(texts, "reply_id")
        .groupBy("question_id", F.floor(F.col("place") / size).cast("int").alias("page"))
        .agg(F.array_sort(F.collect_list(shown)).alias("replies"))
    )
    pages = pages.withColumn("replies", F.transform("replies", lambda r: r.dropFields("place")))
    heads = forum.questions.select(F.col("id").alias("question_id"), "title", "body", F.col("author_id").alias("user_id"))
    heads = heads.join(names, "user_id", "left").join(spans.select("question_id", "n"), "question_id", "left")
    return heads.join(pages, "question_id", "left").select(
        "question_id",
        (F.coalesce("page", F.lit(0)) + 1).alias("page"),
        F.greatest(F.lit(1), F.ceil(F.col("n") / size)).cast("int").alias("num_pages"),
        "title",
        "body",
        "fname",
        "lname",
        F.coalesce("replies", F.array().cast(pages.schema["replies"].dataType)).alias("replies"),
    )

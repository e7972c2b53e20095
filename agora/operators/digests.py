"""What followers are told about new replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.operators.writes import distinct_requests, lookup_first
from agora.schema import Forum


def new_replies(forum: Forum, submissions: DataFrame) -> DataFrame:
    """``(submission_id, question_id, author_id, submitted_at)`` of submissions whose question and author exist.

    The question is the first with the submission's title, the author the first user
    with its first name.
    """
    asked = distinct_requests(submissions, "submission_id").select(
        "submission_id", "question_title", "author_fname", "submitted_at"
    )
    placed = lookup_first(asked, "question_title", forum.questions, "title", "question_id")
    placed = lookup_first(placed.filter("question_id IS NOT NULL"), "author_fname", forum.users, "fname", "author_id")
    return placed.filter("author_id IS NOT NULL").select("submission_id", "question_id", "author_id", "submitted_at")


def follower_digest(forum: Forum, submissions: DataFrame) -> DataFrame:
    """``(user_id, question_id, title, num_new, last_reply_at, last_user_id)`` per follower and question with news.

    A user's own replies are no news to them. Followers are never paired with single
    replies: what a question drew is counted once, less what the follower wrote, and
    the last reply by someone else is the question's last one or the last by
    another author than that one's.
    """
    latest = F.max(F.struct("submitted_at", "submission_id", "author_id"))
    by_author = new_replies(forum, submissions).groupBy("question_id", "author_id").agg(
        F.count(F.lit(1)).alias("own"), latest.alias("latest")
    ).checkpoint()
    last = by_author.groupBy("question_id").agg(F.sum("own").alias("total"), F.max("latest").alias("last"))
    others = by_author.join(last, "question_id").filter(F.col("author_id") != F.col("last.author_id"))
    other = others.groupBy("question_id").agg(F.max("latest").alias("other"))
    titles = forum.questions.select(F.col("id").alias("question_id"), "title")
    # Stored, so that the join can split a question that very many users follow.
    news = last.join(other, "question_id", "left").join(titles, "question_id").checkpoint()

    follows = forum.follows.select("user_id", "question_id").join(news.select("question_id"), "question_id", "left_semi")
    known = forum.users.select(F.col("id").alias("user_id"))
    followers = follows.distinct().join(known, "user_id", "left_semi")
    written = by_author.select("question_id", F.col("author_id").alias("user_id"), "own")
    seen = followers.join(written, ["question_id", "user_id"], "left").join(news, "question_id")
    shown = F.when(F.col("last.author_id") == F.col("user_id"), F.col("other")).otherwise(F.col("last"))
    return (
        seen.withColumn("num_new", F.col("total") - F.coalesce("own", F.lit(0)))
        .filter("num_new > 0")
        .withColumn("shown", shown)
        .select(
            "user_id",
            "question_id",
            "title",
            "num_new",
            F.col("shown.submitted_at").alias("last_reply_at"),
            F.col("shown.author_id").alias("last_user_id"),
        )
    )

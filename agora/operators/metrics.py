"""Counts, karma, leaderboards and per-entity summaries.

Edges are always counted per key *before* any join: the partial aggregate
collapses a question holding a tenth of all likes into one row per map task,
so no join or shuffle ever carries the raw hot key.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.ordering import top_n
from agora.operators.filters import where_equals


def edge_counts(edges: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per ``key`` value, repeats included: one row per key."""
    return edges.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def distinct_edge_counts(edges: DataFrame, key: str, rows_name: str, distinct_name: str) -> DataFrame:
    """Rows per key and distinct ``user_id`` values per key, in two partial aggregations."""
    pairs = edges.groupBy(key, "user_id").agg(F.count(F.lit(1)).alias("__rows"))
    return pairs.groupBy(key).agg(
        F.sum("__rows").alias(rows_name),
        F.count("user_id").alias(distinct_name),
    )


def num_likes_for_question(likes: DataFrame, question_id: Any) -> DataFrame:
    """One row: the like rows of one question, repeats and orphans included."""
    return where_equals(likes, {"question_id": question_id}).agg(
        F.count(F.lit(1)).cast("bigint").alias("num_likes")
    )


def num_likes(owners: DataFrame, likes: DataFrame) -> DataFrame:
    """``(owner_id, num_likes)`` for every owner question, zeros included."""
    counts = edge_counts(likes, "question_id", "num_likes")
    keyed = owners.select(F.col("id").alias("owner_id"))
    return keyed.join(counts, keyed["owner_id"] == counts["question_id"], "left").select(
        "owner_id", F.coalesce("num_likes", F.lit(0)).cast("bigint").alias("num_likes")
    )


def author_like_totals(questions: DataFrame, likes: DataFrame) -> DataFrame:
    """Per author id: questions written, likes received, questions never liked.

    Authors missing from users are included; likes of missing questions count
    for nobody.
    """
    counts = edge_counts(likes, "question_id", "__likes")
    per_question = questions.select("id", "author_id").join(
        counts, F.col("id") == F.col("question_id"), "left"
    )
    return per_question.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("num_questions"),
        F.coalesce(F.sum("__likes"), F.lit(0)).cast("bigint").alias("likes_received"),
        F.count(F.when(F.col("__likes").isNull(), F.lit(1))).alias("unliked_questions"),
    )


def average_karma(owners: DataFrame, questions: DataFrame, likes: DataFrame) -> DataFrame:
    """``(owner_id, average_karma)``: likes received per question written.

    0.0 for an author none of whose questions was liked; null for a user who
    wrote no question.
    """
    totals = author_like_totals(questions, likes)
    keyed = owners.select(F.col("id").alias("owner_id"))
    joined = keyed.join(totals, keyed["owner_id"] == totals["author_id"], "left")
    return joined.select(
        "owner_id",
        F.try_divide(
            F.col("likes_received").cast("double"), F.col("num_questions").cast("double")
        ).alias("average_karma"),
    )


def _with_rows(board: DataFrame, key: str, table: DataFrame, table_key: str) -> DataFrame:
    """Join a ranked board with the rows of ``table`` that its ``key`` names.

    The table's columns get a prefix, so a board made from the same table is no
    ambiguity. The board is the small side for any size worth showing; whether
    it is broadcast is left to Spark's check of its size.
    """
    rows = table.select(*[F.col(c).alias(f"__row_{c}") for c in table.columns])
    return board.join(rows, F.col(key) == F.col(f"__row_{table_key}"), "inner")


def _ranked_questions(questions: DataFrame, counts: DataFrame, count_name: str, n: int) -> DataFrame:
    # Existence is checked before ranking, so edges to a missing question never
    # take a place; the wide question rows are fetched for the winners only.
    existing = counts.join(questions.select(F.col("id").alias("question_id")), "question_id", "left_semi")
    board = top_n(existing, [F.col(count_name).desc(), F.col("question_id").asc()], n)
    ranked = _with_rows(board, "question_id", questions, "id")
    return ranked.select("rank", *[F.col(f"__row_{c}").alias(c) for c in questions.columns], count_name)


def most_liked(questions: DataFrame, likes: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` existing questions with the most like rows, ties to the lower id."""
    return _ranked_questions(questions, edge_counts(likes, "question_id", "num_likes"), "num_likes", n)


def most_followed(questions: DataFrame, follows: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` existing questions with the most follow rows, ties to the lower id."""
    return _ranked_questions(
        questions, edge_counts(follows, "question_id", "num_follows"), "num_follows", n
    )


def with_author_names(board: DataFrame, users: DataFrame) -> DataFrame:
    """Attach the author's names to a ranked board (null if the author is missing)."""
    names = users.select(
        F.col("id").alias("author_id"), F.col("fname").alias("author_fname"), F.col("lname").alias("author_lname")
    )
    # Should users repeat an id, one of its names is kept for each rank.
    first = Window.partitionBy("rank").orderBy("author_fname", "author_lname")
    named = board.join(names, "author_id", "left").withColumn("__n", F.row_number().over(first))
    return named.filter("__n = 1").drop("__n")


def most_liked_with_authors(users: DataFrame, questions: DataFrame, likes: DataFrame, n: int = 10) -> DataFrame:
    board = most_liked(questions, likes, n)
    return with_author_names(board, users).select(
        "rank",
        F.col("id").alias("question_id"),
        "title",
        "num_likes",
        "author_id",
        "author_fname",
        "author_lname",
    )


def most_followed_with_authors(
    users: DataFrame, questions: DataFrame, follows: DataFrame, n: int = 10
) -> DataFrame:
    board = most_followed(questions, follows, n)
    return with_author_names(board, users).select(
        "rank",
        F.col("id").alias("question_id"),
        "title",
        "num_follows",
        "author_id",
        "author_fname",
        "author_lname",
    )


def _user_board(users: DataFrame, scores: DataFrame, order, n: int) -> DataFrame:
    existing = scores.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    board = top_n(existing, order, n)
    named = _with_rows(board, "user_id", users, "id")
    return named.select(*board.columns, F.col("__row_fname").alias("fname"), F.col("__row_lname").alias("lname"))


def karma_leaderboard(users: DataFrame, questions: DataFrame, likes: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` existing users with the highest average karma, ties to the lower id."""
    totals = author_like_totals(questions, likes).select(
        F.col("author_id").alias("user_id"),
        "num_questions",
        "likes_received",
        (F.col("likes_received").cast("double") / F.col("num_questions")).alias("average_karma"),
    )
    board = _user_board(users, totals, [F.col("average_karma").desc(), F.col("user_id").asc()], n)
    return board.select(
        "rank", "user_id", "fname", "lname", "num_questions", "likes_received", "average_karma"
    )


def top_repliers(users: DataFrame, replies: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` existing users who wrote the most replies, ties to the lower id."""
    counts = edge_counts(replies, "user_id", "num_replies")
    board = _user_board(users, counts, [F.col("num_replies").desc(), F.col("user_id").asc()], n)
    return board.select("rank", "user_id", "fname", "lname", "num_replies")


def top_reply_pairs(replies: DataFrame, n: int = 100) -> DataFrame:
    """``(rank, user_id, parent_user_id, num_replies)``: who answers whom most often.

    Counts the replies user_id wrote directly under a reply by
    parent_user_id, for replies whose parent exists (a user answering their
    own reply counts too); the ``n`` largest counts, ties to the lower ids.
    Children are first counted per (parent reply, author), so a reply with a
    huge number of answers reaches the join as one row per author and task.
    """
    answers = (
        replies.filter(F.col("parent_reply_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("parent_reply_id", "user_id")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    parents = replies.filter(F.col("user_id").isNotNull()).select(
        F.col("id").alias("parent_reply_id"), F.col("user_id").alias("parent_user_id")
    )
    pairs = answers.join(parents, "parent_reply_id", "inner").groupBy("user_id", "parent_user_id").agg(
        F.sum("__n").alias("num_replies")
    )
    order = [F.col("num_replies").desc(), F.col("user_id").asc(), F.col("parent_user_id").asc()]
    return top_n(pairs, order, n).select(
        "rank", "user_id", "parent_user_id", F.col("num_replies").cast("bigint").alias("num_replies")
    )


def user_reply_reach(users: DataFrame, replies: DataFrame) -> DataFrame:
    """``(user_id, answered_users, answered_by_users)`` for every users row.

    How many other users a user has answered directly (replied under one of
    their replies) and how many other users have answered them; answering
    oneself is not counted, and users with no such exchange get zeros. The
    distinct (answerer, answered) pairs are built once and counted from both
    ends.
    """
    answers = replies.filter(F.col("parent_reply_id").isNotNull() & F.col("user_id").isNotNull()).select(
        "parent_reply_id", F.col("user_id").alias("answerer")
    ).distinct()
    parents = replies.filter(F.col("user_id").isNotNull()).select(
        F.col("id").alias("parent_reply_id"), F.col("user_id").alias("answered")
    )
    pairs = (
        answers.join(parents, "parent_reply_id", "inner")
        .select("answerer", "answered")
        .filter(F.col("answerer") != F.col("answered"))
        .distinct()
    )
    out = pairs.groupBy(F.col("answerer").alias("user_id")).agg(F.count(F.lit(1)).alias("answered_users"))
    back = pairs.groupBy(F.col("answered").alias("user_id")).agg(F.count(F.lit(1)).alias("answered_by_users"))
    return (
        users.select(F.col("id").alias("user_id"))
        .join(out, "user_id", "left")
        .join(back, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("answered_users", F.lit(0)).cast("bigint").alias("answered_users"),
            F.coalesce("answered_by_users", F.lit(0)).cast("bigint").alias("answered_by_users"),
        )
    )


def user_activity_summary(
    users: DataFrame,
    questions: DataFrame,
    replies: DataFrame,
    follows: DataFrame,
    likes: DataFrame,
) -> DataFrame:
    """One profile per users row: what they wrote, followed, liked and received."""
    totals = author_like_totals(questions, likes).select(
        F.col("author_id").alias("user_id"),
        F.col("num_questions").alias("questions_written"),
        "likes_received",
    )
    profile = users.select(F.col("id").alias("user_id"))
    for part in (
        totals,
        edge_counts(replies, "user_id", "replies_written"),
        edge_counts(follows, "user_id", "follows_made"),
        edge_counts(likes, "user_id", "likes_given"),
    ):
        profile = profile.join(part, "user_id", "left")
    counts = ["questions_written", "replies_written", "follows_made", "likes_given", "likes_received"]
    profile = profile.select(
        "user_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]
    )
    return profile.withColumn(
        "average_karma",
        F.try_divide(F.col("likes_received").cast("double"), F.col("questions_written").cast("double")),
    )


def question_engagement_summary(
    questions: DataFrame, replies: DataFrame, follows: DataFrame, likes: DataFrame
) -> DataFrame:
    """One profile per questions row: likes, follows, replies and distinct users behind each."""
    profile = questions.select(F.col("id").alias("question_id"))
    parts = (
        distinct_edge_counts(likes, "question_id", "num_likes", "distinct_likers"),
        distinct_edge_counts(follows, "question_id", "num_follows", "distinct_followers"),
        distinct_edge_counts(replies, "question_id", "num_replies", "distinct_repliers"),
    )
    for part in parts:
        profile = profile.join(part, "question_id", "left")
    names = [
        "num_likes",
        "num_follows",
        "num_replies",
        "distinct_likers",
        "distinct_followers",
        "distinct_repliers",
    ]
    return profile.select(
        "question_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in names]
    )


def question_participants(
    questions: DataFrame, replies: DataFrame, follows: DataFrame, likes: DataFrame
) -> DataFrame:
    """Distinct users involved with each question as author, replier, follower or liker."""
    involved = (
        questions.select(F.col("id").alias("question_id"), F.col("author_id").alias("user_id"))
        .unionByName(replies.select("question_id", "user_id"))
        .unionByName(follows.select("question_id", "user_id"))
        .unionByName(likes.select("question_id", "user_id"))
        .distinct()
    )
    counts = involved.groupBy("question_id").agg(F.count(F.lit(1)).alias("participants"))
    return questions.select(F.col("id").alias("question_id")).join(counts, "question_id", "inner")


def self_likes(questions: DataFrame, likes: DataFrame) -> DataFrame:
    """Like rows whose user wrote the liked question; repeated self-likes each appear."""
    authors = questions.select(F.col("id").alias("question_id"), F.col("author_id").alias("user_id"))
    return likes.join(authors, ["question_id", "user_id"], "inner").select(
        F.col("id").alias("like_id"), "user_id", "question_id"
    )


def repeated_edges(edges: DataFrame, rows_name: str, first_name: str) -> DataFrame:
    """User-question pairs occurring on two or more rows, with row count and lowest id."""
    return (
        edges.groupBy("user_id", "question_id")
        .agg(F.count(F.lit(1)).alias(rows_name), F.min("id").alias(first_name))
        .filter(F.col(rows_name) >= 2)
    )


def dedupe_edges(edges: DataFrame) -> DataFrame:
    """One row per user-question pair, keeping the lowest id; orphans are kept."""
    return edges.groupBy("user_id", "question_id").agg(F.min("id").alias("id")).select(
        "id", "user_id", "question_id"
    )


def followed_and_liked(follows: DataFrame, likes: DataFrame) -> DataFrame:
    """Distinct user-question pairs present among both follows and likes."""
    return follows.select("user_id", "question_id").intersect(likes.select("user_id", "question_id"))


def unanswered_questions(questions: DataFrame, replies: DataFrame) -> DataFrame:
    """Questions that no reply row points to."""
    return questions.join(
        replies.select(F.col("question_id").alias("id")).distinct(), "id", "left_anti"
    ).select("id", "title", "author_id")


def users_without_questions(users: DataFrame, questions: DataFrame) -> DataFrame:
    """Users who wrote no question, whose average karma is therefore undefined."""
    return users.join(questions.select(F.col("author_id").alias("id")).distinct(), "id", "left_anti").select(
        "id", "fname", "lname"
    )


def full_name_collisions(users: DataFrame) -> DataFrame:
    """Full names, exactly as stored, that two or more users hold."""
    return (
        users.dropna(subset=["fname", "lname"])
        .groupBy("fname", "lname")
        .agg(F.count(F.lit(1)).alias("num_users"), F.min("id").alias("lowest_user_id"))
        .filter(F.col("num_users") >= 2)
    )


def cross_question_replies(replies: DataFrame) -> DataFrame:
    """Replies whose existing parent belongs to a different question."""
    child = replies.select(
        F.col("id").alias("reply_id"), "question_id", "parent_reply_id"
    )
    parent = replies.select(
        F.col("id").alias("parent_reply_id"), F.col("question_id").alias("parent_question_id")
    )
    return child.join(parent, "parent_reply_id", "inner").filter(
        F.col("question_id") != F.col("parent_question_id")
    ).select("reply_id", "question_id", "parent_reply_id", "parent_question_id")


def reply_notification_counts(users: DataFrame, replies: DataFrame, follows: DataFrame) -> DataFrame:
    """Per reply: distinct existing followers of its question, its own author excluded.

    Computed without fanning a reply out to its followers: the follower count
    per question is aggregated once, and a reply subtracts one when its author
    is among them, found by a join on the (question, user) pair.
    """
    existing = users.select(F.col("id").alias("user_id")).distinct()
    followers = follows.select("question_id", "user_id").distinct().join(existing, "user_id", "left_semi")
    per_question = followers.groupBy("question_id").agg(F.count(F.lit(1)).alias("__followers"))
    author_follows = followers.withColumn("__author_follows", F.lit(1))
    joined = (
        replies.select(F.col("id").alias("reply_id"), "question_id", "user_id")
        .join(per_question, "question_id", "left")
        .join(author_follows, ["question_id", "user_id"], "left")
    )
    return joined.select(
        "reply_id",
        "question_id",
        (F.coalesce("__followers", F.lit(0)) - F.coalesce("__author_follows", F.lit(0)))
        .cast("bigint")
        .alias("recipients"),
    )

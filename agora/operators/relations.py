"""Relationship traversal: from one key, or from a whole DataFrame of owners.

Navigation that would be one query per object becomes one join from a
DataFrame of owner rows. Outputs keep every edge row, so a repeated follow or
like yields a repeated result; owners without a match yield nothing.

All joins are plain equi-joins. Follows and likes are skewed towards a few
popular questions and users; adaptive execution splits those join partitions
at run time, and no side is broadcast since every table grows with the data.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.operators.filters import where_equals

_KEY = "__key"
_TARGET = "__target"


def _follow_key(owners: DataFrame, owner_key: str, target: DataFrame, target_key: str = "id") -> DataFrame:
    """``owner_id`` plus the target row for each owner whose ``owner_key`` hits ``target_key``."""
    keyed = owners.select(F.col("id").alias("owner_id"), F.col(owner_key).alias(_KEY)).alias("__o")
    # Aliases keep a self-join (a reply's parent among replies) unambiguous.
    aliased = target.alias("__t")
    return keyed.join(aliased, F.col(f"__o.{_KEY}") == F.col(f"__t.{target_key}"), "inner").select(
        F.col("__o.owner_id"), *[F.col(f"__t.{c}") for c in target.columns]
    )


def _through_edges(
    owners: DataFrame, edges: DataFrame, edge_owner: str, edge_target: str, target: DataFrame
) -> DataFrame:
    """``owner_id`` plus the target row for each edge row leaving an owner."""
    keyed = owners.select(F.col("id").alias("owner_id"))
    hops = edges.select(F.col(edge_owner).alias("owner_id"), F.col(edge_target).alias(_TARGET))
    reached = keyed.join(hops, "owner_id", "inner")
    return reached.join(target, reached[_TARGET] == target["id"], "inner").select(
        "owner_id", *[target[c] for c in target.columns]
    )


def _edge_targets(edges: DataFrame, filter_col: str, value: Any, target_col: str, target: DataFrame) -> DataFrame:
    chosen = where_equals(edges, {filter_col: value}).select(F.col(target_col).alias(_TARGET))
    return chosen.join(target, chosen[_TARGET] == target["id"], "inner").select(
        *[target[c] for c in target.columns]
    )


# From one key ---------------------------------------------------------------


def followers_for_question(users: DataFrame, follows: DataFrame, question_id: Any) -> DataFrame:
    """Users following one question, one row per follow row; the question need not exist."""
    return _edge_targets(follows, "question_id", question_id, "user_id", users)


def followed_questions_for_user(questions: DataFrame, follows: DataFrame, user_id: Any) -> DataFrame:
    """Questions one user follows, one row per follow row; the user need not exist."""
    return _edge_targets(follows, "user_id", user_id, "question_id", questions)


def likers_for_question(users: DataFrame, likes: DataFrame, question_id: Any) -> DataFrame:
    """Users who liked one question, one row per like row."""
    return _edge_targets(likes, "question_id", question_id, "user_id", users)


def liked_questions_for_user(
    users: DataFrame, questions: DataFrame, likes: DataFrame, user_id: Any
) -> DataFrame:
    """Questions one user liked, one row per like row, only if the user exists."""
    existing = where_equals(users, {"id": user_id}).select(F.col("id").alias("user_id"))
    mine = where_equals(likes, {"user_id": user_id}).join(existing, "user_id", "left_semi")
    return _edge_targets(mine, "user_id", user_id, "question_id", questions)


# From many owners -----------------------------------------------------------


def authored_questions(owners: DataFrame, questions: DataFrame) -> DataFrame:
    """For every owner user, the questions they wrote."""
    return _follow_key(owners, "id", questions, "author_id")


def authored_replies(owners: DataFrame, replies: DataFrame) -> DataFrame:
    """For every owner user, the replies they wrote."""
    return _follow_key(owners, "id", replies, "user_id")


def followed_questions(owners: DataFrame, follows: DataFrame, questions: DataFrame) -> DataFrame:
    """For every owner user, the questions they follow, one row per follow row."""
    return _through_edges(owners, follows, "user_id", "question_id", questions)


def liked_questions(owners: DataFrame, likes: DataFrame, questions: DataFrame) -> DataFrame:
    """For every owner user, the questions they liked, one row per like row."""
    return _through_edges(owners, likes, "user_id", "question_id", questions)


def question_author(owners: DataFrame, users: DataFrame) -> DataFrame:
    """For every owner question, its author's user row."""
    return _follow_key(owners, "author_id", users)


def question_replies(owners: DataFrame, replies: DataFrame) -> DataFrame:
    """For every owner question, all its replies at every depth."""
    return _follow_key(owners, "id", replies, "question_id")


def question_followers(owners: DataFrame, follows: DataFrame, users: DataFrame) -> DataFrame:
    """For every owner question, its followers, one row per follow row."""
    return _through_edges(owners, follows, "question_id", "user_id", users)


def question_likers(owners: DataFrame, likes: DataFrame, users: DataFrame) -> DataFrame:
    """For every owner question, its likers, one row per like row."""
    return _through_edges(owners, likes, "question_id", "user_id", users)


def reply_author(owners: DataFrame, users: DataFrame) -> DataFrame:
    """For every owner reply, its author's user row."""
    return _follow_key(owners, "user_id", users)


def reply_question(owners: DataFrame, questions: DataFrame) -> DataFrame:
    """For every owner reply, the question it belongs to."""
    return _follow_key(owners, "question_id", questions)


def parent_reply(owners: DataFrame, replies: DataFrame) -> DataFrame:
    """For every owner reply, its parent one level up (a self-parent yields itself)."""
    return _follow_key(owners, "parent_reply_id", replies)


def child_replies(owners: DataFrame, replies: DataFrame) -> DataFrame:
    """For every owner reply, its direct children only."""
    return _follow_key(owners, "id", replies, "parent_reply_id")

"""Ready-made reports over reply threads, co-liking and approximate aggregates.

Each takes a session and the folder holding the forum tables. The thread
reports checkpoint their rounds under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.functions import approx
from agora.operators import metrics, pages, rings, social, threads
from agora.session import scratch_path
from agora.sources.tables import read_forum


def reply_depths(spark: SparkSession, folder: str) -> DataFrame:
    return threads.reply_depths(read_forum(spark, folder).replies)


def reply_cycles(spark: SparkSession, folder: str) -> DataFrame:
    return threads.reply_cycles(read_forum(spark, folder).replies)


def reply_ancestor_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return threads.reply_ancestor_pairs(read_forum(spark, folder).replies)


def reply_descendant_counts(spark: SparkSession, folder: str) -> DataFrame:
    return threads.reply_descendant_counts(read_forum(spark, folder).replies)


def reply_thread_order(spark: SparkSession, folder: str) -> DataFrame:
    return threads.reply_thread_order(read_forum(spark, folder).replies)


def thread_shape_per_question(spark: SparkSession, folder: str) -> DataFrame:
    return threads.thread_shape_per_question(read_forum(spark, folder).replies)


def user_reply_components(spark: SparkSession, folder: str) -> DataFrame:
    return threads.user_reply_components(read_forum(spark, folder).replies)


def co_liked_question_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return social.co_liked_question_pairs(read_forum(spark, folder).likes, 100)


def find_like_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Users who like each other's questions, with how tightly they are woven together."""
    f = read_forum(spark, folder)
    return rings.find_like_rings(f.questions, f.likes)


def approx_distinct_likers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_likers(read_forum(spark, folder).likes)


def approx_most_liked(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_most_liked(read_forum(spark, folder).likes)


def approx_likes_per_question_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    return approx.approx_likes_per_question_quantiles(metrics.num_likes(f.questions, f.likes))


def approx_active_users(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    return approx.approx_active_users(f.questions, f.replies, f.follows, f.likes)


def publish_thread_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every question as pages of 50 replies in reading order, written as a table."""
    out = scratch_path(spark, "thread-pages")
    pages.thread_pages(read_forum(spark, folder), size=50).write.parquet(out)
    return spark.read.parquet(out)

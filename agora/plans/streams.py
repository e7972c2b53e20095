"""Ready-made streaming runs over a folder holding the forum tables.

Each treats one table file in the folder as the arriving stream, runs the job
until everything available has been processed, and returns the published
result.

Progress and outputs go to a folder for each job and input below the one that the
setting ``spark.agora.streams.dir`` names, so a run that was stopped goes on where it
was. Without the setting each run starts anew, in a fresh folder under the checkpoint root.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from agora.schema import FOLLOWS, LIKES, QUESTION_SUBMISSIONS, REACTIONS, USER_SAVES
from agora.session import scratch_path
from agora.sources.tables import read_forum
from agora.streaming import jobs


STREAMS_DIR = "spark.agora.streams.dir"


def _paths(spark: SparkSession, purpose: str, folder: str) -> jobs.StreamPaths:
    lasting = spark.conf.get(STREAMS_DIR, None)
    root = f"{lasting}/{purpose}-{hashlib.sha256(folder.encode()).hexdigest()[:16]}" if lasting else scratch_path(spark, purpose)
    return jobs.StreamPaths(output=f"{root}/out", checkpoint=f"{root}/progress")


def _arriving(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return jobs.read_stream(spark, folder, name, file_glob=f"{name}.parquet")


def streaming_like_counts(spark: SparkSession, folder: str) -> DataFrame:
    paths = _paths(spark, "like-counts", folder)
    jobs.streaming_like_counts(_arriving(spark, folder, LIKES), paths)
    return jobs.current_counts(spark, paths.output, "question_id", "num_likes")


def streaming_follow_counts(spark: SparkSession, folder: str) -> DataFrame:
    paths = _paths(spark, "follow-counts", folder)
    jobs.streaming_follow_counts(_arriving(spark, folder, FOLLOWS), paths)
    return jobs.current_counts(spark, paths.output, "question_id", "num_follows")


def streaming_most_liked(spark: SparkSession, folder: str) -> DataFrame:
    paths = _paths(spark, "most-liked", folder)
    questions = read_forum(spark, folder).questions
    jobs.streaming_most_liked(spark, _arriving(spark, folder, LIKES), questions, paths, n=10)
    return jobs.current_board(spark, paths.output)


def streaming_like_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    paths = _paths(spark, "like-quarantine", folder)
    f = read_forum(spark, folder)
    jobs.streaming_like_quarantine(_arriving(spark, folder, LIKES), f.users, f.questions, paths)
    return jobs.current_like_routes(spark, paths.output)


def streaming_user_saves(spark: SparkSession, folder: str) -> DataFrame:
    paths = _paths(spark, "user-saves", folder)
    users = read_forum(spark, folder).users
    jobs.streaming_user_saves(spark, _arriving(spark, folder, USER_SAVES), paths)
    return jobs.current_users(spark, users, paths.output)


def streaming_question_submissions(spark: SparkSession, folder: str) -> DataFrame:
    paths = _paths(spark, "question-submissions", folder)
    f = read_forum(spark, folder)
    jobs.streaming_question_submissions(spark, _arriving(spark, folder, QUESTION_SUBMISSIONS), f.users, paths)
    jobs.publish_questions(spark, f.questions, paths.output)
    return jobs.current_submission_outcomes(spark, f.questions, paths.output)


def streaming_daily_reactions(spark: SparkSession, folder: str) -> DataFrame:
    paths = _paths(spark, "daily-reactions", folder)
    jobs.streaming_daily_reactions(_arriving(spark, folder, REACTIONS), paths)
    return jobs.current_daily_reactions(spark, paths.output)


def streaming_attention_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of likes and follows on a question without a quiet day."""
    paths = _paths(spark, "attention-waves", folder)
    jobs.streaming_attention_waves(spark, _arriving(spark, folder, REACTIONS), paths)
    return jobs.current_attention_waves(spark, paths.output)

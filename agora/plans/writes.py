"""Ready-made write jobs over a folder holding the forum tables and batches.

Each job writes into a fresh folder under the session's checkpoint root (never
into the input folder) and returns what it wrote, read back as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import cascades, metrics, titles, writes
from agora.schema import (
    BATCH_SCHEMAS,
    FOLLOWS,
    FORUM_TABLES,
    INSERT_ROWS,
    LIKES,
    QUESTION_SAVES,
    QUESTION_SUBMISSIONS,
    QUESTIONS,
    REACTIONS,
    REPLY_SUBMISSIONS,
    SCHEMAS,
    SCRIPT_SCHEMA,
    USER_SAVES,
    Forum,
)
from agora.session import scratch_path
from agora.sources.loader import load_forum_tables as load_tables
from agora.sources.scripts import run_script_job
from agora.sources.tables import read_batch, read_forum, read_table, scan_forum, table_path


# Catalog database that holds the loaded forum tables.
STORE_DATABASE = "forum_store"
# Catalog database of the forum that the insert script builds.
SCRIPT_DATABASE = "forum_script"


def _batch(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_batch(spark, table_path(folder, name), name)


def load_forum_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the five raw tables into a clean store and report rows written and rejected."""
    dest = scratch_path(spark, "store")
    sources = {name: table_path(folder, name) for name in FORUM_TABLES}
    return load_tables(spark, sources, dest, database=STORE_DATABASE)


def apply_user_saves(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    out = scratch_path(spark, "user-saves")
    written = writes.user_saves_job(
        f.users, _batch(spark, folder, USER_SAVES), out, inputs=[table_path(folder, "users")]
    )
    return spark.read.schema(SCHEMAS["users"]).parquet(written.table)


def save_insert_users(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    out = scratch_path(spark, "user-inserts")
    written = writes.user_inserts_job(
        f.users, _batch(spark, folder, USER_SAVES), out, inputs=[table_path(folder, "users")]
    )
    return spark.read.parquet(written.report)


def save_update_users(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    out = scratch_path(spark, "user-updates")
    writes.save_update_users(f.users, _batch(spark, folder, USER_SAVES)).write.parquet(out)
    return spark.read.schema(SCHEMAS["users"]).parquet(out)


def import_question_submissions(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    out = scratch_path(spark, "question-import")
    written = writes.question_submissions_job(
        f.users, f.questions, _batch(spark, folder, QUESTION_SUBMISSIONS), out, inputs=[folder]
    )
    return spark.read.parquet(written.report)


def import_reply_submissions(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    out = scratch_path(spark, "reply-import")
    written = writes.reply_submissions_job(
        f.users, f.questions, f.replies, _batch(spark, folder, REPLY_SUBMISSIONS), out, inputs=[folder]
    )
    return spark.read.parquet(written.report)


def apply_question_saves(spark: SparkSession, folder: str) -> DataFrame:
    saves = _batch(spark, folder, QUESTION_SAVES)
    out = scratch_path(spark, "question-saves")
    written = writes.question_saves_job(read_forum(spark, folder).questions, saves, out, inputs=[folder])
    return read_table(spark, written.table, QUESTIONS)


def insert_reactions(spark: SparkSession, folder: str) -> DataFrame:
    """Both reaction tables after the waiting likes and follows."""
    f = read_forum(spark, folder)
    out = scratch_path(spark, "reactions")
    written = writes.reactions_job(f.likes, f.follows, _batch(spark, folder, REACTIONS), out, inputs=[folder])
    likes, follows = (
        read_table(spark, written[name].table, name).select(F.lit(name).alias("table_name"), "id", "user_id", "question_id")
        for name in (LIKES, FOLLOWS)
    )
    return likes.union(follows)


def import_forum_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the five tables after all waiting batches."""
    batches = {name: _batch(spark, folder, name) for name in BATCH_SCHEMAS}
    out = scratch_path(spark, "forum-batches")
    written = writes.forum_batches_job(read_forum(spark, folder), batches, out, inputs=[folder])
    return scan_forum(Forum.from_tables({name: read_table(spark, path, name) for name, path in written.items()}))


def run_insert_script(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the five tables that the insert script builds."""
    script = spark.read.schema(SCRIPT_SCHEMA).parquet(table_path(folder, INSERT_ROWS))
    written = run_script_job(script, scratch_path(spark, "script"), SCRIPT_DATABASE, inputs=[folder])
    return scan_forum(Forum.from_tables({name: read_table(spark, written[name], name) for name in FORUM_TABLES}))


def merge_duplicate_questions(spark: SparkSession, folder: str) -> DataFrame:
    """The questions that are left, with what was folded into them and what they now have."""
    f = read_forum(spark, folder)
    written = titles.merge_questions_job(f, scratch_path(spark, "merged-questions"), inputs=[folder])
    merged = spark.read.parquet(written.pop("merged_questions"))
    after = {name: read_table(spark, path, name) for name, path in written.items()}
    return titles.merged_question_counts(Forum.from_tables({"users": f.users, **after}), merged)


def _dedupe(spark: SparkSession, folder: str, name: str) -> DataFrame:
    edges = read_forum(spark, folder).table(name)
    out = scratch_path(spark, f"dedupe-{name}")
    metrics.dedupe_edges(edges).write.parquet(out)
    return spark.read.schema(SCHEMAS[name]).parquet(out).select(
        F.col("id"), F.col("user_id"), F.col("question_id")
    )


def dedupe_likes(spark: SparkSession, folder: str) -> DataFrame:
    return _dedupe(spark, folder, LIKES)


def dedupe_follows(spark: SparkSession, folder: str) -> DataFrame:
    return _dedupe(spark, folder, FOLLOWS)


def enforce_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that had to go for all references to hold."""
    written = cascades.enforce_foreign_keys_job(read_forum(spark, folder), scratch_path(spark, "enforced"), inputs=[folder])
    return spark.read.parquet(written["removed"])

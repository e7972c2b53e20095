"""Batch writes: inserts with generated ids, lookups by name, saves, and their jobs.

Parquet files are immutable and a job must never overwrite the table it is
reading, so every operator here returns new rows or a new table as a
DataFrame; the ``*_job`` functions write those to a separate location.

New ids continue from the table's largest id (0 for an empty table) without
gaps, in the order of the batch's own key; see
:func:`agora.functions.ordering.number_rows` for how that numbering stays
distributed and stable.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.functions.ordering import number_rows
from agora.schema import (
    FOLLOWS,
    LIKES,
    QUESTION_SAVES,
    QUESTION_SUBMISSIONS,
    QUESTIONS,
    REACTION_TABLES,
    REACTIONS,
    REPLIES,
    REPLY_SUBMISSIONS,
    REQUIRED_COLUMNS,
    SCHEMAS,
    USER_SAVES,
    USERS,
    Forum,
)


def largest_id(table: DataFrame) -> int:
    """The table's largest id, or 0 when it is empty (one value to the driver)."""
    value = table.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


def bulk_insert(
    table: DataFrame, rows: DataFrame, order_by: Sequence[Column | str], table_name: str
) -> tuple[DataFrame, DataFrame]:
    """Append ``rows`` to ``table`` with consecutive new ids in ``order_by`` order.

    Returns ``(new_rows, combined_table)``, both in the table's column order.
    """
    columns = SCHEMAS[table_name].names
    base = largest_id(table)
    numbered = number_rows(rows, order_by, "id", start=base + 1)
    new_rows = numbered.select(*columns)
    return new_rows, table.select(*columns).unionByName(new_rows)


def lookup_first(rows: DataFrame, rows_column: str, table: DataFrame, table_column: str, value_name: str) -> DataFrame:
    """Add ``value_name`` = lowest id of ``table`` whose ``table_column`` equals ``rows_column``.

    Exact, case- and blank-sensitive equality; no match or a null gives null.
    Only values that ``rows`` asks for are grouped. Both steps are stored, so
    adaptive execution can split a value that very many rows share, and nulls.
    """
    key = f"__lookup_{value_name}"
    asked = rows.select(F.col(rows_column).alias(key)).dropna().distinct().checkpoint()
    found = table.select(F.col(table_column).alias(key), "id").join(asked, key, "left_semi")
    firsts = found.groupBy(key).agg(F.min("id").alias(value_name)).checkpoint()
    return rows.join(firsts, rows[rows_column] == firsts[key], "left").drop(key)


def distinct_requests(batch: DataFrame, key: str) -> DataFrame:
    """One row per request id: retried deliveries repeat whole rows."""
    return batch.dropDuplicates([key])


class RejectedBatch(ValueError):
    """A write batch would leave a required column null; nothing is written."""


def insert_with_lookup(
    table: DataFrame,
    rows: DataFrame,
    lookups: Sequence[tuple[str, DataFrame, str, str]],
    order_by: Sequence[Column | str],
    table_name: str,
) -> tuple[DataFrame, DataFrame]:
    """Append rows whose foreign keys are found by looking up a value in another table.

    Each lookup is ``(rows_column, parent, parent_column, target_column)``:
    ``target_column`` becomes the lowest ``parent.id`` whose ``parent_column``
    equals ``rows_column`` (null when none). If a required column ends up
    null the whole batch is rejected, as a NOT NULL constraint would.
    """
    resolved = rows
    for rows_column, parent, parent_column, target in lookups:
        resolved = lookup_first(resolved, rows_column, parent, parent_column, target)
    required = REQUIRED_COLUMNS[table_name]
    if required:
        missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
        if not resolved.filter(missing).isEmpty():
            raise RejectedBatch(f"batch leaves a required column of {table_name} null: {list(required)}")
    return bulk_insert(table, resolved, order_by, table_name)


# User saves -----------------------------------------------------------------


def save_insert_users(users: DataFrame, saves: DataFrame) -> DataFrame:
    """New users from the save requests without an id: ``(request_id, id, fname, lname)``."""
    inserts = distinct_requests(saves, "request_id").filter(F.col("user_id").isNull())
    base = largest_id(users)
    numbered = number_rows(inserts.select("request_id", "fname", "lname"), ["request_id"], "id", start=base + 1)
    return numbered.select("request_id", "id", "fname", "lname")


def winning_updates(saves: DataFrame) -> DataFrame:
    """Per target id, the request that wins: latest ``requested_at``, ties to the larger request id.

    A max over a struct is an ordinary partial aggregate, so a user with very
    many updates is combined map-side. Retried copies cannot change a max.
    """
    return (
        saves.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max(F.struct("requested_at", "request_id", "fname", "lname")).alias("__win"))
        .select(
            "user_id",
            F.col("__win.request_id").alias("request_id"),
            F.col("__win.fname").alias("fname"),
            F.col("__win.lname").alias("lname"),
        )
    )


def apply_updates(users: DataFrame, winners: DataFrame) -> DataFrame:
    """Overwrite both names of every user with a winning update, nulls included."""
    changes = winners.select(
        F.col("user_id").alias("id"),
        F.lit(True).alias("__matched"),
        F.col("fname").alias("__fname"),
        F.col("lname").alias("__lname"),
    )
    joined = users.join(changes, "id", "left")
    matched = F.col("__matched").isNotNull()
    return joined.select(
        "id",
        F.when(matched, F.col("__fname")).otherwise(F.col("fname")).alias("fname"),
        F.when(matched, F.col("__lname")).otherwise(F.col("lname")).alias("lname"),
    )


def save_update_users(users: DataFrame, saves: DataFrame) -> DataFrame:
    """The users table after the save requests that carry an id; unknown ids change nothing."""
    return apply_updates(users.select(*SCHEMAS[USERS].names), winning_updates(saves))


def ignored_updates(users: DataFrame, saves: DataFrame) -> DataFrame:
    """Update requests naming no existing user: ``(request_id, user_id)``."""
    requests = distinct_requests(saves, "request_id").filter(F.col("user_id").isNotNull())
    return requests.join(users.select(F.col("id").alias("user_id")), "user_id", "left_anti").select(
        "request_id", "user_id"
    )


def apply_user_saves(users: DataFrame, saves: DataFrame) -> DataFrame:
    """The users table after a whole save batch: updates, then inserts after the old largest id."""
    updated = save_update_users(users, saves)
    inserted = save_insert_users(users, saves).select("id", "fname", "lname")
    return updated.unionByName(inserted)


def save(
    table: DataFrame,
    records: DataFrame,
    order_by: Sequence[str],
    table_name: str,
    insert_order: Sequence[str] | None = None,
) -> DataFrame:
    """Save records into any table: a set id updates that row, a null id inserts.

    This is not an upsert: a set id that names no row changes nothing. Among
    several records for one id the last by ``order_by`` wins, and new ids
    follow ``insert_order``, or ``order_by`` if it is not given.
    """
    columns = SCHEMAS[table_name].names
    values = [c for c in columns if c != "id"]
    order_key = F.struct(*order_by)
    winners = (
        records.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max(F.struct(order_key.alias("__order"), *values)).alias("__win"))
        .select("id", F.lit(True).alias("__matched"), *[F.col(f"__win.{c}").alias(f"__new_{c}") for c in values])
    )
    joined = table.select(*columns).join(winners, "id", "left")
    matched = F.col("__matched").isNotNull()
    updated = joined.select(
        "id", *[F.when(matched, F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c) for c in values]
    )
    inserts = records.filter(F.col("id").isNull()).drop("id")
    base = largest_id(table)
    new_rows = number_rows(inserts, list(insert_order or order_by), "id", start=base + 1).select(*columns)
    return updated.unionByName(new_rows)


# Question saves and reactions -------------------------------------------------


def apply_question_saves(questions: DataFrame, saves: DataFrame) -> DataFrame:
    """The questions table after a save batch; requests without an author change nothing.

    Of several updates to one question the latest ``requested_at`` wins, ties to
    the larger request id. New questions are numbered by request id.
    """
    accepted = distinct_requests(saves, "request_id").filter(F.col("author_id").isNotNull())
    records = accepted.withColumnRenamed("question_id", "id")
    return save(questions, records, ["requested_at", "request_id"], QUESTIONS, insert_order=["request_id"])


def complete_reaction() -> Column:
    """Whether a like or follow names both a user and a question, as its table requires."""
    return F.col("user_id").isNotNull() & F.col("question_id").isNotNull()


def insert_reactions(table: DataFrame, reactions: DataFrame, kind: str) -> DataFrame:
    """The table that reactions of ``kind`` belong to, with these appended in event id order."""
    wanted = reactions.filter((F.col("kind") == kind) & complete_reaction())
    return bulk_insert(table, distinct_requests(wanted, "event_id"), ["event_id"], REACTION_TABLES[kind])[1]


# Submissions ----------------------------------------------------------------


def import_question_submissions(users: DataFrame, questions: DataFrame, submissions: DataFrame) -> DataFrame:
    """Resolve each submission's author by first name and number the accepted ones.

    Output per distinct submission: ``(submission_id, accepted, question_id,
    author_id, title, body)``; the ids are null when no author was found.
    """
    subs = distinct_requests(submissions, "submission_id")
    resolved = lookup_first(subs, "author_fname", users, "fname", "author_id")
    accepted = resolved.filter(F.col("author_id").isNotNull())
    rejected = resolved.filter(F.col("author_id").isNull())
    base = largest_id(questions)
    numbered = number_rows(accepted, ["submission_id"], "question_id", start=base + 1)
    columns = ["submission_id", "accepted", "question_id", "author_id", "title", "body"]
    return numbered.withColumn("accepted", F.lit(True)).select(*columns).unionByName(
        rejected.select(
            "submission_id",
            F.lit(False).alias("accepted"),
            F.lit(None).cast("bigint").alias("question_id"),
            F.lit(None).cast("bigint").alias("author_id"),
            "title",
            "body",
        )
    )


def import_reply_submissions(
    users: DataFrame, questions: DataFrame, replies: DataFrame, submissions: DataFrame
) -> DataFrame:
    """Resolve question by title, parent by body and author by first name; number accepted replies.

    Lookups see the tables as they were before the batch, so a parent inside
    the same batch is not found. Rejected rows carry null ids.
    """
    subs = distinct_requests(submissions, "submission_id")
    resolved = lookup_first(subs, "question_title", questions, "title", "question_id")
    resolved = lookup_first(resolved, "parent_body", replies, "body", "parent_reply_id")
    resolved = lookup_first(resolved, "author_fname", users, "fname", "user_id")
    ok = F.col("question_id").isNotNull() & F.col("user_id").isNotNull()
    accepted = resolved.filter(ok)
    rejected = resolved.filter(~ok)
    base = largest_id(replies)
    numbered = number_rows(accepted, ["submission_id"], "reply_id", start=base + 1)
    columns = ["submission_id", "accepted", "reply_id", "question_id", "parent_reply_id", "user_id", "body"]
    null_id = F.lit(None).cast("bigint")
    return numbered.withColumn("accepted", F.lit(True)).select(*columns).unionByName(
        rejected.select(
            "submission_id",
            F.lit(False).alias("accepted"),
            null_id.alias("reply_id"),
            null_id.alias("question_id"),
            null_id.alias("parent_reply_id"),
            null_id.alias("user_id"),
            "body",
        )
    )


# Jobs that write ------------------------------------------------------------


@dataclass(frozen=True)
class WrittenBatch:
    """Where a write job put its outputs."""

    table: str
    quarantine: str | None = None
    report: str | None = None


def write_table(df: DataFrame, path: str) -> None:
    # Overwrite makes a re-run replace its own earlier output; the target is
    # always a location of this job's own, never one of its inputs.
    df.write.mode("overwrite").parquet(path)


def refuse_inputs(written: Sequence[str], inputs: Sequence[str]) -> None:
    """Stop before a written folder is, holds or lies in something that the job reads."""

    def parts(path: str) -> list[str]:
        return [p for p in path.removeprefix("file:").split("/") if p]

    for out in written:
        for source in inputs:
            one, other = parts(out), parts(source)
            shared = min(len(one), len(other))
            if one[:shared] == other[:shared]:
                raise ValueError(f"refusing to write {out}, which overlaps the input {source}")


def user_saves_job(users: DataFrame, saves: DataFrame, out: str, inputs: Sequence[str] = ()) -> WrittenBatch:
    """Write the users table after a save batch, and the update requests that were ignored."""
    refuse_inputs([f"{out}/users", f"{out}/ignored_updates"], inputs)
    write_table(apply_user_saves(users, saves), f"{out}/users")
    write_table(ignored_updates(users, saves), f"{out}/ignored_updates")
    return WrittenBatch(table=f"{out}/users", report=f"{out}/ignored_updates")


def user_inserts_job(users: DataFrame, saves: DataFrame, out: str, inputs: Sequence[str] = ()) -> WrittenBatch:
    """Write the users table with the new users of a save batch, and these rows on their own."""
    refuse_inputs([f"{out}/users", f"{out}/new_users"], inputs)
    new_rows = save_insert_users(users, saves)
    write_table(new_rows, f"{out}/new_users")
    new_rows = users.sparkSession.read.schema(new_rows.schema).parquet(f"{out}/new_users")
    columns = SCHEMAS[USERS].names
    write_table(users.select(*columns).unionByName(new_rows.select(*columns)), f"{out}/users")
    return WrittenBatch(table=f"{out}/users", report=f"{out}/new_users")


def _write_submissions(
    table: DataFrame, new_rows: DataFrame, outcomes: DataFrame, submissions: DataFrame, reason: str, name: str, out: str
) -> WrittenBatch:
    """Write a table with its accepted rows, the rejected submissions as they came, and all outcomes."""
    write_table(table.select(*new_rows.columns).unionByName(new_rows), f"{out}/{name}")
    rejected = outcomes.filter("NOT accepted").select("submission_id")
    returned = distinct_requests(submissions, "submission_id").join(rejected, "submission_id", "left_semi")
    write_table(returned.withColumn("reason", F.lit(reason)), f"{out}/quarantine")
    write_table(outcomes, f"{out}/outcomes")
    return WrittenBatch(table=f"{out}/{name}", quarantine=f"{out}/quarantine", report=f"{out}/outcomes")


def question_submissions_job(
    users: DataFrame, questions: DataFrame, submissions: DataFrame, out: str, inputs: Sequence[str] = ()
) -> WrittenBatch:
    """Write the questions table with a batch's accepted questions, and quarantine the others.

    The table is a new version beside the old one. Running the same batch on the
    same old version again gives the same ids and replaces the output.
    """
    refuse_inputs([f"{out}/{part}" for part in ("questions", "quarantine", "outcomes")], inputs)
    outcomes = import_question_submissions(users, questions, submissions).checkpoint(eager=True)
    accepted = outcomes.filter("accepted").select(F.col("question_id").alias("id"), "title", "body", "author_id")
    return _write_submissions(questions, accepted, outcomes, submissions, "author_not_found", "questions", out)


def reply_submissions_job(
    users: DataFrame,
    questions: DataFrame,
    replies: DataFrame,
    submissions: DataFrame,
    out: str,
    inputs: Sequence[str] = (),
) -> WrittenBatch:
    """Write the replies table with a batch's accepted replies, and quarantine the others."""
    refuse_inputs([f"{out}/{part}" for part in ("replies", "quarantine", "outcomes")], inputs)
    outcomes = import_reply_submissions(users, questions, replies, submissions).checkpoint(eager=True)
    accepted = outcomes.filter("accepted").select(
        F.col("reply_id").alias("id"), "question_id", "parent_reply_id", "user_id", "body"
    )
    return _write_submissions(replies, accepted, outcomes, submissions, "question_or_author_not_found", "replies", out)


def question_saves_job(questions: DataFrame, saves: DataFrame, out: str, inputs: Sequence[str] = ()) -> WrittenBatch:
    """Write the questions table after a save batch, and quarantine requests without an author."""
    refuse_inputs([f"{out}/questions", f"{out}/quarantine"], inputs)
    write_table(apply_question_saves(questions, saves), f"{out}/questions")
    rejected = distinct_requests(saves.filter(F.col("author_id").isNull()), "request_id")
    write_table(rejected.withColumn("reason", F.lit("no_author")), f"{out}/quarantine")
    return WrittenBatch(table=f"{out}/questions", quarantine=f"{out}/quarantine")


def reactions_job(
    likes: DataFrame, follows: DataFrame, reactions: DataFrame, out: str, inputs: Sequence[str] = ()
) -> dict[str, WrittenBatch]:
    """Write the likes and follows tables with new reactions, and quarantine incomplete ones.

    Reactions of another kind are left out. The result names the output of each table.
    """
    refuse_inputs([f"{out}/{part}" for part in (LIKES, FOLLOWS, "quarantine")], inputs)
    tables = {LIKES: likes, FOLLOWS: follows}
    for kind, name in REACTION_TABLES.items():
        write_table(insert_reactions(tables[name], reactions, kind), f"{out}/{name}")
    rejected = reactions.filter(F.col("kind").isin(*REACTION_TABLES) & ~complete_reaction())
    write_table(distinct_requests(rejected, "event_id").withColumn("reason", F.lit("no_user_or_question")), f"{out}/quarantine")
    return {name: WrittenBatch(table=f"{out}/{name}", quarantine=f"{out}/quarantine") for name in tables}


def forum_batches_job(
    forum: Forum, batches: dict[str, DataFrame], out: str, inputs: Sequence[str] = ()
) -> dict[str, str]:
    """Apply all waiting batches in turn and write the five tables; gives where each one lies.

    User saves come first, then question saves, question submissions, reply
    submissions and reactions, each on what the steps before wrote. Every step has
    its own folder in ``out``, with its quarantine. The given tables stay as they
    are, so that running it again starts from them and replaces what a stopped run left.
    """
    refuse_inputs([out], inputs)

    def stored(written: WrittenBatch, name: str) -> DataFrame:
        return forum.users.sparkSession.read.schema(SCHEMAS[name]).parquet(written.table)

    saved_users = user_saves_job(forum.users, batches[USER_SAVES], f"{out}/{USER_SAVES}")
    users = stored(saved_users, USERS)
    saved_questions = question_saves_job(forum.questions, batches[QUESTION_SAVES], f"{out}/{QUESTION_SAVES}")
    asked = question_submissions_job(
        users, stored(saved_questions, QUESTIONS), batches[QUESTION_SUBMISSIONS], f"{out}/{QUESTION_SUBMISSIONS}"
    )
    answered = reply_submissions_job(
        users, stored(asked, QUESTIONS), forum.replies, batches[REPLY_SUBMISSIONS], f"{out}/{REPLY_SUBMISSIONS}"
    )
    reacted = reactions_job(forum.likes, forum.follows, batches[REACTIONS], f"{out}/{REACTIONS}")
    return {
        USERS: saved_users.table,
        QUESTIONS: asked.table,
        REPLIES: answered.table,
        **{name: written.table for name, written in reacted.items()},
    }

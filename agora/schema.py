"""Declared shape of the forum store: five tables, their keys and links.

Parquet cannot enforce a primary key, a NOT NULL column or a foreign key, so
the constraints live here as data and the checks in
:mod:`agora.operators.checks` test them over whole tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USERS = "users"
QUESTIONS = "questions"
FOLLOWS = "question_follows"
REPLIES = "replies"
LIKES = "question_likes"

FORUM_TABLES = (USERS, QUESTIONS, FOLLOWS, REPLIES, LIKES)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    # Parquet hands every column back as nullable, so the read schema is
    # nullable throughout; REQUIRED_COLUMNS below states what must be present.
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    USERS: _struct(("id", T.LongType()), ("fname", T.StringType()), ("lname", T.StringType())),
    QUESTIONS: _struct(
        ("id", T.LongType()),
        ("title", T.StringType()),
        ("body", T.StringType()),
        ("author_id", T.LongType()),
    ),
    FOLLOWS: _struct(("id", T.LongType()), ("user_id", T.LongType()), ("question_id", T.LongType())),
    REPLIES: _struct(
        ("id", T.LongType()),
        ("question_id", T.LongType()),
        ("parent_reply_id", T.LongType()),
        ("user_id", T.LongType()),
        ("body", T.StringType()),
    ),
    LIKES: _struct(("id", T.LongType()), ("user_id", T.LongType()), ("question_id", T.LongType())),
}

# Raw write batches received by the load and save jobs.
USER_SAVES = "user_saves"
QUESTION_SAVES = "question_saves"
QUESTION_SUBMISSIONS = "question_submissions"
REPLY_SUBMISSIONS = "reply_submissions"
REACTIONS = "reactions"

BATCH_SCHEMAS: dict[str, T.StructType] = {
    USER_SAVES: _struct(
        ("request_id", T.LongType()),
        ("user_id", T.LongType()),
        ("fname", T.StringType()),
        ("lname", T.StringType()),
        ("requested_at", T.TimestampType()),
    ),
    QUESTION_SAVES: _struct(
        ("request_id", T.LongType()),
        ("question_id", T.LongType()),
        ("title", T.StringType()),
        ("body", T.StringType()),
        ("author_id", T.LongType()),
        ("requested_at", T.TimestampType()),
    ),
    QUESTION_SUBMISSIONS: _struct(
        ("submission_id", T.LongType()),
        ("author_fname", T.StringType()),
        ("title", T.StringType()),
        ("body", T.StringType()),
        ("submitted_at", T.TimestampType()),
    ),
    REPLY_SUBMISSIONS: _struct(
        ("submission_id", T.LongType()),
        ("question_title", T.StringType()),
        ("parent_body", T.StringType()),
        ("author_fname", T.StringType()),
        ("body", T.StringType()),
        ("submitted_at", T.TimestampType()),
    ),
    REACTIONS: _struct(
        ("event_id", T.LongType()),
        ("kind", T.StringType()),
        ("user_id", T.LongType()),
        ("question_id", T.LongType()),
        ("occurred_at", T.TimestampType()),
    ),
}

# A script of insert statements; its rows name what they refer to.
INSERT_ROWS = "insert_rows"
SCRIPT_SCHEMA = _struct(
    ("row_id", T.LongType()),
    ("statement_id", T.LongType()),
    ("table_name", T.StringType()),
    *((name, T.StringType()) for name in ("fname", "lname", "title", "body", "user_fname", "question_title", "parent_body")),
)

# Which table a reaction of each kind is stored in.
REACTION_TABLES = {"like": LIKES, "follow": FOLLOWS}

# Columns declared NOT NULL besides the primary key.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    USERS: (),
    QUESTIONS: ("author_id",),
    FOLLOWS: ("user_id", "question_id"),
    REPLIES: ("question_id", "user_id"),
    LIKES: ("user_id", "question_id"),
}

# Declared, unenforced references: (child table, child column, parent table).
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    (QUESTIONS, "author_id", USERS),
    (FOLLOWS, "user_id", USERS),
    (FOLLOWS, "question_id", QUESTIONS),
    (REPLIES, "question_id", QUESTIONS),
    (REPLIES, "parent_reply_id", REPLIES),
    (REPLIES, "user_id", USERS),
    (LIKES, "user_id", USERS),
    (LIKES, "question_id", QUESTIONS),
)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order, cast to the declared types."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Forum:
    """The five forum tables as lazy DataFrames."""

    users: DataFrame
    questions: DataFrame
    follows: DataFrame
    replies: DataFrame
    likes: DataFrame

    def table(self, name: str) -> DataFrame:
        return {
            USERS: self.users,
            QUESTIONS: self.questions,
            FOLLOWS: self.follows,
            REPLIES: self.replies,
            LIKES: self.likes,
        }[name]

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in FORUM_TABLES}

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "Forum":
        return cls(
            users=tables[USERS],
            questions=tables[QUESTIONS],
            follows=tables[FOLLOWS],
            replies=tables[REPLIES],
            likes=tables[LIKES],
        )

    @classmethod
    def from_rows(cls, spark: SparkSession, rows: dict[str, list[tuple]]) -> "Forum":
        """Build a forum from Python rows; missing tables are empty."""
        return cls.from_tables(
            {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in FORUM_TABLES}
        )

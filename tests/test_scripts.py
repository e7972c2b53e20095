"""Insert scripts whose outcome is worked out by hand."""

from __future__ import annotations

import uuid

from agora.schema import FOLLOWS, FORUM_TABLES, LIKES, QUESTIONS, REPLIES, SCRIPT_SCHEMA, USERS
from agora.sources.scripts import run_script_job

COLUMNS = ("fname", "lname", "title", "body", "user_fname", "question_title", "parent_body")


def script(spark, statements):
    """A script from ``(statement_id, table, [values of each row])``."""
    rows = [(number, table, values) for number, table, many in statements for values in many]
    return spark.createDataFrame([(i, n, t, *(v.get(c) for c in COLUMNS)) for i, (n, t, v) in enumerate(rows, 1)], SCRIPT_SCHEMA)


STATEMENTS = [
    (10, USERS, [{"fname": "Ada", "lname": "A"}, {"fname": None}, {"fname": "Bo", "lname": "B"}]),
    # Refers to a user of the same statement number, who is not there yet.
    (10, QUESTIONS, [{"title": "Too early?", "user_fname": "Ada"}]),
    (20, QUESTIONS, [{"title": "How?", "user_fname": "Bo"}, {"title": "Why?", "body": "b", "user_fname": "Ada"}]),
    (30, QUESTIONS, [{"title": "Lost?", "user_fname": "Ada"}, {"title": "Who?", "user_fname": "ada"}]),  # other case: all rejected
    (30, USERS, [{"fname": "Ada", "lname": "second"}, {"fname": "Cy"}]),
    (40, QUESTIONS, [{"title": "How?", "user_fname": "Cy"}]),
    (50, REPLIES, [{"body": "Like this", "user_fname": "Ada", "question_title": "How?"}, {"body": "And so", "user_fname": "Cy", "question_title": "Why?", "parent_body": "Like this"}]),
    (60, REPLIES, [{"body": "Like this", "user_fname": "Bo", "question_title": "How?", "parent_body": "Like this"}, {"body": None, "user_fname": "Bo", "question_title": "How?", "parent_body": "unknown"}]),
    (60, LIKES, [{"user_fname": "Cy", "question_title": "How?"}, {"user_fname": "Cy", "question_title": "How?"}]),
    (70, LIKES, [{"user_fname": "Cy", "question_title": "How?"}, {"user_fname": None, "question_title": "How?"}]),
    (80, LIKES, [{"user_fname": "Bo", "question_title": "Why?"}]),
    (80, FOLLOWS, [{"user_fname": "Ada", "question_title": "Lost?"}]),  # a question that was rejected
    (90, "badges", [{"fname": "x"}]),
]


def test_statements_are_stored_whole_or_not_at_all(spark, tmp_path):
    database = f"script_{uuid.uuid4().hex[:8]}"
    frame = script(spark, STATEMENTS)
    for run in ("first", "again"):
        written = run_script_job(frame.repartition(3), str(tmp_path / run), database)
        stored = {name: sorted(tuple(r) for r in spark.table(f"{database}.{name}").collect()) for name in FORUM_TABLES}
        assert stored == {
            USERS: [(1, "Ada", "A"), (2, None, None), (3, "Bo", "B"), (4, "Ada", "second"), (5, "Cy", None)],
            QUESTIONS: [(1, "How?", None, 3), (2, "Why?", "b", 1), (3, "How?", None, 5)],
            # A parent of the same statement is not there yet.
            REPLIES: [(1, 1, None, 1, "Like this"), (2, 2, None, 5, "And so"), (3, 1, 1, 3, "Like this"), (4, 1, None, 3, None)],
            LIKES: [(1, 5, 1), (2, 5, 1), (3, 3, 2)],
            FOLLOWS: [],
        }
        rejected = {(r.table_name, r.statement_id) for r in spark.read.parquet(written["rejected_rows"]).collect()}
        assert rejected == {(QUESTIONS, 10), (QUESTIONS, 30), (LIKES, 70), (FOLLOWS, 80)}


def test_an_empty_script_gives_empty_tables(spark, tmp_path):
    database = f"script_{uuid.uuid4().hex[:8]}"
    run_script_job(script(spark, []), str(tmp_path / "out"), database)
    assert all(spark.table(f"{database}.{name}").count() == 0 for name in FORUM_TABLES)

"""Building a forum from a script of insert statements.

The rows of a script name what they refer to: an author by first name, a question by
title, a parent reply by its text. Every statement is stored as a whole or, if a
row lacks a required reference, not at all, and sees only what earlier statements stored.

Statements are not run one by one. The lowest id with a name belongs to the first stored
row that has it, so a later statement refers to that row and an earlier one to none. And
whether a reply is stored does not depend on other replies. So each table is resolved at
once, in the order users, questions, and those that refer to both.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.ordering import number_rows
from agora.operators.writes import refuse_inputs, write_table
from agora.schema import FOLLOWS, FORUM_TABLES, LIKES, QUESTIONS, REPLIES, REQUIRED_COLUMNS, SCHEMAS, USERS
from agora.sources.tables import create_tables, drop_tables


def _first_with(stored: DataFrame, column: str) -> DataFrame:
    """For each value of a column the lowest id that has it, and the statement that stored that row."""
    first = stored.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("__value"))
    # Stored, so that a join can split a value that very many rows name.
    return first.agg(F.min(F.struct("id", "statement_id")).alias("__first")).checkpoint()


def _refer(rows: DataFrame, named_by: str, first: DataFrame, column: str) -> DataFrame:
    """Add ``column``: the id of the first row with that name, if an earlier statement stored it."""
    earlier = F.col("__first.statement_id") < F.col("statement_id")
    found = rows.join(first, F.col(named_by) == F.col("__value"), "left")
    return found.withColumn(column, F.when(earlier, F.col("__first.id"))).drop("__value", "__first")


def _store(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Rows of whole statements with their new ids, and the rows of statements that lack a required value."""
    required = REQUIRED_COLUMNS[name]
    if not required:
        return number_rows(rows, ["statement_id", "row_id"], "id"), rows.limit(0)
    rows = rows.checkpoint()
    lacking = reduce(lambda a, b: a | b, [F.col(column).isNull() for column in required])
    broken = rows.filter(lacking).select("statement_id").distinct().checkpoint()
    kept = rows.join(broken, "statement_id", "left_anti")
    return number_rows(kept, ["statement_id", "row_id"], "id"), rows.join(broken, "statement_id", "left_semi")


def resolve_script(script: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """The five tables that a script gives, and ``(table_name, statement_id, row_id)`` of what it rejects.

    Names match exactly; a null or unknown one refers to nothing. Ids count from 1 in each
    table, by statement and row. Rows for other tables are skipped.
    """

    def of(name: str) -> DataFrame:
        return script.filter(F.col("table_name") == name)

    stored, rejected = {}, {}
    stored[USERS], rejected[USERS] = _store(of(USERS), USERS)
    user = _first_with(stored[USERS], "fname")
    stored[QUESTIONS], rejected[QUESTIONS] = _store(_refer(of(QUESTIONS), "user_fname", user, "author_id"), QUESTIONS)
    question = _first_with(stored[QUESTIONS], "title")
    for name in (FOLLOWS, LIKES, REPLIES):
        rows = _refer(_refer(of(name), "user_fname", user, "user_id"), "question_title", question, "question_id")
        stored[name], rejected[name] = _store(rows, name)
    stored[REPLIES] = _refer(stored[REPLIES], "parent_body", _first_with(stored[REPLIES], "body"), "parent_reply_id")
    tables = {name: stored[name].select(*SCHEMAS[name].names) for name in FORUM_TABLES}
    quarantine = [rejected[name].select("table_name", "statement_id", "row_id") for name in FORUM_TABLES]
    return tables, reduce(DataFrame.union, quarantine)


def run_script_job(script: DataFrame, out: str, database: str, inputs: Sequence[str] = ()) -> dict[str, str]:
    """Build a fresh forum from ``script`` under ``out`` as the tables of ``database``.

    Writes each table and ``rejected_rows`` and gives where each lies. Old tables of
    the catalog are replaced once the new ones are complete, so a run that is stopped leaves
    them as they were and a repeated one gives the same tables.
    """
    spark = script.sparkSession
    written = {name: f"{out}/{name}" for name in (*FORUM_TABLES, "rejected_rows")}
    refuse_inputs(list(written.values()), inputs)
    tables, rejected = resolve_script(script)
    for name, table in tables.items():
        write_table(table, written[name])
    write_table(rejected, written["rejected_rows"])
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{out}/_catalog'")
    drop_tables(spark, database)
    create_tables(spark, out, database)
    return written

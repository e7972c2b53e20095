"""Remove every row with a broken reference, and all that depends on it."""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.operators.checks import check_foreign_keys
from agora.operators.writes import refuse_inputs, write_table
from agora.schema import FOLLOWS, FORUM_TABLES, LIKES, QUESTIONS, REPLIES, SCHEMAS, Forum


def _answers_below(replies: DataFrame, removed: DataFrame) -> DataFrame:
    """Ids of replies that answer a removed one through any number of steps.

    Pointers jump twice as far in every round. A reply is done when its pointer meets
    a removed reply, or one whose walk has ended without any.
    """
    links = replies.filter(F.col("parent_reply_id").isNotNull()).select("id", F.col("parent_reply_id").alias("ptr"))
    active = links.join(removed, "id", "left_anti").checkpoint()
    fallen = [removed]
    before, left = None, active.count()
    # Of replies that are ever done, some are done in every round; the rest lie on or below whole loops.
    while left and left != before:
        gone = reduce(lambda a, b: a.union(b), fallen).select(F.col("id").alias("ptr"), F.lit(None).cast("bigint").alias("next"))
        target = gone.union(active.select(F.col("id").alias("ptr"), F.col("ptr").alias("next")))
        moved = active.join(target, "ptr").select("id", F.col("next").alias("ptr")).checkpoint()
        fallen.append(moved.filter("ptr IS NULL").select("id"))
        active = moved.filter("ptr IS NOT NULL")
        before, left = left, active.count()
    return reduce(lambda a, b: a.union(b), fallen[1:], removed.limit(0))


def dependent_rows(forum: Forum) -> DataFrame:
    """``(table_name, id, direct)``: the rows to remove so that all references hold in what remains.

    ``direct`` tells rows that themselves name a missing row from those that only go
    because others do. No smaller removal does. A null is no reference.
    """
    direct = check_foreign_keys(forum).select("table_name", "id").distinct().checkpoint()
    questions = direct.filter(F.col("table_name") == QUESTIONS).select(F.col("id").alias("question_id"))

    def also(name: str) -> DataFrame:
        """Rows of a table that belong to a removed question and name no missing row themselves."""
        found = forum.table(name).join(questions, "question_id", "left_semi").select("id")
        return found.join(direct.filter(F.col("table_name") == name), "id", "left_anti")

    replies = also(REPLIES).checkpoint()
    removed = replies.union(direct.filter(F.col("table_name") == REPLIES).select("id"))
    replies = replies.union(_answers_below(forum.replies, removed))
    dependent = {FOLLOWS: also(FOLLOWS), LIKES: also(LIKES), REPLIES: replies}
    rows = [frame.select(F.lit(name).alias("table_name"), "id", F.lit(False).alias("direct")) for name, frame in dependent.items()]
    return reduce(lambda a, b: a.union(b), rows, direct.withColumn("direct", F.lit(True)))


def enforce_foreign_keys_job(forum: Forum, out: str, inputs: Sequence[str] = ()) -> dict[str, str]:
    """Write the five tables without rows that break references, and those rows apart.

    Gives where each table lies, the removed rows with all their columns under
    ``removed_<table>`` and the list of them under ``removed``.
    """
    written = {name: f"{out}/{name}" for name in ("removed", *FORUM_TABLES, *(f"removed_{t}" for t in FORUM_TABLES))}
    refuse_inputs(list(written.values()), inputs)
    write_table(dependent_rows(forum), written["removed"])
    removed = forum.users.sparkSession.read.schema("table_name string, id bigint, direct boolean").parquet(written["removed"])
    for name in FORUM_TABLES:
        gone, rows = removed.filter(F.col("table_name") == name).select("id"), forum.table(name).select(*SCHEMAS[name].names)
        write_table(rows.join(gone, "id", "left_anti").select(*rows.columns), written[name])
        write_table(rows.join(gone, "id", "left_semi").select(*rows.columns), written[f"removed_{name}"])
    return written

"""Table-wide constraint checks: primary keys, required columns, references.

The store declares these constraints but cannot enforce them on Parquet, so
each check returns its violations as rows. Every check is a single pass of
aggregations or anti-joins per table; nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.sizes import broadcast_if_few, deal_by
from agora.schema import FOREIGN_KEYS, FORUM_TABLES, REQUIRED_COLUMNS, Forum


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def primary_key_violations(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, column_name, id, rows)`` for each repeated id, plus one row for null ids.

    Nearly all ids differ, so each is kept in memory until all are read. They are dealt to as
    many tasks as it takes for each to hold few.
    """
    ids, rows = df.select("id"), F.count(F.lit(1)).alias("rows")
    per_id = deal_by(ids.filter("id IS NOT NULL"), "id").groupBy("id").agg(rows).filter("rows >= 2")
    bad = per_id.union(ids.filter("id IS NULL").groupBy("id").agg(rows))
    return bad.select(
        F.lit(table_name).alias("table_name"),
        F.lit("id").alias("column_name"),
        F.col("id").cast("bigint").alias("id"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def check_primary_key(forum: Forum) -> DataFrame:
    """Ids that are null or repeated in any of the five tables."""
    return _union([primary_key_violations(forum.table(t), t) for t in FORUM_TABLES])


def not_null_violations(df: DataFrame, table_name: str, columns: tuple[str, ...]) -> DataFrame | None:
    frames = [
        df.filter(F.col(c).isNull()).select(
            F.lit(table_name).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col("id").cast("bigint").alias("id"),
        )
        for c in columns
    ]
    return _union(frames) if frames else None


def check_not_null(forum: Forum) -> DataFrame:
    """``(table_name, column_name, id)`` per row and required column that is null."""
    frames = [
        v
        for t in FORUM_TABLES
        if (v := not_null_violations(forum.table(t), t, REQUIRED_COLUMNS[t])) is not None
    ]
    return _union(frames)


def foreign_key_violations(child: DataFrame, child_table: str, column: str, parent: DataFrame) -> DataFrame:
    """Child rows whose non-null ``column`` names no parent id.

    Values are looked up once each; only rows of missing ones are fetched, in a
    join that adaptive execution can split if very many rows share a value.
    """
    refs = child.select("id", F.col(column).alias("missing_value")).filter("missing_value IS NOT NULL")
    values = refs.select("missing_value").distinct()
    missing = values.join(parent.select(F.col("id").alias("missing_value")), "missing_value", "left_anti")
    orphans = refs.join(broadcast_if_few(missing.checkpoint()), "missing_value", "left_semi")
    return orphans.select(
        F.lit(child_table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col("id").cast("bigint").alias("id"),
        F.col("missing_value").cast("bigint").alias("missing_value"),
    )


def check_foreign_keys(forum: Forum) -> DataFrame:
    """Every non-null foreign-key value, over the eight references, naming no parent row."""
    return _union(
        [
            foreign_key_violations(forum.table(child), child, column, forum.table(parent))
            for child, column, parent in FOREIGN_KEYS
        ]
    )


def validate_forum_integrity(forum: Forum) -> DataFrame:
    """All violations in one report: ``(table_name, column_name, id, problem)``.

    ``null_id`` once per row with a null id, ``duplicate_id`` once per repeated
    id, ``null_value`` per null required column, ``missing_reference`` per
    dangling reference.
    """
    frames = []
    for t in FORUM_TABLES:
        df = forum.table(t)
        frames.append(
            df.filter(F.col("id").isNull()).select(
                F.lit(t).alias("table_name"),
                F.lit("id").alias("column_name"),
                F.col("id").cast("bigint").alias("id"),
                F.lit("null_id").alias("problem"),
            )
        )
        frames.append(
            primary_key_violations(df, t)
            .filter(F.col("id").isNotNull())
            .select("table_name", "column_name", "id", F.lit("duplicate_id").alias("problem"))
        )
        nulls = not_null_violations(df, t, REQUIRED_COLUMNS[t])
        if nulls is not None:
            frames.append(nulls.withColumn("problem", F.lit("null_value")))
    frames.append(
        check_foreign_keys(forum)
        .drop("missing_value")
        .withColumn("problem", F.lit("missing_reference"))
    )
    return _union(frames)

"""Loading the five forum tables from raw files into a clean, typed store.

A raw row is rejected when its id is null, when its id occurs on more than
one row of its table (every such row goes), or when a required column is
null. Broken references are legal and kept. Rejected rows go to a quarantine
with their table, id and reason; kept rows are written byte for byte.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.sizes import broadcast_if_few
from agora.schema import FORUM_TABLES, REQUIRED_COLUMNS, SCHEMAS, conform
from agora.sources.tables import create_tables, drop_tables


QUARANTINE_SCHEMA = "table_name string, id bigint, reason string"


def classify_rows(raw: DataFrame, table_name: str) -> DataFrame:
    """Add ``reason``: null when the row is kept, else why it is rejected.

    Repeated ids are found on the id column alone. Few of them travel to the rows, so
    that texts are not shuffled; many are joined as a table.
    """
    df = conform(raw, SCHEMAS[table_name])
    repeated = (
        df.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("__rows"))
        .filter("__rows > 1")
        .select("id", F.lit(True).alias("__repeated"))
        .checkpoint()
    )
    flagged = df.join(broadcast_if_few(repeated), "id", "left")
    reason = F.when(F.col("id").isNull(), F.lit("null_id")).when(
        F.col("__repeated").isNotNull(), F.lit("duplicate_id")
    )
    for column in REQUIRED_COLUMNS[table_name]:
        reason = reason.when(F.col(column).isNull(), F.lit(f"null_{column}"))
    return flagged.select(*SCHEMAS[table_name].names, reason.alias("reason"))


def load_forum_tables(
    spark: SparkSession,
    sources: dict[str, str],
    dest: str,
    database: str | None = None,
) -> DataFrame:
    """Load raw Parquet at ``sources[table]`` into ``dest/<table>``; quarantine the rest.

    Once all are written, the five catalog tables in ``database`` (when given) are
    dropped and created anew over the written files: a re-run replaces the store
    rather than appending, and a stopped run leaves the old one. Returns ``(table_name, rows_written,
    rows_rejected)`` read back from what was written.
    """
    summaries = []
    for name in FORUM_TABLES:
        if sources[name].rstrip("/").startswith(dest.rstrip("/") + "/"):
            raise ValueError(f"source {sources[name]} lies inside the destination {dest}")
        raw = spark.read.schema(SCHEMAS[name]).parquet(sources[name])
        classified = classify_rows(raw, name)
        kept_path = f"{dest}/{name}"
        quarantine_path = f"{dest}/_quarantine/{name}"
        classified.filter(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(kept_path)
        classified.filter(F.col("reason").isNotNull()).select(
            F.lit(name).alias("table_name"), "id", "reason"
        ).write.mode("overwrite").parquet(quarantine_path)
        written = spark.read.schema(SCHEMAS[name]).parquet(kept_path).select(
            F.lit(1).alias("__written"), F.lit(0).alias("__rejected")
        )
        rejected = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path).select(
            F.lit(0).alias("__written"), F.lit(1).alias("__rejected")
        )
        summaries.append(
            written.unionByName(rejected).agg(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum("__written"), F.lit(0)).cast("bigint").alias("rows_written"),
                F.coalesce(F.sum("__rejected"), F.lit(0)).cast("bigint").alias("rows_rejected"),
            )
        )
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{dest}/_catalog'")
        drop_tables(spark, database)
        create_tables(spark, dest, database)
    return reduce(lambda a, b: a.unionByName(b), summaries)

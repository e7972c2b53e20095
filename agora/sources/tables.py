"""Reading the forum tables and batches, and managing them in the catalog.

Every read applies the declared schema, so no schema is ever inferred and a
projection reaches the Parquet scan as a pruned ``ReadSchema``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.schema import BATCH_SCHEMAS, FORUM_TABLES, SCHEMAS, Forum


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as one Parquet file or folder in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """All rows and columns of one forum table, under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_batch(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A raw write batch (user saves or submissions) under its declared schema."""
    return spark.read.schema(BATCH_SCHEMAS[name]).parquet(path)


def read_forum(spark: SparkSession, folder: str) -> Forum:
    """The five forum tables stored side by side in ``folder``."""
    return Forum.from_tables(
        {name: read_table(spark, table_path(folder, name), name) for name in FORUM_TABLES}
    )


def scan_all(forum: Forum, name: str) -> DataFrame:
    """Every row of one of the five tables, columns in schema order."""
    return forum.table(name).select(*SCHEMAS[name].names)


def scan_forum(forum: Forum) -> DataFrame:
    """Every row of all five tables: ``table_name`` and the columns of each, null where a table lacks one."""
    columns = list(dict.fromkeys(c for name in FORUM_TABLES for c in SCHEMAS[name].names))
    tables = [scan_all(forum, name).withColumn("table_name", F.lit(name)) for name in FORUM_TABLES]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    return rows.select("table_name", *columns)


def _qualified(database: str | None, name: str) -> str:
    return f"`{database}`.`{name}`" if database else f"`{name}`"


def drop_tables(spark: SparkSession, database: str | None = None) -> None:
    """Drop the five forum tables from the catalog; missing tables are fine."""
    for name in FORUM_TABLES:
        spark.sql(f"DROP TABLE IF EXISTS {_qualified(database, name)}")


def create_tables(spark: SparkSession, location: str, database: str | None = None) -> None:
    """Create the five tables, typed, over the Parquet files in ``location``.

    A table without files there starts empty. Fails if one of them already exists in
    the catalog, as a plain CREATE TABLE does.
    """
    for name in FORUM_TABLES:
        path = f"{location.rstrip('/')}/{name}"
        spark.createDataFrame([], SCHEMAS[name]).write.mode("ignore").parquet(path)
        spark.catalog.createTable(
            _qualified(database, name).replace("`", ""),
            path=path,
            source="parquet",
            schema=SCHEMAS[name],
        )

"""Creating, dropping and loading the forum store in the catalog."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from agora.schema import FORUM_TABLES, SCHEMAS
from agora.sources.loader import QUARANTINE_SCHEMA, load_forum_tables
from agora.sources.tables import create_tables, drop_tables, table_path


@pytest.fixture
def database(spark, tmp_path):
    name = f"store_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/db'")
    return name


def test_create_then_drop_tables(spark, database, tmp_path):
    drop_tables(spark, database)
    create_tables(spark, str(tmp_path / "tables"), database)
    listed = sorted(t.name for t in spark.catalog.listTables(database))
    assert listed == sorted(FORUM_TABLES)
    for name in FORUM_TABLES:
        table = spark.table(f"{database}.{name}")
        assert table.count() == 0
        assert [f.name for f in table.schema.fields] == SCHEMAS[name].names
    with pytest.raises(Exception):
        create_tables(spark, str(tmp_path / "again"), database)
    drop_tables(spark, database)
    drop_tables(spark, database)
    assert spark.catalog.listTables(database) == []


def test_load_replaces_on_rerun(spark, data_root, database, tmp_path):
    folder = str(data_root / "odd")
    sources = {name: table_path(folder, name) for name in FORUM_TABLES}
    first = {r.table_name: (r.rows_written, r.rows_rejected) for r in load_forum_tables(spark, sources, str(tmp_path / "a"), database).collect()}
    second = {r.table_name: (r.rows_written, r.rows_rejected) for r in load_forum_tables(spark, sources, str(tmp_path / "b"), database).collect()}
    assert first == second
    for name in FORUM_TABLES:
        stored = spark.table(f"{database}.{name}")
        assert stored.count() == first[name][0]
        raw = spark.read.parquet(sources[name])
        assert sum(first[name]) == raw.count()
        assert stored.groupBy("id").count().filter("count > 1").count() == 0
        assert stored.filter(F.col("id").isNull()).count() == 0
    quarantine = spark.read.schema(QUARANTINE_SCHEMA).parquet(str(tmp_path / "b" / "_quarantine" / "*"))
    assert set(r.reason for r in quarantine.select("reason").distinct().collect()) <= {
        "null_id",
        "duplicate_id",
        "null_author_id",
        "null_user_id",
        "null_question_id",
    }


def test_load_refuses_to_write_into_its_source(spark, data_root, tmp_path):
    sources = {name: str(tmp_path / "store" / name) for name in FORUM_TABLES}
    with pytest.raises(ValueError):
        load_forum_tables(spark, sources, str(tmp_path / "store"))

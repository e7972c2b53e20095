"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

FORUM_AND_BATCHES = (
    "users",
    "questions",
    "question_follows",
    "replies",
    "question_likes",
    "user_saves",
    "question_submissions",
    "reply_submissions",
    "question_saves",
    "reactions",
    "insert_rows",
)


def duckdb_over(folder: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FORUM_AND_BATCHES:
        path = folder / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows_of(df: DataFrame | pd.DataFrame, columns: list[str]) -> list[tuple]:
    if isinstance(df, DataFrame):
        raw = [tuple(r[c] for c in columns) for r in df.collect()]
    else:
        raw = [tuple(r) for r in df[columns].astype(object).itertuples(index=False)]
    rows = [tuple(_norm(v) for v in r) for r in raw]
    return sorted(rows, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


class SqlResult:
    """Rows and column names of one DuckDB statement, with Python value types."""

    def __init__(self, con: duckdb.DuckDBPyConnection, sql: str):
        cursor = con.execute(sql)
        self.columns = [d[0] for d in cursor.description]
        self.rows = cursor.fetchall()


def assert_same_rows(actual: DataFrame, expected: SqlResult | pd.DataFrame) -> None:
    columns = list(expected.columns)
    assert actual.columns == columns, f"columns {actual.columns} != {columns}"
    got = rows_of(actual, columns)
    if isinstance(expected, SqlResult):
        want = sorted(
            [tuple(_norm(v) for v in r) for r in expected.rows],
            key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r),
        )
    else:
        want = rows_of(expected, columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert got == want

"""Every report or job with a plain-SQL statement returns exactly that statement's rows."""

import pytest

from agora.plans import graphs, graphs_sql, reports, reports_sql, streams, streams_sql, writes, writes_sql
from tests.helpers import SqlResult, assert_same_rows, duckdb_over

PAIRS = ((reports, reports_sql), (writes, writes_sql), (graphs, graphs_sql), (streams, streams_sql))

CHECKED = [
    (name, getattr(module, name), getattr(statements, name.upper()))
    for module, statements in PAIRS
    for name in dir(module)
    if not name.startswith("_") and callable(getattr(module, name)) and hasattr(statements, name.upper())
]
IDS = [name for name, _, _ in CHECKED]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,report,sql", CHECKED, ids=IDS)
def test_matches_sql(spark, data_root, scale, name, report, sql):
    folder = data_root / scale
    expected = SqlResult(duckdb_over(folder), sql)
    assert_same_rows(report(spark, str(folder)), expected)


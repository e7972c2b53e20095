"""Every report and job runs on a forum whose tables are all empty."""

from __future__ import annotations

import inspect

import pytest

from agora.plans import graphs, reports, streams, writes
from agora.schema import BATCH_SCHEMAS, INSERT_ROWS, SCHEMAS, SCRIPT_SCHEMA


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-forum")
    for name, schema in {**SCHEMAS, **BATCH_SCHEMAS, INSERT_ROWS: SCRIPT_SCHEMA}.items():
        spark.createDataFrame([], schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


JOBS = [
    (f"{module.__name__.rsplit('.', 1)[-1]}.{name}", fn)
    for module in (reports, writes, graphs, streams)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and not name.startswith("_")
]

# Reports that always return exactly one row, even over empty tables.
ONE_ROW = {"reports.num_likes_for_question", "graphs.approx_active_users"}
# The loader reports one row per table; quantiles report the fixed levels.
FIXED_ROWS = {"writes.load_forum_tables": 5, "graphs.approx_likes_per_question_quantiles": 5}


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_runs_on_empty_tables(spark, empty_folder, name, job):
    rows = job(spark, empty_folder).collect()
    if name in ONE_ROW:
        assert len(rows) == 1 and rows[0][0] == 0
    elif name in FIXED_ROWS:
        assert len(rows) == FIXED_ROWS[name]
    else:
        assert rows == []

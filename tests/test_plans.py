"""Plan shapes: filters reach the scan, top-k stays a top-k, and no plan holds a
Python UDF or a cartesian product."""

from __future__ import annotations

import inspect

import pytest

from agora.plans import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


LAZY_REPORTS = [
    (name, fn)
    for name, fn in inspect.getmembers(reports, inspect.isfunction)
    if fn.__module__ == reports.__name__ and not name.startswith("_")
]


@pytest.mark.parametrize("name,report", LAZY_REPORTS, ids=[n for n, _ in LAZY_REPORTS])
def test_no_python_udf_or_cartesian_product(spark, data_root, name, report):
    plan = _plan(report(spark, str(data_root / "sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans a {bad}"


def test_lookup_filters_reach_the_scan(spark, data_root):
    plan = _plan(reports.find_by_id(spark, str(data_root / "sf0.01")))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,1)]" in plan


def test_name_filter_reaches_the_scan(spark, data_root):
    plan = _plan(reports.where_equals(spark, str(data_root / "sf0.01")))
    assert "EqualTo(fname,Kavrin)" in plan and "EqualTo(lname,Tolmaray)" in plan


def test_projection_is_pruned(spark, data_root):
    plan = _plan(reports.num_likes(spark, str(data_root / "sf0.01")))
    assert "ReadSchema: struct<question_id:bigint>" in plan
    assert "ReadSchema: struct<id:bigint>" in plan


def test_edges_are_counted_before_joining(spark, data_root):
    from agora.operators import metrics
    from agora.sources.tables import read_forum

    forum = read_forum(spark, str(data_root / "sf0.01"))
    plan = _plan(metrics.num_likes(forum.questions, forum.likes))
    assert "partial_count" in plan


def test_top_k_is_planned_as_take_ordered(spark, data_root):
    from agora.functions.ordering import top_n
    from agora.operators import metrics
    from agora.sources.tables import read_forum
    from pyspark.sql import functions as F

    forum = read_forum(spark, str(data_root / "sf0.01"))
    counts = metrics.edge_counts(forum.likes, "question_id", "n")
    plan = _plan(top_n(counts, [F.col("n").desc(), F.col("question_id")], 10))
    assert "TakeOrderedAndProject" in plan

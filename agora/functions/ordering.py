"""Ranks and consecutive numbers over whole DataFrames without a single-task window.

A global ``row_number()`` window moves every row into one partition. Here a
distributed sort fixes the order instead: each row learns its position inside
its sorted partition from ``monotonically_increasing_id`` (partition index in
the upper bits, position in the lower 33), and the rows of all earlier
partitions are added as an offset computed from one small per-partition count
table. The sorted, tagged rows are checkpointed first, so the numbering is
fixed even if a stage is recomputed after an executor loss.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "row_number",
    start: int = 1,
    checkpoint: bool = True,
) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order_by`` with no gaps.

    ``order_by`` should identify rows uniquely; rows tied on it get distinct
    consecutive numbers in an unspecified order.
    """
    tagged = df.orderBy(*order_by).withColumn("__tag", F.monotonically_increasing_id())
    if checkpoint:
        tagged = tagged.checkpoint(eager=True)
    tagged = tagged.withColumn("__part", F.shiftright("__tag", _POSITION_BITS)).withColumn(
        "__pos", F.col("__tag").bitwiseAND((1 << _POSITION_BITS) - 1)
    )
    # One row per non-empty partition: its size is bounded by the partition
    # count, never by the data, so broadcasting it is safe.
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("__part")
        .agg(F.count(F.lit(1)).alias("__rows"))
        .withColumn("__offset", F.coalesce(F.sum("__rows").over(before), F.lit(0)))
        .select("__part", "__offset")
    )
    numbered = tagged.join(F.broadcast(offsets), "__part", "inner").withColumn(
        name, (F.lit(start) + F.col("__offset") + F.col("__pos")).cast("bigint")
    )
    return numbered.drop("__tag", "__part", "__pos", "__offset")


def running_totals(df: DataFrame, order_by: Sequence[Column | str], of: str, name: str) -> DataFrame:
    """Add ``name`` = the sum of ``of`` over all rows before this one, following ``order_by``.

    Each sorted partition is added up by itself and starts from the sum of those
    before it. ``order_by`` should identify rows uniquely.
    """
    tagged = df.orderBy(*order_by).withColumn("__tag", F.monotonically_increasing_id()).checkpoint()
    tagged = tagged.withColumn("__part", F.shiftright("__tag", _POSITION_BITS))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    sums = tagged.groupBy("__part").agg(F.sum(of).alias("__sum"))
    offsets = sums.select("__part", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__offset"))
    above = Window.partitionBy("__part").orderBy("__tag").rowsBetween(Window.unboundedPreceding, -1)
    summed = tagged.withColumn("__above", F.coalesce(F.sum(of).over(above), F.lit(0)))
    summed = summed.join(F.broadcast(offsets), "__part").withColumn(name, F.col("__offset") + F.col("__above"))
    return summed.drop("__tag", "__part", "__above", "__offset")


def top_n(
    df: DataFrame,
    order_by: Sequence[Column | str],
    n: int,
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``n`` rows by ``order_by`` with a 1-based int ``rank``.

    ``n = 0`` gives nothing and a negative ``n`` keeps every row. A
    non-negative ``n`` plans as a per-partition top-k merged on one task, so
    at most ``n`` rows per partition ever move.
    """
    if n < 0:
        return number_rows(df, order_by, rank_name).withColumn(rank_name, F.col(rank_name).cast("int"))
    limited = df.orderBy(*order_by).limit(n)
    # The window runs over at most n rows left by the limit.
    ranked = limited.withColumn(rank_name, F.row_number().over(Window.orderBy(*order_by)))
    return ranked.withColumn(rank_name, F.col(rank_name).cast("int"))

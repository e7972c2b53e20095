"""Plans that go by the number of rows: broadcasting small tables, dealing large ones to enough tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few short columns that fit in every task's memory.
FEW_ROWS = 1_000_000


def broadcast_if_few(stored: DataFrame, most: int = FEW_ROWS) -> DataFrame:
    """Mark a stored table of short rows for broadcasting if it has at most ``most``; else it is joined by a shuffle."""
    return F.broadcast(stored) if stored.limit(most + 1).count() <= most else stored


def few_at_a_time(stored: DataFrame, most: int = FEW_ROWS) -> list[DataFrame]:
    """A stored table of short rows in parts of about ``most``, each marked for broadcasting.

    For joins with something so large that reading it once for each part is better than shuffling it.
    """
    parts = 1 + stored.count() // most
    part = F.pmod(F.xxhash64(*stored.columns), F.lit(parts))
    return [F.broadcast(stored.filter(part == i)) for i in range(parts)]


def deal_by(rows: DataFrame, key: str, each: int = 500_000) -> DataFrame:
    """The rows dealt out by ``key``, about ``each`` to a task however many there are."""
    return rows.repartition(1 + rows.count() // each, key)

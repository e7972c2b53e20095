"""Exact token statistics of a corpus for every context limit.

All documents are reduced to a histogram of their encoded lengths, one row for
each length that occurs. Sums over its tail then say, for a context limit of
that length, how many documents reach it, how many tokens the corpus keeps when
texts are cut there, and at which quantile the length lies. No document is
looked at twice and nothing but the histogram is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.llm import bpe

#: Lengths are summed in blocks first, so that no task sees the whole histogram.
BLOCK = 1024


def add_token_counts(docs: DataFrame, spec: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text; a null text has none."""

    @F.arrow_udf("bigint")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = bpe.compiled(spec)
        for texts in batches:
            yield pa.array([len(bpe.ids_of(encoder, t)) for t in texts.to_pylist()], type=pa.int64())

    return docs.withColumn(name, counted(F.col(text)))


def length_histogram(docs: DataFrame, length: str = "n_tokens") -> DataFrame:
    """``(context_limit, documents)``: how many documents have each length."""
    return docs.groupBy(F.col(length).alias("context_limit")).agg(F.count(F.lit(1)).alias("documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """What each context limit in a length histogram means for the corpus.

    ``documents`` have exactly this length, ``documents_within`` at most this
    length; ``quantile`` is their share of all. ``tokens_kept`` is the total
    when every document is cut at the limit, ``tokens_total`` the total without
    a limit, and ``documents_cut`` are longer than the limit. For a limit
    between two rows, the tokens kept grow by the ``documents_cut`` of the
    lower row for each step. An empty histogram gives no rows. Needs a checkpoint
    folder: the histogram is stored, so that the texts behind it are encoded once.
    """
    histogram = histogram.checkpoint()
    sums = [F.sum("documents").alias("__docs"), F.sum(F.col("documents") * F.col("context_limit")).alias("__tokens")]
    rows = histogram.withColumn("__block", F.floor(F.col("context_limit") / BLOCK))
    before = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(0))
    # One row for each BLOCK lengths, so at most (longest text / BLOCK) rows.
    blocks = rows.groupBy("__block").agg(*sums).select(
        "__block",
        F.coalesce(F.sum("__docs").over(before), F.lit(0)).alias("__docs_before"),
        F.coalesce(F.sum("__tokens").over(before), F.lit(0)).alias("__tokens_before"),
        F.sum("__docs").over(whole).alias("__all_docs"),
        F.sum("__tokens").over(whole).alias("tokens_total"),
    )
    upto = Window.partitionBy("__block").orderBy("context_limit").rowsBetween(Window.unboundedPreceding, 0)
    within = F.col("__docs_before") + F.sum("documents").over(upto)
    tokens_within = F.col("__tokens_before") + F.sum(F.col("documents") * F.col("context_limit")).over(upto)
    return (
        rows.join(blocks, "__block")
        .withColumn("documents_within", within)
        .withColumn("__tokens_within", tokens_within)
        .withColumn("documents_cut", F.col("__all_docs") - F.col("documents_within"))
        .select(
            "context_limit",
            "documents",
            "documents_within",
            "documents_cut",
            (F.col("documents_within") / F.col("__all_docs")).alias("quantile"),
            (F.col("__tokens_within") + F.col("documents_cut") * F.col("context_limit")).alias("tokens_kept"),
            "tokens_total",
        )
    )

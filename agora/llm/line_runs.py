"""Delete runs of lines that a corpus has seen before.

The corpus is read as one sequence of line ids for each document. A suffix array
over all of them brings equal runs together: suffixes are sorted by their first
line, then by the first two, then four, by pairing the rank of a suffix with that
of the suffix which starts where the first one's known part ends. Suffixes of
equal rank form a longest-common-prefix interval.

A repeated run is worth deleting if it has enough lines or enough characters, so
a long line goes alone and a short stock phrase stays. The intervals of every depth
up to that number of lines are kept, and each run is found as the union of the
shortest ones inside it that are enough by themselves: from any of its lines, either
those that follow or those up to its end are. Overlapping copies in a text join into
maximal repeated runs, so sorting deeper would not change what is deleted.

A rank belongs to a distinct pair, so pairs are counted before they are sorted and
a line that a third of all documents share is one row there. Suffixes whose pair
occurs once leave the sort at once. Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.ordering import number_rows


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def suffixes(docs: DataFrame) -> DataFrame:
    """``(doc_id, version, at, line, rank, chars)``: a row for each line that has a character.

    ``at`` counts these lines, ``line`` all lines of the text; ``rank`` orders the
    lines by their content, ``chars`` is their length. ``version`` tells texts under
    one id apart.
    """
    lines = F.transform(
        F.split("text", "\n"),
        lambda line, i: F.struct(
            i.alias("line"), F.xxhash64(line).alias("rank"), F.length(line).alias("chars"), (F.trim(line) != "").alias("filled")
        ),
    )
    return (
        docs.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
        .select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.filter(lines, lambda x: x["filled"])).alias("at", "__line"))
        .select("doc_id", "version", "at", "__line.line", "__line.rank", "__line.chars")
        .distinct()
    )


def repeated_runs(rows: DataFrame, doublings: int, chars: int) -> DataFrame:
    """``(doc_id, version, at, line, last, n, run)``: shortest runs worth deleting that occur again.

    These have ``2 ** doublings`` lines or ``chars`` characters and would have neither
    without their first or without their last line, except that two lines are
    given even if each is enough. ``n`` counts the lines, ``line`` and
    ``last`` are the first and the last of them; runs of equal ``n`` and ``run`` are equal.
    """
    longest = 1 << doublings
    often = rows.groupBy("rank").agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1").select("rank")
    often = often.checkpoint()  # a join with a stored table can split a line that very many documents have
    known = rows.join(often, "rank").withColumn("last", F.col("line")).checkpoint()
    order = Window.partitionBy("doc_id", "version").orderBy("at")

    def of_lines(n: int, found: DataFrame, run: str = "rank") -> DataFrame:
        return found.select("doc_id", "version", "at", "line", "last", F.lit(n).alias("n"), F.col(run).alias("run"))

    runs = of_lines(1, known.filter((F.col("chars") >= chars) | F.lit(longest == 1)))
    # From each line on, the fewest lines that are enough. Where a line between is missing here, no run goes on.
    enough = [F.when(F.sum("chars").over(order.rowsBetween(0, n - 1)) >= chars, n) for n in range(1, longest)]
    for depth in (1 << d for d in range(doublings)):
        pairs = (
            known.withColumn("least", F.coalesce(*enough, F.lit(longest)))
            .withColumn("__next", F.lead(F.struct("at", "rank", "last", "least"), 1).over(order))
            # Two lines are always looked at together too, for empty ones between them to go as well.
            .withColumn("most", F.greatest("least", "__next.least", F.lit(2)))
            if depth == 1
            else known.alias("a")
            .join(
                known.select("doc_id", "version", (F.col("at") - depth).alias("at"), F.struct((F.col("at")).alias("at"), "rank", "last").alias("__next")),
                ["doc_id", "version", "at"],
            )
        )
        pairs = pairs.filter(F.col("__next.at") == F.col("at") + depth).select(
            "doc_id", "version", "at", "line", "least", "most", "rank", F.col("__next.rank").alias("then"), F.col("__next.last").alias("last")
        )
        distinct = pairs.groupBy("rank", "then").agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1").drop("__n")
        ranks = number_rows(distinct, ["rank", "then"], "__rank")
        known = pairs.join(ranks, ["rank", "then"]).select(
            "doc_id", "version", "at", "line", "last", "least", "most", F.col("__rank").alias("rank")
        )
        known = known.checkpoint()
        runs = runs.union(of_lines(2 * depth, known.filter(F.lit(2 * depth).between(F.col("least"), F.col("most")))))
        # Two beginnings that overlap tell runs of a length between this depth and the next apart.
        for n in range(2 * depth + 1, min(4 * depth, longest)):
            shift = n - 2 * depth
            both = known.withColumn("__next", F.lead(F.struct("at", "rank", "last"), shift).over(order))
            both = both.filter((F.col("__next.at") == F.col("at") + shift) & F.lit(n).between(F.col("least"), F.col("most")))
            both = both.withColumn("last", F.col("__next.last")).withColumn("__run", F.xxhash64("rank", "__next.rank"))
            runs = runs.union(of_lines(n, both, "__run"))
    return runs


def later_copies(docs: DataFrame, doublings: int = 2, chars: int = 100) -> DataFrame:
    """``(doc_id, version, spans)``: the lines of each text that repeat an earlier run.

    A run has at least ``2 ** doublings`` lines or ``chars`` characters, lines without
    a character not counted. The first copy, by ``doc_id`` and place, stays; a copy in
    the same text counts only if it does not overlap the first. ``spans`` are structs of
    a first line and the last line that this span or one before it covers, in order.
    """
    runs = repeated_runs(suffixes(docs), doublings, chars)
    first = runs.groupBy("n", "run").agg(F.min(F.struct("doc_id", "version", "at")).alias("first")).checkpoint()
    own = (F.col("first.doc_id") == F.col("doc_id")) & (F.col("first.version") == F.col("version"))
    copies = runs.join(first, ["n", "run"]).filter(~own | (F.col("at") - F.col("first.at") >= F.col("n")))
    so_far = Window.partitionBy("doc_id", "version").orderBy("line", "last").rowsBetween(Window.unboundedPreceding, 0)
    covered = copies.select("doc_id", "version", "line", F.max("last").over(so_far).alias("last"))
    return covered.groupBy("doc_id", "version").agg(F.array_sort(F.collect_list(F.struct("line", "last"))).alias("spans"))


def _kept(lines: Column, spans: Column) -> Column:
    """The lines outside all spans: what lies between the end of each span so far and the next."""

    def between(both: Column) -> Column:
        def gap(span: Column, i: Column) -> Column:
            # No span before reaches further than the last one.
            start = F.when(i == 0, F.lit(0)).otherwise(both["spans"][i - 1]["last"] + 1)
            return F.slice(both["lines"], start + 1, F.greatest(span["line"] - start, F.lit(0)))

        rest = F.element_at(both["spans"], -1)["last"] + 1
        tail = F.slice(both["lines"], rest + 1, F.greatest(F.size(both["lines"]) - rest, F.lit(0)))
        return F.concat(F.flatten(F.transform(both["spans"], gap)), tail)

    return _let(F.struct(lines.alias("lines"), spans.alias("spans")), between)


def drop_repeated_runs(
    docs: DataFrame, doublings: int = 2, chars: int = 100, counts: tuple[str, str] = ("n_lines", "n_removed")
) -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted from ``text``.

    Runs of at least ``2 ** doublings`` lines or ``chars`` characters are deleted.
    Adds how many lines a text had and lost, in columns named by ``counts``; they replace
    columns of these names. All rows and other columns stay; a text may
    end up empty. Null texts stay null with 0 lines, rows without ``doc_id`` stay as
    they are, and repeated rows are treated alike. Needs a checkpoint folder.
    """
    # Stored, so that the tasks that join texts hold no lists being gathered as well.
    spans = later_copies(docs, doublings, chars).checkpoint().withColumnRenamed("doc_id", "__doc").withColumnRenamed("version", "__version")
    spans = spans.withColumnRenamed("spans", "__spans")
    joined = docs.withColumn("__own", F.xxhash64("text")).join(
        spans, (F.col("__doc") == F.col("doc_id")) & (F.col("__version") == F.col("__own")), "left"
    )
    lines = F.split("text", "\n")
    kept = joined.withColumn("__kept", F.when(F.col("__spans").isNotNull(), _kept(lines, F.col("__spans"))))
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(lines))
    return kept.select(
        *[F.coalesce(F.array_join("__kept", "\n"), "text").alias("text") if c == "text" else docs[c] for c in docs.columns if c not in counts],
        n_lines.cast("bigint").alias(counts[0]),
        F.when(F.col("__spans").isNull(), 0).otherwise(n_lines - F.size("__kept")).cast("bigint").alias(counts[1]),
    )

"""Nearest vectors by inner product with multiprobe p-stable hashing.

Each of several hash tables projects a vector on random normal directions and
rounds the projections to whole steps; near vectors mostly land in the same or in
neighbouring steps. A query therefore also visits perturbed buckets, those first
that its distances to the borders of its own bucket make likeliest. Candidates from
all tables are merged and ranked by the exact inner product of the given vectors.
Where these buckets hold too few vectors, a query goes on to the next ones that hold
any, until it has met enough or all.

Hashing serves Euclidean distance. Vectors are scaled to at most unit length and
given one more coordinate that fills them up to it; the largest inner product with a
query then is the smallest distance. Vectors of similar length form a band with tables
and a scale of its own, so that a long vector does not press the others together.

A bucket is searched in blocks of bounded size, each with all queries that visit it,
so a bucket that holds a third of all vectors is the work of many tasks. Queries are
a chosen part of the rows; no row is compared with all others for its own sake.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a bucket that one task compares with the bucket's queries.
BLOCK = 4096
#: Query-candidate pairs that a task holds before it reduces them to the nearest.
HELD = 1 << 20


@dataclass(frozen=True)
class Filled:
    """The buckets of a table that hold vectors, in order, and how many each holds."""

    buckets: np.ndarray
    sizes: np.ndarray

    def held(self, visited: np.ndarray) -> np.ndarray:
        """How many vectors the visited buckets of each row hold."""
        if not len(self.buckets):
            return np.zeros(len(visited), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.buckets, visited), len(self.buckets) - 1)
        return np.where(self.buckets[at] == visited, self.sizes[at], 0).sum(axis=1)


class Hashes:
    """The random directions of all tables and what they make of vectors."""

    def __init__(self, dimension: int, tables: int, directions: int, step: float, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self.directions = rng.standard_normal((tables, dimension + 1, directions)) / step
        self.shifts = rng.uniform(size=(tables, directions))
        self.moves = np.array(list(product((0, -1, 1), repeat=directions)))
        self._bits = 63 // directions

    def _places(self, table: int, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.directions[table] + self.shifts[table]

    def _bucket(self, steps: np.ndarray) -> np.ndarray:
        """All steps side by side in one number; a step too far out for its bits wraps around."""
        key = np.zeros(steps.shape[:-1], dtype=np.int64)
        for i in range(steps.shape[-1]):
            key = key << self._bits | steps[..., i].astype(np.int64) & ((1 << self._bits) - 1)
        return key

    def _steps(self, buckets: np.ndarray) -> np.ndarray:
        """What ``_bucket`` made the buckets from."""
        places = np.arange(self.moves.shape[1])[::-1] * self._bits
        steps = buckets[:, None] >> places & ((1 << self._bits) - 1)
        return steps - (steps >> (self._bits - 1) << self._bits)

    def own(self, table: int, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector."""
        return self._bucket(np.floor(self._places(table, vectors)))[:, None]

    def visited(self, table: int, vectors: np.ndarray, probes: int) -> np.ndarray:
        """The ``probes`` buckets likeliest to hold neighbours of each vector, best first."""
        places = self._places(table, vectors)
        steps = np.floor(places)
        low = places - steps
        # A bucket's score is the squared distance to the borders that lie between.
        score = low**2 @ (self.moves == -1).T + (1 - low) ** 2 @ (self.moves == 1).T
        best = np.argsort(score, axis=1, kind="stable")[:, :probes]
        return self._bucket(steps[:, None, :] + self.moves[best])

    def nearest_filled(self, table: int, vector: np.ndarray, filled: Filled, enough: int) -> np.ndarray:
        """The filled buckets likeliest to hold neighbours of a vector, as many as hold ``enough`` vectors."""
        place, steps = self._places(table, vector), self._steps(filled.buckets)
        score = (np.maximum(0, np.maximum(steps - place, place - steps - 1)) ** 2).sum(axis=1)
        best = np.argsort(score, kind="stable")
        return filled.buckets[best[: np.searchsorted(np.cumsum(filled.sizes[best]), enough) + 1]]


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _lengths(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's length and its band, the nearest power of two."""
    length = np.clip(np.linalg.norm(vectors, axis=1), 1e-300, 1e300)
    return length, np.round(np.log2(length)).astype(np.int32)


def usable(vector: Column, dimension: int) -> Column:
    """Whether a vector has the right length, only finite numbers, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == dimension) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    id: str = "vec_id",
    vector: str = "embedding",
    tables: int = 8,
    directions: int = 6,
    step: float = 2.2,
    probes: int = 24,
    seed: int = 7,
) -> DataFrame:
    """``(query_id, rank, id, score)``: for each query row its ``k`` nearest other rows found.

    ``score`` is the inner product in double precision; ties go to the smaller id.
    Vectors that are null, zero, of another length than most or that hold a null or
    non-finite number take no part; neither do rows without an id. Rows with the
    query's own id are no candidates, and a repeated row is one. More tables and
    probes, or longer steps, find more of the true neighbours and compare more.
    A query gets fewer than ``k`` rows only if there are no more. Without a usable
    vector the result is empty.
    """
    rows = vectors.select(F.col(id).alias("id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query"))
    rows = rows.filter(F.col("id").isNotNull())
    lengths = rows.filter(F.size("vector") > 0).agg(F.mode(F.size("vector"))).first()
    dimension = lengths[0] or 1
    rows = rows.filter(usable(F.col("vector"), dimension))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                length, band = _lengths(_matrix(batch["vector"]))
                yield pa.RecordBatch.from_pydict({"band": band, "length": length})

    found = rows.select("vector").mapInArrow(measured, "band int, length double").groupBy("band").agg(F.max("length").alias("longest"))
    scales = sorted((r.band, r.longest) for r in found.collect())
    bands, longest = np.array([b for b, _ in scales]), np.array([x for _, x in scales])
    hashes = Hashes(dimension, tables, directions, step, seed)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
        for whole in batches:
            for start in range(0, len(whole), 1024):
                batch = whole.slice(start, 1024)
                yield batch["id"], _matrix(batch["vector"])

    def placed_in(table: int, ids: pa.Array, row: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"table": np.full(len(row), table, dtype=np.int32), "bucket": buckets, "id": ids.take(pa.array(row))})

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors in parts(batches):
            band = np.searchsorted(bands, _lengths(vectors)[1])
            scaled = vectors / longest[band, None]
            scaled = np.hstack([scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1, keepdims=True)))])
            for table in range(tables):
                buckets = hashes.own(table, scaled).ravel()
                for one in np.unique(band):
                    row = np.flatnonzero(band == one)
                    yield placed_in(int(one) * tables + table, ids, row, buckets[row])

    kind = "table int, bucket bigint, id bigint"
    given = rows.select(F.col("id").cast("bigint").alias("id"), "vector", "query")
    given = given.dropDuplicates(["id"])
    own = given.select("id", "vector").mapInArrow(hashed, kind)
    sizes = own.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("n")).withColumn("blocks", F.ceil(F.col("n") / BLOCK)).checkpoint()
    # Vectors of at most unit length take few steps, so the number of buckets does not grow with theirs.
    known = sizes.select("table", "bucket", "n").toArrow().sort_by([("table", "ascending"), ("bucket", "ascending")])
    cuts = np.searchsorted(known["table"].to_numpy(), np.arange(len(bands) * tables + 1))
    filled = [Filled(known["bucket"].to_numpy()[a:b], known["n"].to_numpy()[a:b]) for a, b in zip(cuts, cuts[1:])]

    def visiting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors in parts(batches):
            scaled = np.hstack([vectors / _lengths(vectors)[0][:, None], np.zeros((len(vectors), 1))])
            near = [hashes.visited(table, scaled, probes) for table in range(tables)]
            for first in range(0, len(filled), tables):
                # The query itself may be among those met.
                few = np.max([filled[first + table].held(near[table]) for table in range(tables)], axis=0) <= k
                for table in range(tables):
                    row, buckets = np.repeat(np.flatnonzero(~few), near[table].shape[1]), near[table][~few].ravel()
                    yield placed_in(first + table, ids, row, buckets)
                    for i in np.flatnonzero(few):
                        more = hashes.nearest_filled(table, scaled[i], filled[first + table], k + 1)
                        more = np.union1d(more, near[table][i])
                        yield placed_in(first + table, ids, np.full(len(more), i), more)

    visits = given.filter("query").select("id", "vector").mapInArrow(visiting, kind)
    stored = own.join(sizes, ["table", "bucket"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    asked = visits.join(sizes, ["table", "bucket"]).withColumn("block", F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))))
    place = ["table", "bucket", "block"]
    both = stored.select(*place, F.lit(1).alias("side"), "id").union(asked.select(*place, F.lit(0).alias("side"), "id"))
    placed = both.join(given.select("id", "vector"), "id").repartition(*place).sortWithinPartitions(*place, "side")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Nearest(k)
        queries: tuple[np.ndarray, np.ndarray] = (np.zeros(0, dtype=np.int64), np.zeros((0, dimension)))
        current: tuple | None = None
        for batch in batches:
            where = np.stack([batch[c].to_numpy().astype(np.int64) for c in (*place, "side")], axis=1)
            cuts = [0, *(np.flatnonzero((np.diff(where, axis=0) != 0).any(axis=1)) + 1).tolist(), len(batch)]
            ids, given = batch["id"].to_numpy(), _matrix(batch["vector"])
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                *group, side = where[start].tolist()
                if group != current:
                    current, queries = group, (queries[0][:0], queries[1][:0])
                if side == 0:
                    queries = np.r_[queries[0], ids[start:end]], np.vstack([queries[1], given[start:end]])
                elif len(queries[0]):
                    best.add(*queries, ids[start:end], given[start:end])
        yield best.result()

    found = placed.select(*place, "side", "id", "vector").mapInArrow(search, "query_id bigint, id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.groupBy("query_id", "id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id), "score")
    )


class _Nearest:
    """The k best candidates of each query met so far."""

    def __init__(self, k: int) -> None:
        self._k = k
        self._parts: list[np.ndarray] = []
        self._held = 0
        self._type = np.dtype([("query", np.int64), ("id", np.int64), ("score", np.float64)])

    def add(self, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        # Not a matrix product: equal vectors must get equal scores in every block.
        for start in range(0, len(query_ids), 256):
            scores = np.einsum("ik,jk->ij", queries[start : start + 256], vectors)
            scores[query_ids[start : start + 256, None] == ids] = -np.inf
            if len(ids) > 4 * self._k:
                # Ties with the k-th stay in, for the smaller id to win.
                least = np.partition(scores, -self._k, axis=1)[:, -self._k, None]
                row, column = np.nonzero((scores >= least) & (scores > -np.inf))
            else:
                row, column = np.nonzero(scores > -np.inf)
            part = np.empty(len(row), dtype=self._type)
            part["query"], part["id"], part["score"] = query_ids[start + row], ids[column], scores[row, column]
            self._parts.append(part)
            self._held += len(part)
            if self._held > HELD:
                self._reduce()

    def _reduce(self) -> None:
        rows = np.concatenate(self._parts) if self._parts else np.empty(0, dtype=self._type)
        rows = rows[np.lexsort((rows["id"], -rows["score"], rows["query"]))]
        again = np.r_[False, (rows["query"][1:] == rows["query"][:-1]) & (rows["id"][1:] == rows["id"][:-1])][: len(rows)]
        rows = rows[~again]
        start = np.searchsorted(rows["query"], rows["query"])
        rows = rows[np.arange(len(rows)) - start < self._k]
        self._parts, self._held = [rows], len(rows)

    def result(self) -> pa.RecordBatch:
        self._reduce()
        (rows,) = self._parts
        return pa.RecordBatch.from_pydict({"query_id": rows["query"], "id": rows["id"], "score": rows["score"]})

"""Group vectors around centroids by exact k-means that measures few distances.

Vectors are put on a grid of whole numbers, so sums, means and squared distances are
exact and the result is the same for any order and partitioning of the rows.

With each vector are stored its centroid, the distance to it and the distance to the
second nearest, as they were when last measured, and in which round that was. All
former centroids are kept. In a later round the first distance can have grown by at
most the way from the centroid's place then to its place now, and the second can have
shrunk by at most the longest such way of another centroid. This straight way is
never longer than the steps of all rounds between added up. If the first distance
still is the smaller, the vector stays where it is; otherwise all its distances are
measured.

A round reads the table that the round before it wrote and shuffles only sums: for
each partition one row for each centroid and component. What the driver holds are the
centroids of all rounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.session import drop_scratch, scratch_path

#: Grid coordinates go this far from 0; squared distances then fit 64 bits.
FARTHEST = 1 << 27
#: Sums of products of coordinates up to this size are exact in double precision.
EXACT = 1 << 20
#: What rounding may add to a bound, as a part of the distances compared.
ROUNDING = 1e-9


@dataclass(frozen=True)
class Clustering:
    """``assigned`` has ``(id, cluster, distance)``; row i of ``centroids`` is cluster i."""

    assigned: DataFrame
    centroids: np.ndarray


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The exact squared distance of every point to every centroid, all whole numbers."""
    if max(np.abs(points).max(initial=0), np.abs(centroids).max(initial=0)) > EXACT:
        return np.stack([((points - c) ** 2).sum(axis=1) for c in centroids], axis=1)
    a, b = points.astype(np.float64), centroids.astype(np.float64)
    return ((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * (a @ b.T)).astype(np.int64)


@dataclass
class Places:
    """Where some vectors belong and what was measured for them, in which rounds."""

    cluster: np.ndarray
    near: np.ndarray
    near_at: np.ndarray
    far: np.ndarray
    far_at: np.ndarray

    @classmethod
    def unknown(cls, n: int) -> Places:
        whole = [np.zeros(n, dtype=np.int32) for _ in range(3)]
        return cls(whole[0], np.full(n, np.inf), whole[1], np.full(n, -np.inf), whole[2])


def reassign(points: np.ndarray, places: Places, history: np.ndarray) -> int:
    """Bring ``places`` up to date with the last centroids of ``history``; says how many points were rescanned.

    ``history`` has the centroids of all rounds, by round, centroid and component.
    """
    now, centroids = len(history) - 1, history[-1]
    moved = np.sqrt(((history - centroids).astype(np.float64) ** 2).sum(axis=2))
    # The longest way of any centroid but the point's own.
    by_way = np.argsort(-moved, axis=1, kind="stable")
    longest = by_way[places.far_at, 0]
    if len(centroids) > 1:
        longest = np.where(longest == places.cluster, by_way[places.far_at, 1], longest)
    near = places.near + moved[places.near_at, places.cluster]
    far = places.far - moved[places.far_at, longest]

    def unsure() -> np.ndarray:
        return np.flatnonzero(~(near * (1 + ROUNDING) < far * (1 - ROUNDING)))

    open_ = unsure()
    own = ((points[open_] - centroids[places.cluster[open_]]) ** 2).sum(axis=1)
    near[open_] = places.near[open_] = np.sqrt(own)
    places.near_at[open_] = now
    open_ = unsure()
    distances = squared_distances(points[open_], centroids)
    nearest = distances.argmin(axis=1)
    rows = np.arange(len(open_))
    places.cluster[open_] = nearest
    places.near[open_] = np.sqrt(distances[rows, nearest])
    distances[rows, nearest] = np.iinfo(np.int64).max
    # With one centroid there is no second, and nothing to be unsure about later.
    places.far[open_] = np.sqrt(distances.min(axis=1)) if len(centroids) > 1 else np.inf
    places.far_at[open_] = now
    return len(open_)


def on_grid(vectors: DataFrame, id: str, vector: str, dimension: int, scale: int) -> DataFrame:
    """``(id, point)``: each usable vector's components times ``scale``, rounded down."""

    def whole(x: Column) -> Column:
        return F.floor(x.cast("double") * scale)

    # A comparison with NaN: it counts as larger than any number.
    fits = F.forall(F.col(vector), lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < FARTHEST))
    usable = F.coalesce((F.size(vector) == dimension) & fits, F.lit(False))
    return vectors.filter(usable).select(F.col(id).cast("bigint").alias("id"), F.transform(vector, whole).cast("array<int>").alias("point"))


def first_centroids(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` points whose ids have the smallest hashes, in the order of these."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    chosen = points.withColumn("__order", order).orderBy(F.asc_nulls_last("__order"), "point").limit(k).select("point").collect()
    return np.array([row.point for row in chosen], dtype=np.int64)


def _matrix(points: pa.Array) -> np.ndarray:
    return points.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(points), -1)


_PLACES = {"cluster": "int", "near": "double", "near_at": "int", "far": "double", "far_at": "int"}


def _placed(points: DataFrame, history: np.ndarray) -> DataFrame:
    """``points`` with the columns of ``Places`` after another round."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            known = "cluster" in batch.schema.names
            places = Places(*(batch[c].to_numpy().copy() for c in _PLACES)) if known else Places.unknown(len(batch))
            reassign(_matrix(batch["point"]), places, history)
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "point": batch["point"]} | {c: getattr(places, c) for c in _PLACES})

    columns = ", ".join(f"{name} {kind}" for name, kind in _PLACES.items())
    return points.mapInArrow(place, f"id bigint, point array<int>, {columns}")


def _means(placed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the mean of its points, rounded down; one without points stays."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, dtype=np.int64), np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            cluster, points = batch["cluster"].to_numpy(), _matrix(batch["point"])
            for one in np.unique(cluster):
                members = points[cluster == one]
                sums[one] += members.sum(axis=0)
                counts[one] += len(members)
        used = np.flatnonzero(counts)
        component = np.tile(np.arange(centroids.shape[1]), len(used))
        each = np.repeat(used, centroids.shape[1])
        yield pa.RecordBatch.from_pydict({"cluster": each, "component": component, "total": sums[used].ravel(), "n": counts[each]})

    partial = placed.select("cluster", "point").mapInArrow(add, "cluster bigint, component bigint, total bigint, n bigint")
    rows = partial.groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()
    moved = centroids.copy()
    moved[rows["cluster"].to_numpy(), rows["component"].to_numpy()] = rows["total"].to_numpy() // rows["n"].to_numpy()
    return moved


def cluster(
    vectors: DataFrame,
    k: int,
    rounds: int,
    dimension: int,
    id: str = "vec_id",
    vector: str = "embedding",
    scale: int = 256,
    seed: int = 0,
) -> Clustering:
    """Assign every vector to the nearest of ``k`` centroids after ``rounds`` of moving these.

    Distances are squared Euclidean ones between grid points, see ``on_grid``; ties go to
    the smaller number. Vectors that are null, of another length than ``dimension``, or
    that hold a null, non-finite or too large component (``FARTHEST`` on the grid) take no
    part. Repeated rows each count; rows without an id are assigned too. With fewer
    than ``k`` vectors each is a centroid; with none the result is empty. Rounds end early
    once no centroid moves. Needs a checkpoint folder.
    """
    spark = vectors.sparkSession
    points = on_grid(vectors, id, vector, dimension, scale)
    start = first_centroids(points, k, seed)
    if not len(start):
        return Clustering(spark.createDataFrame([], "id bigint, cluster int, distance bigint"), start.reshape(0, dimension))
    history, written = start[None], None
    for _ in range(rounds):
        now = scratch_path(spark, "clusters")
        _placed(points, history).write.parquet(now)
        points = spark.read.parquet(now)
        if written:
            drop_scratch(spark, written)
        written = now
        moved = _means(points, history[-1])
        if (moved == history[-1]).all():
            break
        history = np.concatenate([history, moved[None]])
    centroids = history[-1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = centroids[batch["cluster"].to_numpy()]
            distance = ((_matrix(batch["point"]) - own) ** 2).sum(axis=1) if len(batch) else np.zeros(0, dtype=np.int64)
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "cluster": batch["cluster"], "distance": distance})

    assigned = scratch_path(spark, "assigned")
    _placed(points, history).mapInArrow(measure, "id bigint, cluster int, distance bigint").write.parquet(assigned)
    if written:
        drop_scratch(spark, written)
    return Clustering(spark.read.parquet(assigned), centroids)

"""Clusters against plain k-means that measures every distance in every round."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from agora.llm import centroids


def direct(vectors, k, rounds, dimension, seed):
    """``(id, cluster, squared distance)`` of every vector, and the centroids, in whole numbers."""
    grid = [(i, [math.floor(256 * x) for x in v]) for i, v in vectors if v and len(v) == dimension and all(x is not None and math.isfinite(x) for x in v)]
    points = np.array([p for _, p in grid], dtype=np.int64)
    order = sorted(range(len(grid)), key=lambda i: (hashlib.sha256(f"{seed}:{grid[i][0]}".encode()).hexdigest(), grid[i][1]))
    means = points[order[:k]]
    for step in range(rounds + 1):
        distances = ((points[:, None, :] - means[None]) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if step < rounds:
            members = [points[nearest == c] for c in range(len(means))]
            means = np.array([m.sum(axis=0) // len(m) if len(m) else old for m, old in zip(members, means)])
    return sorted((i, int(c), int(d[c])) for (i, _), c, d in zip(grid, nearest, distances)), means


def found(clustering):
    return sorted((r.id, r.cluster, r.distance) for r in clustering.assigned.collect())


@pytest.mark.parametrize("rounds", [0, 1, 6])
def test_equals_measuring_everything(spark, rounds):
    rng = np.random.default_rng(5)
    vectors = [(i, (rng.normal(size=6) + i % 4 * 2).tolist()) for i in range(700)]
    vectors += [(1000 + i, vectors[3][1]) for i in range(300)]  # one vector very often
    odd = [(2000, None), (2001, []), (2002, [0.0] * 5), (2003, [math.nan] * 6), (2004, [math.inf] * 6), (2005, [None] * 6), (2006, [0.0] * 6)]
    rows = [*vectors, *odd, vectors[9], (2007, [3000.0, -3e5, 0.1, 0.0, 1.0, 2.0])]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").withColumn("cluster", F.lit("x")).withColumn("near", F.lit(1))
    clustering = centroids.cluster(frame, k=12, rounds=rounds, dimension=6, seed=3)
    wanted, means = direct(rows, 12, rounds, 6, 3)
    assert found(clustering) == wanted
    assert clustering.centroids.tolist() == means.tolist()


def test_few_equal_and_no_vectors(spark):
    def cluster(rows):
        return centroids.cluster(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), k=5, rounds=3, dimension=2)

    assert found(cluster([])) == []
    assert found(cluster([(7, [0.5, 0.5])])) == [(7, 0, 0)]
    # All centroids stand in one place; the first takes all.
    assert found(cluster([(i, [0.5, 0.25]) for i in range(9)])) == [(i, 0, 0) for i in range(9)]


def test_bounds_spare_most_points_and_stay_right():
    rng = np.random.default_rng(1)
    middles = rng.integers(-300, 300, size=(10, 8))
    points = middles[rng.integers(0, 10, 5000)] + rng.integers(-40, 40, size=(5000, 8))
    history = (middles + rng.integers(-60, 60, size=middles.shape))[None]
    places = centroids.Places.unknown(len(points))
    rescanned = []
    for _ in range(8):
        rescanned.append(centroids.reassign(points, places, history))
        assert (places.cluster == centroids.squared_distances(points, history[-1]).argmin(axis=1)).all()
        # To and fro: bounds that added up every step would soon be useless.
        history = np.concatenate([history, (history[0] + rng.integers(-9, 9, size=middles.shape))[None]])
    assert rescanned[0] == 5000 and max(rescanned[1:]) < 500

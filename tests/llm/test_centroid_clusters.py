"""Clusters against plain integer arithmetic over all pairs, on invented vectors."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from barforge.llm.centroid_clusters import choose_pivots, cluster_vectors, nearest_centroids, squared_distances


def _plain(points, clusters, rounds):
    """``points`` maps ids to integer vectors."""
    first = sorted(points, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:clusters]
    centroids = [list(points[i]) for i in first]

    def assign():
        apart = {i: [sum((a - b) ** 2 for a, b in zip(p, c)) for c in centroids] for i, p in points.items()}
        return {i: (d.index(min(d)), min(d)) for i, d in apart.items()}

    for _ in range(rounds):
        nearest = assign()
        for number in range(len(centroids)):
            mine = [points[i] for i, (n, _) in nearest.items() if n == number]
            if mine:
                centroids[number] = [sum(c) // len(mine) for c in zip(*mine)]
    return assign(), centroids


def test_clusters_equal_plain_arithmetic(spark):
    rng = np.random.default_rng(4)
    values = np.concatenate([rng.normal(size=(150, 4)) + 3 * rng.integers(0, 3, (150, 1)), np.zeros((5, 4))]).tolist()
    odd = [(900, None), (901, []), (902, [1.0, None, 1.0, 1.0]), (903, [float("nan")] * 4), (904, [float("inf"), 0.0, 0.0, 0.0]), (905, [1.0] * 5)]
    table = spark.createDataFrame([*enumerate(values), *odd], "vec_id long, embedding array<double>").withColumn("cluster", F.lit("x"))
    assigned, clusters = cluster_vectors(table, clusters=7, rounds=3, width=4)
    nearest, centroids = _plain({i: [int(np.floor(256 * x)) for x in v] for i, v in enumerate(values)}, 7, 3)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in assigned.collect()} == nearest
    for row in clusters.collect():
        mine = [d for n, d in nearest.values() if n == row["cluster"]]
        assert (row["centroid"], row["vectors"], row["inertia"]) == (centroids[row["cluster"]], len(mine), sum(mine))


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, [-2.0, 1.0])], "vec_id long, embedding array<float>")
    assigned, clusters = cluster_vectors(table, clusters=40, rounds=2, width=2)
    found = {r["vec_id"]: (r["cluster"], r["distance"]) for r in assigned.collect()}
    assert found[1] == found[2] and {d for _, d in found.values()} == {0} and clusters.count() == 3
    assigned, clusters = cluster_vectors(table.limit(0), width=2)
    assert assigned.count() == clusters.count() == 0


def test_pivots_leave_out_no_nearest_centroid():
    rng = np.random.default_rng(8)
    points, centroids = rng.integers(-500, 500, (4000, 3)), rng.integers(-500, 500, (30, 3))
    centroids[9] = centroids[4]  # a tie for every vector near them
    pivots = choose_pivots(centroids, 5)
    to_pivots = np.stack([squared_distances(points, p) for p in pivots], axis=1)
    best, distance = nearest_centroids(points, to_pivots, centroids, pivots)
    every = np.stack([squared_distances(points, c) for c in centroids])
    assert (best == every.argmin(axis=0)).all() and (distance == every.min(axis=0)).all()

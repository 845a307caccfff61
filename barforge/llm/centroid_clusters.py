"""Centroid clustering of vectors in exact integers, with a table of pivot distances.

The distance of every vector to a few fixed pivots is stored once.  In each round
the pivots' distances to the moved centroids are known too, and their differences
bound the distance of a vector to a centroid from below.  Only centroids that this
bound leaves in play get their exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.llm.stored import stored

#: Fixed points whose distances to all vectors are stored.
PIVOTS = 6
#: Vectors handled at once.
ROWS = 8192
#: Integer components below this keep all squared distances within 64 bits.
_LARGEST = 1 << 27


def integer_vectors(vectors: pa.Array, width: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows kept, floor(scale * component) of each): only vectors of ``width`` finite components are kept."""
    vectors = vectors.cast(pa.large_list(pa.float64()))
    sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(sizes == width)
    values = vectors.take(pa.array(rows)).flatten().fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, width)
    finite = np.isfinite(values).all(axis=1)
    scaled = np.floor(values[finite] * scale)
    if len(scaled) and np.abs(scaled).max() >= _LARGEST:
        raise OverflowError(f"a component is too large to be compared in integers at scale {scale}")
    return rows[finite], scaled.astype(np.int64)


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def choose_pivots(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the points, each the one farthest in all from those chosen before."""
    chosen, total = [], np.zeros(len(points))
    at = 0
    while len(points) and len(chosen) < min(count, len(points)):
        chosen.append(at)
        total += np.sqrt(squared_distances(points, points[at]))
        total[chosen] = -1
        at = int(total.argmax())
    return points[chosen]


def nearest_centroids(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the nearest centroid, squared distance) of every vector; the smaller number wins ties.

    ``to_pivots`` holds the vectors' squared distances to the pivots.
    """
    near = np.sqrt(to_pivots.astype(float))
    bound = np.zeros((len(centroids), len(vectors)))
    for at, pivot in enumerate(pivots):
        np.maximum(bound, np.abs(np.sqrt(squared_distances(centroids, pivot))[:, None] - near[:, at]), out=bound)
    # A little less, so that rounding never drops a centroid that is as near as the best.
    bound = np.square(bound * (1 - 1e-9)) - 1e-3
    best = bound.argmin(axis=0)
    distance = np.empty(len(vectors), np.int64)
    for number in np.unique(best):
        rows = np.flatnonzero(best == number)
        distance[rows] = squared_distances(vectors[rows], centroids[number])
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((bound[number] <= distance) & (best != number))
        found = squared_distances(vectors[rows], centroid)
        closer = (found < distance[rows]) | ((found == distance[rows]) & (number < best[rows]))
        best[rows[closer]], distance[rows[closer]] = number, found[closer]
    return best, distance


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(matrix.ravel()))


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 40,
    rounds: int = 5,
    width: int = 64,
    scale: int = 256,
    seed: int = 2,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, DataFrame]:
    """Assign every vector to the nearest of ``clusters`` centroids after ``rounds`` moves of these.

    Returns two tables.  The first has per vector its id, ``cluster`` and ``distance``
    (squared).  The second has per cluster ``cluster``, ``centroid``, ``vectors`` and
    ``inertia`` (the sum of distances); a cluster that no vector is nearest to keeps its
    centroid and has none of both.

    Components are compared as integers, floor(scale * component), and centroids are
    exact means rounded down, so results are the same on every cluster.  The first
    centroids are the vectors with the lowest SHA-256 of ``seed:id``; equal ones stay apart.
    Vectors that are null, of another width, or hold null or non-finite components
    are left out.  With fewer vectors than ``clusters`` each starts one; without any
    both tables are empty.  Repeated rows count as often as they come, and other
    columns are ignored.
    """
    spark = vectors.sparkSession
    id_type = f"`{id_col}` {vectors.schema[id_col].dataType.simpleString()}"

    def to_integers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                rows, found = integer_vectors(part.column(1), width, scale)
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(rows)), _lists(found)], names=[id_col, "point"])

    points = vectors.select(id_col, vector_col).mapInArrow(to_integers, f"{id_type}, point array<long>")
    lowest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256)
    first = points.orderBy(lowest, "point").limit(clusters).select("point").collect()
    centroids = np.array([r["point"] for r in first], np.int64).reshape(-1, width)
    pivots = choose_pivots(centroids, PIVOTS)

    def add_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = _matrix(batch.column(1))
                apart = np.stack([squared_distances(found, p) for p in pivots], axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, _lists(apart)], names=[id_col, "point", "to_pivots"])

    table = stored(points.mapInArrow(add_pivots, f"{id_type}, point array<long>, to_pivots array<long>"), "pivot-table")

    def nearest(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        for start in range(0, len(batch), ROWS):
            part = batch.slice(start, ROWS)
            found = _matrix(part.column("point"))
            yield part, found, *nearest_centroids(found, _matrix(part.column("to_pivots")), centroids, pivots)

    sums = [f"s{i}" for i in range(width)]
    for _ in range(rounds):

        def add_up(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            # Python integers cannot overflow, however many vectors a task reads.
            total = np.zeros((len(centroids), width + 1), object)
            for batch in batches:
                for _, found, best, _ in nearest(batch, centroids):
                    for number in np.unique(best):
                        mine = found[best == number]
                        total[number, 0] += len(mine)
                        total[number, 1:] += mine.sum(axis=0).astype(object)
            used = np.flatnonzero(total[:, 0])
            columns = [pa.array(used, pa.int64()), *(pa.array(c.tolist(), pa.int64()) for c in total[used].T)]
            yield pa.RecordBatch.from_arrays(columns, names=["cluster", "n", *sums])

        parts = table.select("point", "to_pivots").mapInArrow(add_up, "cluster long, n long, " + ", ".join(f"{s} long" for s in sums))
        exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("n", *sums)]
        centroids = centroids.copy()
        for row in parts.groupBy("cluster").agg(*exact).collect():
            centroids[row["cluster"]] = [int(row[s]) // int(row["n"]) for s in sums]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, best, distance in nearest(batch, centroids):
                columns = [part.column(0), pa.array(best, pa.int32()), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, names=[id_col, "cluster", "distance"])

    assigned = stored(table.mapInArrow(assign, f"{id_type}, cluster int, distance long"), "clusters")
    named = spark.createDataFrame([(i, c) for i, c in enumerate(centroids.tolist())], "cluster int, centroid array<long>")
    counted = assigned.groupBy("cluster").agg(F.count("*").alias("vectors"), F.sum("distance").alias("inertia"))
    filled = named.join(counted, "cluster", "left").select(
        "cluster", "centroid", F.coalesce("vectors", F.lit(0)).alias("vectors"), F.coalesce("inertia", F.lit(0)).alias("inertia")
    )
    return assigned, filled

"""Near-duplicate embeddings by cross-polytope hashing.

Vectors are rotated at random with fast Hadamard transforms and hashed to the
nearest signed axis.  Neighbouring buckets are probed as well, and every
candidate pair is verified by its cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.llm.components import connected_components
from barforge.llm.stored import stored

#: Hash tables, and rotations whose axes together name a bucket.  More rotations
#: suit larger tables (each divides a bucket by about twice the dimension); more
#: tables then keep the recall.
TABLES, ROTATIONS = 10, 2


def hadamard(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row; the width must be a power of two."""
    rows, width = x.shape
    half = 1
    while half < width:
        x = x.reshape(rows, -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        half *= 2
    return x.reshape(rows, width)


def nearest_axes(x: np.ndarray, seed: int) -> np.ndarray:
    """The nearest and second-nearest signed axis of each row after a random rotation."""
    width = 1 << max(1, (x.shape[1] - 1).bit_length())
    signs = np.random.Generator(np.random.PCG64(seed)).choice([-1.0, 1.0], (3, width))
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    for flip in signs:
        x = hadamard(x * flip)
    size = np.abs(x)
    axes = np.argpartition(-size, 1, axis=1)[:, :2]
    rows = np.arange(len(x))[:, None]
    axes = np.take_along_axis(axes, np.argsort(-size[rows, axes], axis=1, kind="stable"), axis=1)
    return 2 * axes + (x[rows, axes] < 0)


def bucket_codes(x: np.ndarray, table: int, rotations: int) -> np.ndarray:
    """Bucket codes of each row in one table: first its own, then the ones to probe."""
    axes = [nearest_axes(x, 1000 * table + r) for r in range(rotations)]
    codes = np.zeros((len(x), 1), np.int64)
    for pair in axes:
        codes = np.concatenate([codes * (1 << 20) + pair[:, :1], codes * (1 << 20) + pair[:, 1:]], axis=1)
    return codes


def _buckets(vectors: DataFrame, tables: int, rotations: int) -> DataFrame:
    """(id, label, table, code, own) for the buckets that each vector is in (own) or probes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [np.asarray(v, np.float64) for v in batch.column(2).to_pylist()]
            widths = np.array([len(v) for v in values])
            for width in np.unique(widths):
                rows = np.flatnonzero(widths == width)
                x = np.stack([values[r] for r in rows])
                for table in range(tables):
                    codes = bucket_codes(x, table, rotations)
                    again = np.repeat(rows, codes.shape[1])
                    own = np.tile(np.arange(codes.shape[1]) == 0, len(rows))
                    columns = [batch.column(0).take(pa.array(again)), batch.column(1).take(pa.array(again))]
                    columns += [pa.array(np.full(len(again), table, np.int32)), pa.array(codes.ravel()), pa.array(own)]
                    yield pa.RecordBatch.from_arrays(columns, names=["id", "label", "table", "code", "own"])

    kinds = {name: vectors.schema[name].dataType.simpleString() for name in ("id", "label")}
    return vectors.select("id", "label", "x").mapInArrow(run, f"id {kinds['id']}, label {kinds['label']}, table int, code long, own boolean")


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    tables: int = TABLES,
    rotations: int = ROTATIONS,
) -> tuple[DataFrame, DataFrame]:
    """(classes, links): equal vectors by class, and the linked pairs of classes.

    ``classes`` has one row per usable vector: its id, ``class`` (the lowest id
    with the same label and vector) and ``copies``.  ``links`` has class pairs whose
    cosine, in double precision, reaches the threshold.  Vectors with a null label,
    null, zero, or with null or non-finite parts are not usable; vectors of
    different lengths never link.
    """
    x = F.transform(vector_col, lambda v: v.cast("double")).alias("x")
    usable = embeddings.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), x).where("label is not null and x is not null")
    sound = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = usable.where(F.coalesce(sound, F.lit(False)) & F.exists("x", lambda v: v != 0)).withColumn("key", F.xxhash64("x"))
    groups = stored(usable.groupBy("label", "key", "x").agg(F.min("id").alias("class"), F.count("*").alias("copies")), "vector-classes")
    classes = usable.join(groups, ["label", "key", "x"]).select("id", "class", "copies")

    length = F.aggregate("x", F.lit(0.0), lambda total, v: F.greatest(total, F.abs(v)))
    scaled = groups.select(F.col("class").alias("id"), "label", F.transform("x", lambda v: v / length).alias("x"))
    scaled = scaled.withColumn("norm", F.sqrt(_dot("x", "x")))
    buckets = stored(_buckets(scaled, tables, rotations), "vector-buckets")
    key = ["label", "table", "code"]
    pairs = buckets.select(F.col("id").alias("p"), *key).join(buckets.where("own").select(F.col("id").alias("q"), *key), key).where("p != q")
    pairs = pairs.select(F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b")).distinct()
    sides = [scaled.select(F.col("id").alias(s), F.col("x").alias(f"{s}_x"), F.col("norm").alias(f"{s}_norm")) for s in "ab"]
    pairs = pairs.join(sides[0], "a").join(sides[1], "b").where("size(a_x) = size(b_x)")
    cosine = _dot("a_x", "b_x") / (F.col("a_norm") * F.col("b_norm"))
    return classes, stored(pairs.where(cosine >= threshold).select("a", "b"), "vector-links")


def dedup_vectors(
    embeddings: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Per row of ``embeddings``: id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors linked directly, copies included;
    ``component_id`` is the lowest id reachable by links, and that vector is kept.
    Vectors that cannot link stand alone.  A repeated row counts as a copy and comes
    back repeated.
    """
    classes, links = similar_vectors(embeddings, threshold, id_col, vector_col, label_col)
    copies = classes.where("id = class").select("class", "copies")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both.join(copies.withColumnRenamed("class", "b"), "b").groupBy(F.col("a").alias("class")).agg(F.sum("copies").alias("near"))
    components = connected_components(links, "a", "b").withColumnRenamed("id", "class")
    linked = classes.join(near, "class", "left").join(components, "class", "left")
    linked = linked.select(
        F.col("id").alias(id_col),
        (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"),
        F.coalesce("component", "class").alias("component_id"),
    )
    every = embeddings.select(id_col).join(linked.dropDuplicates([id_col]), id_col, "left")
    component = F.coalesce("component_id", id_col)
    return every.select(id_col, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col(id_col)).alias("kept"))

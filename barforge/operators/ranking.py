"""Ordering helpers that never gather one group into one task.

A window ``row_number()`` over a group sorts the whole group inside a single
task.  For groups that can grow without bound (every file of a folder, every
undated bar of a hot ticker) the helpers here range-partition the rows on the
full sort key instead, so a large group is spread over many tasks, and then
stitch the per-partition positions together with small per-partition counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _sort_exprs(order: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def global_position(
    df: DataFrame,
    group_cols: list[str],
    order: list[str | Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``, the 1-based position of each row within its group in ``order``.

    The order must be total (ties give an arbitrary but consistent position).
    Rows are range-partitioned on ``group_cols + order`` and sorted inside each
    partition; a row's position is the count of its group's rows in earlier
    partitions plus its index among its group's rows in its own partition.  The
    per-(group, partition) counts are at most groups x partitions rows.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols] + _sort_exprs(order)
    laid_out = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = laid_out.groupBy(*group_cols, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first")
    )
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    offsets = offsets.drop("_n").select(
        *[F.col(c).alias(f"_g_{c}") for c in group_cols], F.col("_part").alias("_g_part"), "_first", "_offset"
    )
    cond = [laid_out[c].eqNullSafe(offsets[f"_g_{c}"]) for c in group_cols]
    cond.append(laid_out["_part"] == offsets["_g_part"])
    return (
        laid_out.join(offsets, cond, "inner")
        .withColumn(name, (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("int"))
        .drop("_part", "_seq", "_first", "_offset", "_g_part", *[f"_g_{c}" for c in group_cols])
    )

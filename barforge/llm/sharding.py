"""Sharding by sampled splitters.

A size-weighted sample of keys gives quantile boundaries, records are partitioned
by range, and overfull ranges are subdivided.  Exact sums over the ranges then
place every record, so that shards hold nearly equal numbers of bytes.  Large groups
of equal texts are placed first, and the other records fill what they leave.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.llm.stored import stored

#: Rows that one range should hold, and sampled keys for each range.
RANGE_ROWS, RANGE_SAMPLES = 20_000, 100
#: An overfull range is cut into this many parts.
PARTS = 64
#: Bytes that a record takes besides its text.
OVERHEAD = 8
#: Groups of equal texts above this share of a shard are placed one by one.
LARGE_GROUP = 0.002

_ID_BITS = 30


def _position(key: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at most ``key``, by binary search."""
    if not bounds:
        return F.lit(0)
    size = 1 << len(bounds).bit_length()
    padded = F.lit(bounds + [(1 << 63) - 1] * (size - len(bounds)))
    steps = F.lit([size >> i for i in range(1, size.bit_length())])
    return F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(F.get(padded, at + step - 1) <= key, step).otherwise(0))


def _splitters(records: DataFrame, ranges: int, total: int) -> list[int]:
    """Quantile boundaries of a sample that takes keys in proportion to their size."""
    uniform = F.pmod(F.xxhash64("_key", F.lit(3)), F.lit(1 << 40)) / float(1 << 40)
    sample = records.where(uniform < F.col("size") * (ranges * RANGE_SAMPLES / total))
    shares = [i / ranges for i in range(1, ranges)]
    found = sample.agg(F.percentile_approx("_cell", shares, max(10_000, 10 * ranges))).first()[0] if shares else None
    return sorted(set(found or []))


def _place_groups(groups: list[tuple[int, int]], shards: int, total: int) -> tuple[dict[int, int | None], list[int]]:
    """The shard of each (text, size) group, largest first into the emptiest shard, and the bytes then in each shard.

    A group that fits in no shard gets None."""
    filled = [(0, shard) for shard in range(shards)]
    placed: dict[int, int | None] = {}
    for text, size in sorted(groups, key=lambda group: (-group[1], group[0])):
        held, shard = filled[0]
        fits = (held + size) * shards <= total
        placed[text] = shard if fits else None
        if fits:
            heapq.heapreplace(filled, (held + size, shard))
    return placed, [held for held, _ in sorted(filled, key=lambda f: f[1])]


def shard_by_size(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal all records to ``shards`` shards of nearly equal size.

    Per row: the id, ``size`` (UTF-8 bytes of the text and a fixed overhead; null
    counts as empty), ``text_crc32``, ``shard`` from 0 and ``slot``, which numbers
    the records of a shard without gaps.  Equal texts share a shard; only a group
    that fits in none beside larger ones is split.  Repeated rows each get a slot,
    an empty table gives no rows, and other columns are ignored.
    """
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    sizes = docs.select(id_col, (F.octet_length(data).cast("long") + OVERHEAD).alias("size"), F.crc32(data).alias("text_crc32"))
    sizes = stored(sizes, "shard-sizes")
    rows, total = sizes.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()

    # At most shards / LARGE_GROUP groups are that large, whatever the number of rows.
    large = sizes.groupBy("text_crc32").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    large = large.where((F.col("n") > 1) & (F.col("bytes") > LARGE_GROUP * total / shards))
    placed, filled = _place_groups([(r["text_crc32"], r["bytes"]) for r in large.collect()], shards, total)
    groups = sizes.sparkSession.range(1).select(F.explode(F.from_json(F.lit(json.dumps(placed)), "map<string, int>")).alias("text", "_whole"))
    groups = groups.select(F.col("text").cast("long").alias("text_crc32"), "_whole", F.lit(True).alias("_large"))
    records = sizes.join(F.broadcast(groups), "text_crc32", "left")

    # Whole groups come first on the line of all records, then texts by checksum.  A text is cut only if it is large.
    text = F.shiftleft(F.col("_whole").isNull().cast("long"), 32) + F.col("text_crc32")
    records = records.withColumn("_cell", F.shiftleft(text, _ID_BITS))
    records = records.withColumn("_key", F.col("_cell") + F.pmod(F.xxhash64(id_col), F.lit(1 << _ID_BITS)))
    records = records.withColumn("_cell", F.when(F.col("_large"), F.col("_key")).otherwise(F.col("_cell")))
    bounds = _splitters(records, max(shards, rows // RANGE_ROWS + 1), total) if rows else []
    ranged = records.withColumn("_range", _position(F.col("_cell"), bounds))

    cuts = F.percentile_approx("_cell", [i / PARTS for i in range(1, PARTS)], 10_000)
    overfull = ranged.groupBy("_range").agg(F.count("*").alias("n"), cuts.alias("_cuts")).where(F.col("n") > 2 * RANGE_ROWS)
    part = F.coalesce(F.size(F.filter("_cuts", lambda cut: cut <= F.col("_cell"))), F.lit(0))
    ranged = ranged.join(overfull.drop("n"), "_range", "left").withColumn("_part", F.when(F.col("_cuts").isNull(), 0).otherwise(part)).drop("_cuts")

    place = ["_range", "_part"]
    before = Window.orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(*place).agg(F.count("*").alias("_n"), F.sum("size").alias("_bytes"))
    sums = sums.select(*place, *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("_n", "_bytes")))
    inside = Window.partitionBy(*place).orderBy("_key", id_col, "size")
    equal = Window.partitionBy(*place, "text_crc32")
    lined = (
        ranged.join(sums, place)
        .withColumn("_row", F.col("_n_before") + F.row_number().over(inside) - 1)
        .withColumn("_at", F.col("_bytes_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .withColumn("_run", F.sum("size").over(equal))
        .withColumn("_first", F.min("_at").over(equal))
    )
    middle = F.when(F.col("_large"), F.col("_at") + F.col("size") / 2).otherwise(F.col("_first") + F.col("_run") / 2)
    # The line after the whole groups is cut where the shards' free space ends.
    ends = sorted(total * (shard + 1) // shards + sum(filled[shard + 1 :]) for shard in range(shards - 1))
    shard = F.coalesce("_whole", _position(F.floor(middle), ends)).cast("int")
    group = F.when(F.col("_whole").isNotNull(), F.col("text_crc32")).otherwise(-1)
    dealt = stored(lined.select(id_col, "size", "text_crc32", shard.alias("shard"), group.alias("_group"), "_row"), "shards")

    # A shard is made of its whole groups and one stretch of the rest, each without gaps on the line.
    stretches = dealt.groupBy("shard", "_group").agg(F.min("_row").alias("_start"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select("shard", "_group", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_start")).alias("_shift"))
    slots = dealt.join(F.broadcast(stretches), ["shard", "_group"])
    return slots.select(id_col, "size", "text_crc32", "shard", (F.col("_row") + F.col("_shift")).alias("slot"))

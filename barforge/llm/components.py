"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.llm.stored import stored


def _hang(links: DataFrame, small: bool) -> DataFrame:
    """Hang neighbours on the lowest id next to a node: the lower ones if ``small``, else the higher ones.

    ``links`` are (high, low) pairs.  The minimum is aggregated before the join,
    so a node with very many neighbours is no single task's work.
    """
    sides = links.select(F.col("high").alias("node"), F.col("low").alias("next"))
    if not small:
        sides = sides.unionByName(links.select(F.col("low").alias("node"), F.col("high").alias("next")))
    lowest = sides.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("lowest"))
    near = sides.join(lowest, "node")
    if small:
        hung = near.select("next", "lowest").unionByName(lowest.select(F.col("node").alias("next"), "lowest"))
    else:
        hung = near.where("next > node").select("next", "lowest")
    return hung.where("next != lowest").select(F.col("next").alias("high"), F.col("lowest").alias("low")).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(id, component) of every id in ``links``; a component is named by its lowest id.

    Alternates between hanging higher and lower neighbours on the lowest one until
    every component is a star.  Each pass is written to the shared folder, so the
    plan stays short and lost executors cost one pass.  Links to null or to
    itself are ignored.
    """
    pairs = links.where(F.col(left) != F.col(right))
    pairs = pairs.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low")).distinct()
    pairs, before = stored(pairs, "links"), None
    while True:
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or not state[0]:
            break
        before = state
        pairs = stored(_hang(_hang(pairs, small=False), small=True), "links")
    members = pairs.select(F.col("high").alias("id"), F.col("low").alias("component"))
    return members.unionByName(pairs.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct())

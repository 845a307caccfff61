"""Exact similarity join of texts by the Jaccard distance of their word n-grams.

Texts are points of a metric space.  Short projections of a text's n-gram set
bring every close pair together in at least one cell.  Within a cell, pivot texts
split the space into Voronoi regions; triangle-inequality windows copy texts near
a border into the neighbouring regions, and regions are joined recursively until
all their texts are known to be connected or have been compared.
"""

from __future__ import annotations

from math import lgamma, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from barforge.llm.blocks import BLOCK_TEXTS, distinct, map_texts, mix, owners, rolling, word_hashes
from barforge.llm.components import connected_components
from barforge.llm.stored import join_side, stored

#: Sizes of sets fall into bands whose bounds grow by this factor.
BAND_GROWTH = 1.5
#: Chance, per text, that its projections cannot guarantee a meeting.
LEAST_CHANCE = 1e-13
#: Regions of up to this many texts are compared pair by pair.
SMALL_REGION = 48
#: Larger ones that pivots cannot split are compared in blocks of about this many texts.
BLOCK = 1000
#: Texts are compared in other blocks again while this share of them, at most, is left in open regions.
SETTLED = 0.7
#: Share of a region's comparisons that may be left in its parts for it to count as split.
SPLIT_WORK = 2 / 3
#: Pivots drawn in a larger region, on average, besides its lowest text.
PIVOTS = 1
#: 64-bit words of a set's sketch.
SKETCH_WORDS = 16

_TEXT_BITS = np.uint64(64 - BLOCK_TEXTS.bit_length() + 1)


def gram_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(n-gram hashes, size of each set): sorted distinct word n-grams of every text.

    A-Z count as a-z.  A text with fewer words has its whole sequence as the only
    n-gram; one without words has none.
    """
    hashes, counts = word_hashes(data, offsets, lower=True)
    owner = owners(counts)
    grams = rolling(hashes, words)
    whole = owner[: len(grams)] == owner[words - 1 :] if len(grams) else np.zeros(0, bool)
    grams, gram_owner = grams[whole], owner[: len(grams)][whole]
    ends = np.cumsum(counts)
    short = np.flatnonzero((counts > 0) & (counts < words))
    sequences = [rolling(hashes[ends[i] - counts[i] : ends[i]], int(counts[i])) + np.uint64(counts[i]) for i in short]
    grams = np.concatenate([grams, *sequences])
    gram_owner = np.concatenate([gram_owner, short])
    # The text's number in the high bits: one sort orders and separates all sets.
    keys = distinct((gram_owner.astype(np.uint64) << _TEXT_BITS) | (grams >> (np.uint64(64) - _TEXT_BITS)))
    return keys & ((np.uint64(1) << _TEXT_BITS) - np.uint64(1)), np.bincount((keys >> _TEXT_BITS).astype(np.int64), minlength=len(counts))


def _bands(similarity: float, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """(first size, classes) of each band.

    Two sets with the similarity differ in at most d n-grams, so if a set has
    n-grams in more than d classes, one of these classes is the same in both.
    """
    firsts, classes, low = [], [], 1
    while low <= largest:
        high = max(low + 1, int(low * BAND_GROWTH))
        differ = int((high - 1) * (1 / similarity - 1) + 1e-9)
        n = differ + 1
        # Chance that `low` n-grams fall into only `differ` of n classes.
        while differ and lgamma(n + 1) - lgamma(differ + 1) - lgamma(n - differ + 1) + low * log(differ / n) > log(LEAST_CHANCE):
            n = max(n + 1, int(n * 1.01))
        firsts.append(low)
        classes.append(n)
        low = high
    return np.array(firsts), np.array(classes)


def projections(grams: np.ndarray, sizes: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """(cells, cells of each set): hashes of every set's non-empty classes.

    A set takes the classes of its own band and of lower bands that hold sets
    small enough to be similar.
    """
    firsts, classes = _bands(similarity, 1 << int(max(sizes.max(initial=1), 1)).bit_length())
    own = np.searchsorted(firsts, sizes, "right") - 1
    lowest = np.searchsorted(firsts, np.ceil(sizes * similarity - 1e-9), "right") - 1
    owner, mixed = owners(sizes), mix(grams)
    cells, cell_owner = [], []
    for down in range(int((own - lowest).max(initial=0)) + 1):
        used = (sizes > 0) & (own - down >= lowest)
        band = np.where(used, own - down, 0)
        base = np.concatenate([[0], np.cumsum(np.where(used, classes[band], 0))])
        inside = used[owner]
        slot = base[owner[inside]] + (grams[inside] % classes[band][owner[inside]].astype(np.uint64)).astype(np.int64)
        sums = np.zeros(base[-1], np.uint64)
        np.add.at(sums, slot, mixed[inside])
        filled = np.flatnonzero(np.bincount(slot, minlength=len(sums)))
        text = np.searchsorted(base, filled, "right") - 1
        label = (band[text].astype(np.uint64) << np.uint64(32)) + (filled - base[text]).astype(np.uint64)
        cells.append(mix(sums[filled] + mix(label)))
        cell_owner.append(text)
    cells, cell_owner = np.concatenate(cells), np.concatenate(cell_owner)
    order = np.argsort(cell_owner, kind="stable")
    return cells[order], np.bincount(cell_owner, minlength=len(sizes))


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values.view(np.int64)))


def text_sets(docs: DataFrame, words: int, similarity: float, id_col: str, text_col: str) -> DataFrame:
    """(id, n_shingles, node, cells) per row; equal sets have the same node."""

    def measure(data: np.ndarray, offsets: np.ndarray) -> list:
        grams, sizes = gram_sets(data, offsets, words)
        ends = np.append(np.zeros(1, np.uint64), np.cumsum(mix(grams), dtype=np.uint64))
        borders = np.concatenate([[0], np.cumsum(sizes)])
        node = mix(ends[borders[1:]] - ends[borders[:-1]] + sizes.astype(np.uint64))
        return [sizes, node.view(np.int64), _lists(*projections(grams, sizes, similarity))]

    columns = StructType([StructField("n_shingles", LongType()), StructField("node", LongType()), StructField("cells", ArrayType(LongType()))])
    return map_texts(docs, id_col, text_col, columns, measure)


def sketches(grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``SKETCH_WORDS`` words for each set, whose bits say if an odd number of its n-grams falls on them.

    An n-gram that only one of two sets has flips one bit, so their sketches differ
    in no more bits than the sets do in n-grams.
    """
    bits = SKETCH_WORDS * 64
    place = owners(sizes) * bits + (mix(grams) % np.uint64(bits)).astype(np.int64)
    odd = np.bincount(place, minlength=len(sizes) * bits) % 2 == 1
    return np.packbits(odd).view(np.uint64)


def _sets_of(docs: DataFrame, ids: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """(node, grams, n, sketch) of the texts whose ids are in ``ids`` (id, node), read again in full."""

    def measure(data: np.ndarray, offsets: np.ndarray) -> list:
        grams, sizes = gram_sets(data, offsets, words)
        return [_lists(grams, sizes), sizes, _lists(sketches(grams, sizes), np.full(len(sizes), SKETCH_WORDS))]

    wanted = docs.select(id_col, text_col).join(join_side(ids), F.col(id_col) == ids["id"]).drop(id_col)
    columns = StructType([StructField("grams", ArrayType(LongType())), StructField("n", LongType()), StructField("sketch", ArrayType(LongType()))])
    return map_texts(wanted, "node", text_col, columns, measure).dropDuplicates(["node"])


def _distances(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with their Jaccard distance."""
    sides = [sets.select(F.col("node").alias(s), F.col("grams").alias(f"grams_{s}")) for s in "ab"]
    both = pairs.join(sides[0], "a").join(sides[1], "b").withColumn("common", F.size(F.array_intersect("grams_a", "grams_b")))
    union = F.size("grams_a") + F.size("grams_b") - F.col("common")
    return both.select("a", "b", (1 - F.col("common") / union).alias("distance"))


def _links_of(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` (a, b) that are similar.  Whole sets are compared only where the sketches leave it open."""
    for s in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(s), F.col("n").alias(f"n_{s}"), F.col("sketch").alias(f"sketch_{s}")), s)
    differ = sum((F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    # Similar sets differ in at most this share of their n-grams.
    most = (1 - similarity) / (1 + similarity) + 1e-9
    likely = stored(pairs.where(differ <= most * (F.col("n_a") + F.col("n_b"))).select("a", "b"), "likely-pairs")
    return _distances(likely, sets).where(F.col("distance") <= 1 - similarity + 1e-12).select("a", "b")


def _open_regions(regions: DataFrame, components: DataFrame) -> DataFrame:
    """The regions (region, node) that still hold texts of different components, with these and their size."""
    named = regions.join(components.withColumnRenamed("id", "node"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = named.groupBy("region").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.count("*").alias("size"))
    return named.join(mixed.where("lo < hi").select("region", "size"), "region")


def _links_within(grams: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each set, the number of the first set that it is connected to by links."""
    sizes = np.array([len(g) for g in grams])
    # N-grams of a single set are common to no two.
    _, column, held = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    shared = held[column] > 1
    values, column = np.unique(column[shared], return_inverse=True)
    row = owners(sizes)[shared]
    order = np.argsort(column, kind="stable")
    ends = np.searchsorted(column[order], np.arange(0, len(values) + 4096, 4096))
    common = np.zeros((len(grams), len(grams)), np.float32)
    for start, end in zip(ends, ends[1:]):
        part = order[start:end]
        table = np.zeros((len(grams), 4096), np.float32)
        table[row[part], column[part] % 4096] = 1
        common += table @ table.T
    linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    np.fill_diagonal(linked, True)
    first = np.arange(len(grams))
    while True:
        lower = np.where(linked, first[None, :], len(grams)).min(axis=1)
        if (lower == first).all():
            return first
        first = lower


def _compare_groups(dealt: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect what is similar within each group (region, i, j) of texts."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        nodes = rows["node"].to_numpy()
        first = _links_within([np.asarray(g) for g in rows["grams"]], similarity)
        apart = first != np.arange(len(first))
        return pd.DataFrame({"a": nodes[apart], "b": nodes[first[apart]]})

    return dealt.join(sets.select("node", "grams"), "node").groupBy("region", "i", "j").applyInPandas(compare, "a long, b long")


def _compare_blocks(regions: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect what is similar within each region (region, node, size).

    A region's texts are dealt to blocks, and every two blocks meet in a task of
    their own, so no task holds a whole region and no pair is written that does
    not connect.
    """
    blocks = F.ceil(F.col("size") / BLOCK)
    dealt = regions.withColumn("own", F.pmod(F.xxhash64("node", F.lit(5)), blocks))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    dealt = dealt.select("region", "node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    return _compare_groups(dealt, sets, similarity)


def _compare_homes(regions: DataFrame, sets: DataFrame, similarity: float, turn: int) -> DataFrame:
    """Links (a, b) found by comparing every text of a large region once, in a block of the largest region it is in.

    Similar texts share most of their regions, so this connects large groups of
    them without comparing them again in every region.  Each ``turn`` deals other blocks.
    """
    sizes = regions.groupBy("region").agg(F.count("*").alias("size")).where(F.col("size") > SMALL_REGION)
    home = regions.join(sizes, "region").groupBy("node").agg(F.max(F.struct("size", "region")).alias("home")).select("node", "home.*")
    block = F.pmod(F.xxhash64("node", F.lit(turn)), F.ceil(F.col("size") / BLOCK))
    return _compare_groups(home.select("region", "node", block.alias("i"), block.alias("j")), sets, similarity)


def link_components(regions: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """(id, component) of all nodes linked to another, exactly as if all pairs within regions were compared."""
    window = 1 - similarity + 1e-12
    left, links = regions, regions.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    rows, turn = left.count(), 0
    while True:
        found = _compare_homes(left, sets, similarity, turn)
        links = stored(links.unionByName(found), "text-links")
        components = connected_components(links, "a", "b")
        left = stored(_open_regions(left.select("region", "node"), components), "open-regions")
        before, rows, turn = rows, left.count(), turn + 1
        if not rows or rows > SETTLED * before:
            break

    small = left.where(F.col("size") <= SMALL_REGION).drop("size")
    other = small.select("region", F.col("node").alias("b"), F.col("component").alias("other"))
    pairs = small.withColumnRenamed("node", "a").join(other, "region").where("a < b and component != other").select("a", "b").distinct()
    links = links.unionByName(_links_of(pairs, sets, similarity))

    large = left.where(F.col("size") > SMALL_REGION).select("region", "node", "size")
    while not large.isEmpty():
        # The same texts serve as pivots in all regions of like size.
        drawn = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < F.lit(PIVOTS << 30) / F.col("size")
        lowest = large.groupBy("region").agg(F.min("node").alias("b"))
        pivots = large.where(drawn).select("region", F.col("node").alias("b")).unionByName(lowest).distinct()
        met = large.select("region", "size", F.col("node").alias("a")).join(pivots, "region").where("a != b")
        apart = stored(_distances(met.select("a", "b").distinct(), sets), "pivot-distances")
        links = links.unionByName(apart.where(F.col("distance") <= window).select("a", "b"))
        # Two similar texts x and y with nearest pivots p and q have
        # d(x, q) <= d(x, p) + 2 * window, so x also goes to the regions of such q.
        met = met.join(apart, ["a", "b"])
        home = met.groupBy("region", "a").agg(F.min("distance").alias("nearest"))
        within = met.join(home, ["region", "a"]).where(F.col("distance") <= F.col("nearest") + 2 * window)
        within = within.join(pivots.withColumnRenamed("b", "a"), ["region", "a"], "left_anti")
        within = stored(within.select("region", "size", F.xxhash64("region", "b").alias("part"), F.col("a").alias("node")), "region-parts")
        # A region goes on if its parts need a third fewer comparisons; others are compared in blocks.
        # So no region loses just a few texts in each of very many passes.
        parts = within.groupBy("region", "size", "part").agg(F.count("*").alias("n"))
        work = parts.groupBy("region", "size").agg(F.sum(F.col("n") * F.col("n")).alias("work"))
        split = work.where(F.col("work") <= SPLIT_WORK * F.col("size") * F.col("size")).select("region")
        compared = _compare_blocks(large.join(split, "region", "left_anti"), sets, similarity)
        links = links.unionByName(stored(compared, "block-links"))
        # Links found so far may have closed some parts.
        links = stored(links, "text-links")
        parts = within.join(split, "region").select(F.col("part").alias("region"), "node")
        large = stored(_open_regions(parts, connected_components(links, "a", "b")).select("region", "node", "size"), "regions")
    return connected_components(links, "a", "b")


def shared_cells(texts: DataFrame) -> DataFrame:
    """(region, node) of all cells that hold different texts."""
    # Dealt out once: the comparison of a cell's texts and the join with it read the same shuffle.
    cells = texts.select("node", F.explode("cells").alias("region")).repartition("region")
    shared = cells.groupBy("region").agg(F.min("node").alias("lo"), F.max("node").alias("hi")).where("lo < hi").select("region")
    return cells.join(shared, "region").distinct()


def jaccard_components(
    docs: DataFrame, words: int = 5, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group texts connected by links of at least the given Jaccard similarity.

    Per row of ``docs``: the id, ``n_shingles`` (distinct word n-grams) and
    ``component_id``, the lowest id reachable by links.  Null texts and texts
    without words have no n-grams and link with nothing.  Copies and repeated rows
    share one point of the space, so large groups of them cost no comparisons.  Sets are told apart
    by 64-bit and their n-grams by 52-bit hashes.
    """
    texts = stored(text_sets(docs, words, similarity, id_col, text_col), "text-sets")
    cells = shared_cells(texts)
    # Of cells with the same texts one is enough.
    cells = stored(cells, "cells")
    same = cells.groupBy("region").agg(F.bit_xor(F.xxhash64("node")).alias("nodes"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("again"))
    regions = stored(cells.join(same.groupBy("nodes", "again").agg(F.min("region").alias("region")), "region").select("region", "node"), "regions")
    ids = texts.join(regions.select("node").distinct(), "node").groupBy("node").agg(F.min(id_col).alias("id"))
    sets = stored(_sets_of(docs, stored(ids, "set-ids"), words, id_col, text_col), "candidate-sets")
    components = link_components(regions, sets, similarity).withColumnRenamed("id", "node")

    point = F.when(F.col("n_shingles") > 0, F.coalesce("component", "node"))
    texts = texts.drop("cells").join(components, "node", "left").select(id_col, "n_shingles", point.alias("point"))
    groups = texts.where("point is not null").groupBy("point").agg(F.min(id_col).alias("component_id"), F.count("*").alias("n")).where("n > 1")
    return texts.join(groups, "point", "left").select(id_col, "n_shingles", F.coalesce("component_id", id_col).alias("component_id"))

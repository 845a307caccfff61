"""Removal of repeated passages, exact to the byte.

A passage repeats when a string of a given length also starts in an earlier text.
Every such string names its meeting place by the lowest hash of the short strings
in it, so equal strings meet wherever they stand.  The distinct contexts that meet
are put in suffix order, in which equal strings are neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.llm.blocks import mix, prefix_hashes, text_blocks
from barforge.llm.stored import BROADCAST_ROWS, join_side, stored
from barforge.llm.suffix_order import suffix_order

#: Bytes of the short strings whose hashes choose a meeting place.
SEED = 24
#: Strings in one context, at most.
RUN = 64
#: Contexts put in one suffix order, on average, copies included.
BATCH = 4000
#: Meeting places are looked at in this many parts, by the first bits of their hashes.
PART_BITS = 10
PARTS = 1 << PART_BITS
#: Bits in a map of meeting places, at most, as a power of two: 64 MB, which every task holds.
MAP_BITS = 29


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text number, start, strings, key) of runs of neighbouring strings that share a meeting place."""
    n = len(data) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    keys = _lowest(prefix_hashes(data, SEED), length - SEED + 1)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = owner[:n] == owner[length - 1 :]
    begins = np.ones(n, bool)
    begins[1:] = (keys[1:] != keys[:-1]) | (owner[1:n] != owner[: n - 1]) | (whole[1:] != whole[:-1])
    starts = np.flatnonzero(begins)
    sizes = np.diff(np.append(starts, n))
    # Long runs (periodic text) are cut; those that cross texts are dropped.
    pieces = -(-sizes // RUN)
    first = np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts_cut = np.repeat(starts, pieces) + (np.arange(pieces.sum()) - first) * RUN
    sizes_cut = np.minimum(RUN, np.repeat(starts + sizes, pieces) - starts_cut)
    keep = whole[starts_cut]
    starts_cut, sizes_cut = starts_cut[keep], sizes_cut[keep]
    text = owner[starts_cut]
    # Lowest hashes are small numbers; mixing deals them evenly again.
    return text, starts_cut, sizes_cut, mix(keys[starts_cut])


def _may_repeat(data: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """Whether the string at each byte lies in one context and other contexts hold all its shorter parts.

    This leaves about half of the text for the suffix order.
    """
    width = (SEED + length) // 2
    whole = np.flatnonzero(owner[: len(owner) - width + 1] == owner[width - 1 :])
    parts = prefix_hashes(data, width)[whole]
    order = np.argsort(parts, kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(parts[order]) != 0))
    ends = np.append(starts[1:], len(order))
    met = owner[whole[order[starts]]] != owner[whole[order[ends - 1]]]
    shared = np.zeros(len(data) - width + 1, np.int64)
    shared[whole[order]] = np.repeat(met, ends - starts)
    sums = np.append(0, np.cumsum(shared))
    parts_each = length - width + 1
    return (sums[parts_each:] - sums[:-parts_each] == parts_each) & (owner[: len(owner) - length + 1] == owner[length - 1 :])


def _first_owners(rows: pd.DataFrame, length: int) -> list[np.ndarray]:
    """For each context, the lowest id that holds each of its strings, found in suffix order."""
    ids, sizes = rows["first"].to_numpy(), rows["context"].map(len).to_numpy()
    data = np.frombuffer(b"".join(rows["context"]), np.uint8)
    owner = np.repeat(np.arange(len(rows)), sizes)
    first = ids[owner]
    strings = _may_repeat(data, owner, length)
    starts = np.flatnonzero(strings)
    if len(starts):
        # The text to order: all bytes of these strings, with a zero byte where they are not contiguous.
        covered = np.zeros(len(data) + 1, np.int64)
        covered[starts] += 1
        covered[starts + length] -= 1
        places = np.flatnonzero(np.cumsum(covered[:-1]))
        gaps = np.flatnonzero((np.diff(places) > 1) | (np.diff(owner[places]) != 0)) + 1
        text = np.insert(data[places], gaps, 0).tobytes()
        places = np.insert(places, gaps, len(data))
        at = places[suffix_order(text)]
        at = at[np.append(strings, np.zeros(length, bool))[at]]
        # Equal strings are neighbours now.
        content = np.lib.stride_tricks.sliding_window_view(data, length)
        before, after = at[:-1], at[1:]
        blocks = [slice(i, i + 4096) for i in range(0, len(at), 4096)]
        differs = np.concatenate([(content[before[b]] != content[after[b]]).any(axis=1) for b in blocks])
        groups = np.flatnonzero(np.append(True, differs))
        first[at] = np.repeat(np.minimum.reduceat(first[at], groups), np.diff(np.append(groups, len(at))))
    ends = np.cumsum(sizes)
    return [first[end - size : end - length + 1] for end, size in zip(ends, sizes)]


def _place_lists(keys: np.ndarray) -> pa.RecordBatch:
    """(part, places): the sorted ``keys`` cut to 32 bits below their part's number."""
    parts = np.arange(PARTS + 1, dtype=np.uint64)
    edges = np.searchsorted(keys >> np.uint64(64 - PART_BITS), parts)
    places = (keys >> np.uint64(32 - PART_BITS)).astype("<u4")
    lists = pa.Array.from_buffers(pa.binary(), PARTS, [None, pa.py_buffer((edges * 4).astype(np.int32)), pa.py_buffer(places)])
    rows = pa.RecordBatch.from_arrays([pa.array(parts[:-1].astype(np.int32)), lists], names=["part", "places"])
    return rows.filter(pa.array(np.diff(edges) > 0))


def _place_map(lists: DataFrame, bits: int, times: int) -> np.ndarray:
    """A map of 2 ** ``bits`` bits in which places listed at least ``times`` times (once or twice) are set.

    Places may share a bit, so the map only says which places need no further look.
    """

    def mark(rows: pd.DataFrame) -> pd.DataFrame:
        places = np.sort(np.frombuffer(b"".join(rows["places"]), "<u4"))
        if times > 1:
            places = places[1:][places[1:] == places[:-1]]
        marks = np.zeros(1 << (bits - PART_BITS), bool)
        marks[places >> np.uint32(32 + PART_BITS - bits)] = True
        return pd.DataFrame({"part": rows["part"].iloc[:1], "marks": [np.packbits(marks).tobytes()]})

    found = np.zeros((PARTS, 1 << (bits - PART_BITS - 3)), np.uint8)
    for row in lists.groupBy("part").applyInPandas(mark, "part int, marks binary").collect():
        found[row["part"]] = np.frombuffer(row["marks"], np.uint8)
    return found.reshape(-1)


def _later_copies(docs: DataFrame) -> DataFrame:
    """(id, hash, size) of texts that equal the whole text of a lower id."""
    whole = docs.select("id", F.xxhash64("text").alias("hash"), F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length("text").alias("size"))
    whole = stored(whole.where("size > 0"), "whole-texts")
    copied = whole.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("hi")).where("first < hi")
    return stored(whole.join(copied, "digest").where("id > first").select("id", "hash", "size").distinct(), "later-copies")


def repeated_spans(docs: DataFrame, length: int, id_col: str, text_col: str) -> DataFrame:
    """(id, start, end) of byte ranges whose strings also start in a text with a lower id.

    Ranges of one text may touch or overlap.  Ids must be whole numbers.

    Texts stay where they are: first only short lists of meeting places are
    shuffled, then numbers for the places where texts meet, and the contexts
    themselves only where different ones do.
    """
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # Of equal texts, the first holds all strings.
    copies = _later_copies(docs)
    texts = docs.withColumn("hash", F.xxhash64("text")).join(join_side(copies.select("id", "hash")), ["id", "hash"], "left_anti")
    texts = texts.select("id", "text")

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(1)):
                text, _, _, key = _runs(data, offsets, length)
                order = np.argsort(key, kind="stable")
                text, key = text[order], key[order]
                # A place counts once for each text.
                yield _place_lists(key[np.append(True, (key[1:] != key[:-1]) | (text[1:] != text[:-1]))[: len(key)]])

    def key_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _place_lists(np.sort(batch.column(0).to_numpy().view(np.uint64)))

    def contexts(marks: np.ndarray) -> DataFrame:
        """Contexts whose places are set in a map."""
        shared = docs.sparkSession.sparkContext.broadcast(marks)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0).to_numpy(zero_copy_only=False)
                for row, _, data, offsets in text_blocks(batch.column(1)):
                    text, start, strings, key = _runs(data, offsets, length)
                    place = key >> np.uint64(64 - bits)
                    met = np.flatnonzero(shared.value[place >> np.uint64(3)] << (place & np.uint64(7)).astype(np.uint8) & 128)
                    text, start, strings, key = text[met], start[met], strings[met], key[met]
                    raw = data.tobytes()
                    found = [raw[s : s + n + length - 1] for s, n in zip(start.tolist(), strings.tolist())]
                    columns = [ids[row + text], start - offsets[text], key.view(np.int64)]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(found, pa.binary())], names=["id", "start", "key", "context"])

        found = texts.mapInArrow(find, "id long, start long, key long, context binary")
        return found.withColumn("text", F.xxhash64("context"))

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MAP_BITS, max(PART_BITS + 3, (size // 8).bit_length()))
    lists = "part int, places binary"
    # Found twice, which takes less than to keep them.
    found = contexts(_place_map(texts.mapInArrow(places, lists), bits, times=2))
    strings = (F.octet_length("context") - (length - 1)).alias("strings")
    found = found.select("id", "start", "key", "text", strings)
    extremes = [f(c).alias(n) for f, c, n in ((F.min, "id", "first"), (F.max, "id", "hi"), (F.min, "text", "text"), (F.max, "text", "other"))]
    met = found.groupBy("key").agg(*extremes, F.count("*").alias("n")).where("first < hi")
    met = stored(met.select("key", "first", "text", F.when(F.col("text") != F.col("other"), F.col("n")).alias("varied")), "shared-keys")
    several = met.where("varied IS NOT NULL")
    batches = (several.agg(F.sum("varied")).first()[0] or 0) // BATCH + 1

    def order(rows: pd.DataFrame) -> pd.DataFrame:
        return rows[["key", "text"]].assign(owners=_first_owners(rows, length))

    # Equal contexts count once, so copies cost no more than one text.
    varied = contexts(_place_map(several.select("key").mapInArrow(key_places, lists), bits, times=1))
    varied = varied.groupBy("key", "text").agg(F.min("id").alias("first"), F.any_value("context").alias("context"))
    # One suffix order serves many meeting places: strings of different places never match.
    dealt = varied.withColumn("batch", F.pmod(F.xxhash64("key"), F.lit(batches))).repartition(batches, "batch")
    ordered = dealt.groupBy("batch").applyInPandas(order, "key long, text long, owners array<long>")
    alone = met.where("varied IS NULL").select("key", "text", F.array("first").alias("owners"))
    spans = found.join(ordered.unionByName(alone), ["key", "text"])
    # Mostly all strings of a context repeat: one range then, else one for each string.
    each = F.filter(F.transform("owners", lambda o, i: F.when(o < F.col("id"), F.struct(i.alias("at"), (i + 1).alias("to")))), lambda r: r.isNotNull())
    whole = F.array(F.struct(F.lit(0).alias("at"), F.col("strings").alias("to")))
    spans = spans.select("id", "start", F.inline(F.when(F.forall("owners", lambda o: o < F.col("id")), whole).otherwise(each)))
    spans = spans.select("id", (F.col("start") + F.col("at")).alias("start"), (F.col("start") + F.col("to") + (length - 1)).alias("end"))
    copied = copies.where(F.col("size") >= length).select("id", F.lit(0).cast("long").alias("start"), F.col("size").cast("long").alias("end"))
    return spans.unionByName(copied)


def merged_spans(spans: DataFrame) -> DataFrame:
    """(id, spans): the (start, end) ranges of each id in order; those that touch or overlap become one."""
    listed = spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            # Each row's ranges lie beyond those of the rows before.
            base = np.repeat(np.arange(len(lists)) << 40, lists.value_lengths().to_numpy())
            starts, ends = (x.to_numpy() + base for x in lists.flatten().flatten())
            order = np.argsort(starts)
            starts, reach = starts[order], np.maximum.accumulate(ends[order])
            begins = np.flatnonzero(np.append(True, starts[1:] > reach[:-1])[: len(starts)])
            starts, ends = starts[begins], reach[np.append(begins[1:], len(reach)) - 1] if len(begins) else reach
            offsets = np.searchsorted(starts, np.arange(len(lists) + 1) << 40).astype(np.int32)
            low = (1 << 40) - 1
            ranges = pa.StructArray.from_arrays([pa.array(starts & low), pa.array(ends & low)], names=["start", "end"])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), ranges)], names=["id", "spans"])

    return listed.mapInArrow(merge, listed.schema)


def remove_repeats(
    docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text", as_text: bool = False
) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts in a text with a lower id.

    Returns the columns of ``docs`` with ``kept`` (the remaining UTF-8 bytes, or
    ``as_text`` the text without characters that were cut in part),
    ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed runs).  Strings are
    judged on the texts as given.  A null text counts as empty, a null id is left
    alone, and rows that repeat an id are treated alike.  An empty table gives no rows.
    Columns of ``docs`` that are named like one of the four are replaced.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    spans = stored(merged_spans(repeated_spans(docs, length, id_col, text_col)).toDF("_id", "_spans"), "repeated-spans")
    if (spans.agg(F.sum(F.size("_spans"))).first()[0] or 0) <= BROADCAST_ROWS:
        spans = F.broadcast(spans)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for text, spans in zip(batch.column(text_at), batch.column(batch.num_columns - 1)):
                data = (text.as_py() or "").encode()
                runs = [(s["start"], s["end"]) for s in spans.as_py() or ()]
                edges = [0, *(e for run in runs for e in run), len(data)]
                rest = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                kept.append(rest.decode(errors="ignore") if as_text else rest)
                counts.append((len(data), len(data) - len(rest), len(runs)))
            totals = [pa.array(c, pa.int64()) for c in zip(*counts)] if counts else [pa.array([], pa.int64())] * 3
            columns = [*batch.columns[:-1], pa.array(kept, pa.string() if as_text else pa.binary()), *totals]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    text_at = docs.columns.index(text_col)
    names = [*docs.columns, "kept", "n_bytes", "n_removed", "n_spans"]
    joined = docs.join(spans, docs[id_col] == spans["_id"], "left").select(*(docs[c] for c in docs.columns), "_spans")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return joined.mapInArrow(cut, f"{kinds}, kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long")

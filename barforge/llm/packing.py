"""Packing token sequences into training windows by minimum bin slack.

Texts become token ids plus an end mark.  Full windows are cut off long texts;
for the rest, a subset-sum table held as one big integer finds the lengths that
fill each window closest to its capacity.  What is left over at the end of a
group is cut into sequences whose lengths are powers of two, which need no
padding.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barforge.llm.blocks import IS_SPACE, is_among, text_blocks, word_hashes, word_starts

#: Texts packed together, on average; the number of groups follows the corpus.
GROUP_TEXTS = 4000
#: Token ids of words that a task keeps, at most, before it starts afresh.
CACHED_IDS = 1 << 22
#: Bytes of text tokenized at once, so that a task's arrays stay small.
BLOCK_BYTES = 1 << 20

PIECES = "{id} {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordTokenizer:
    """Token ids of whole texts.

    The tokenizer must never join characters across white space, so that each word has
    the same ids wherever it stands.  The distinct words of a block are tokenized once
    and kept in sorted arrays by their 64-bit hash.
    """

    def __init__(self, tokenizer_json: str):
        # A task has one core; further threads only take memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)
        self._starts, self._sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Tokenize words that are not known; ``hashes`` must be sorted."""
        found = [x.ids for x in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        at = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, at, hashes)
        self._starts = np.insert(self._starts, at, len(self._ids) + np.cumsum(sizes) - sizes)
        self._sizes = np.insert(self._sizes, at, sizes)
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in order, ids of each text) of a block of texts."""
        hashes, counts = word_hashes(data, offsets)
        distinct, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._ids) > CACHED_IDS:
            self._forget()
        new = np.flatnonzero(~is_among(distinct, self._hashes))
        if len(new):
            starts = word_starts(data, offsets)
            # A word ends at white space or where its text ends.
            ends_word = np.append(IS_SPACE[data], True)
            ends_word[offsets] = True
            breaks = np.flatnonzero(ends_word)
            begins = starts[first[new]]
            ends = breaks[np.searchsorted(breaks, begins, "right")]
            raw = data.tobytes()
            self._learn(distinct[new], [raw[a:b].decode("utf-8", "replace") for a, b in zip(begins.tolist(), ends.tolist())])
        at = np.searchsorted(self._hashes, distinct)[word]
        sizes = self._sizes[at]
        ends = np.cumsum(sizes)
        places = np.repeat(self._starts[at] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        return self._ids[places], np.diff(np.append(0, ends)[np.append(0, np.cumsum(counts))])


def token_ids(docs: DataFrame, tokenizer_json: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids): the token ids of each whole text and the end mark; a null text has the mark only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_json)
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch.column(1), BLOCK_BYTES):
                ids, sizes = tokenizer.encode(data, offsets)
                borders = np.append(0, np.cumsum(sizes))
                ids = np.insert(ids, borders[1:], end_id).astype("<u4")
                borders = 4 * (borders + np.arange(len(borders)))
                found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), end - row, [None, pa.py_buffer(borders), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), found.cast(pa.binary())], names=[id_col, "ids"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, ids binary")


def fill_window(counts: dict[int, int], capacity: int) -> list[int]:
    """The multiset of the given lengths whose sum comes closest to ``capacity`` from below.

    ``counts`` says how often each length may be used.  Bit s of ``sums`` is set
    when some items add up to s; the table before each item serves to trace back.
    """
    sums, full, tables = 1, 1 << capacity, []
    within = (full << 1) - 1
    for length in sorted(counts, reverse=True):
        left, step = counts[length], 1
        while left and not sums & full:
            take = min(step, left)
            if take * length > capacity:
                break
            tables.append((length, take, sums))
            sums |= (sums << (take * length)) & within
            left -= take
            step *= 2
        if sums & full:
            break
    rest, chosen = sums.bit_length() - 1, []
    for length, take, before in reversed(tables):
        if not before >> rest & 1:
            chosen += [length] * take
            rest -= take * length
    return chosen


def pack_lengths(lengths: list[int], capacity: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of (item, start, length), each item wholly used once.

    Every sequence but the last few holds ``capacity`` tokens; those last ones
    hold a power of two.  Items are cut only at the front, into full windows, and
    where the last items of the group are shared out.
    """
    waiting: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for item, length in enumerate(lengths):
        start = 0
        while length - start >= capacity:
            yield [(item, start, capacity)]
            start += capacity
        if length > start:
            waiting[length - start].append((item, start))
    counts = {length: len(items) for length, items in waiting.items()}
    total = sum(length * n for length, n in counts.items())

    def take(length: int) -> tuple[int, int]:
        counts[length] -= 1
        if not counts[length]:
            del counts[length]
        return waiting[length].pop()

    while total >= capacity:
        window = fill_window(counts, capacity)
        slack = capacity - sum(window)
        if slack and total - capacity + slack < capacity:
            break
        sequence = [(*take(length), length) for length in window]
        if slack:  # no subset fits exactly: top up with the front of the longest item
            length = max(counts)
            item, start = take(length)
            sequence.append((item, start, slack))
            waiting[length - slack].append((item, start + slack))
            counts[length - slack] = counts.get(length - slack, 0) + 1
        total -= capacity
        yield sequence
    rest = [(item, start, length) for length, items in waiting.items() for item, start in items]
    total = sum(length for _, _, length in rest)
    while total:
        room = size = min(capacity, 1 << (total.bit_length() - 1))
        sequence = []
        while room:
            item, start, length = rest.pop()
            taken = min(room, length)
            sequence.append((item, start, taken))
            if taken < length:
                rest.append((item, start + taken, length - taken))
            room -= taken
        total -= size
        yield sequence


def pack(
    docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack all texts into sequences of at most ``capacity`` tokens.

    One row per piece: the text's id, the piece's ``start`` and ``length`` in its
    tokens, its ``ids`` (unsigned 32-bit little-endian), the text's ``doc_tokens``,
    and its ``sequence_id`` and ``offset``.  Null and empty texts have the end mark
    alone; repeated rows are packed once each; an empty table gives no rows.
    Texts are dealt by a hash to groups of about ``GROUP_TEXTS`` that are packed
    independently, so no task grows with the corpus.
    """
    groups = docs.count() // GROUP_TEXTS + 1
    id_type = docs.schema[id_col].dataType.simpleString()

    def pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["ids"].tolist()
        out = []
        for number, sequence in enumerate(pack_lengths([len(x) // 4 for x in ids], capacity)):
            offset = 0
            for item, start, length in sequence:
                piece = ids[item][4 * start : 4 * (start + length)]
                out.append((rows[id_col].iat[item], start, length, piece, len(ids[item]) // 4, (int(key[0]) << 32) + number, offset))
                offset += length
        return pd.DataFrame(out, columns=[id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    group = F.pmod(F.xxhash64(id_col, "ids"), F.lit(groups))
    ids = token_ids(docs, tokenizer_json, end_id, id_col, text_col).withColumn("_group", group)
    return ids.groupBy("_group").applyInPandas(pack_group, PIECES.format(id=f"`{id_col}`", id_type=id_type))

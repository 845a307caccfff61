"""Vectorised helpers over blocks of texts inside Arrow tasks.

A block is the UTF-8 bytes of some whole texts laid end to end, with the offset
at which each text begins.  Hashes are 64-bit polynomials over the bytes, so
equal words, lines or sets hash alike in every task and on every machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

#: Bytes of text handled at once; a longer text forms a block of its own.
BLOCK_BYTES = 1 << 21
#: Texts in a block, at most.
BLOCK_TEXTS = 1 << 12

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256).astype(np.uint64)

#: White space between words: the space and the control characters from tab to carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_WORD_VALUES = np.where(IS_SPACE, np.uint64(0), BYTE_VALUES)
_LOWER_WORD_VALUES = _WORD_VALUES.copy()
_LOWER_WORD_VALUES[ord("A") : ord("Z") + 1] = _WORD_VALUES[ord("a") : ord("z") + 1]

def _power_table(base: np.uint64, size: int) -> np.ndarray:
    """base ** i for i below size."""
    steps = np.full(size, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; for large arrays, sorting takes far less time than numpy's hashing."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def is_among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each of the unsigned ``values`` is one of the sorted ``known`` ones."""
    # The largest number stands for "beyond the last"; no hash has it but by a chance of 1 in 2 ** 64.
    return np.append(known, ~np.uint64(0))[np.searchsorted(known, values)] == values


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) for runs of rows; null texts count as empty."""
    if not len(texts):
        return
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        end = min(len(texts), row + BLOCK_TEXTS, max(end, row + 1))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def segment_hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """One hash for each run of bytes from a start to the next (the last: to the end)."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    weighted = values[data] * _power_table(_BASE, len(data))
    return mix(np.add.reduceat(weighted, starts) * _power_table(_INVERSE, len(data))[starts])


def prefix_hashes(data: np.ndarray, width: int, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """One hash for every ``width`` consecutive bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _power_table(_BASE, len(data)), out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * _power_table(_INVERSE, len(data))[: len(data) - width + 1])


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The first byte of every word; no word crosses two texts."""
    in_word = ~IS_SPACE[data]
    begins = in_word.copy()
    begins[1:] &= ~in_word[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[first] = in_word[first]
    return np.flatnonzero(begins)


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all words in order, words of each text).  ``lower`` folds A-Z to a-z first."""
    starts = word_starts(data, offsets)
    counts = np.diff(np.searchsorted(starts, offsets))
    return segment_hashes(data, starts, _LOWER_WORD_VALUES if lower else _WORD_VALUES), counts


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive items (none if there are fewer)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for i in range(1, width):
        total *= _BASE
        total += hashes[i : i + n]
    return mix(total)


def owners(counts: np.ndarray) -> np.ndarray:
    """The text number of each item, from the items of each text."""
    return np.repeat(np.arange(len(counts)), counts)


def map_texts(
    df: DataFrame,
    id_col: str,
    text_col: str,
    columns: StructType,
    measure: Callable[[np.ndarray, np.ndarray], list],
) -> DataFrame:
    """One row per input row: its id and what ``measure`` finds for each text of a block.

    ``measure`` gets the bytes and offsets of a block and returns one array per
    column of ``columns``.  Other columns of ``df`` are not read.
    """
    schema = StructType([StructField(id_col, df.schema[id_col].dataType), *columns.fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch.column(1)):
                found = [pa.array(x, f.type) for x, f in zip(measure(data, offsets), list(arrow)[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), *found], schema=arrow)

    return df.select(id_col, text_col).mapInArrow(run, schema)

"""Periodic runs of words, such as a phrase that a text repeats over and over.

A run is a stretch of words with a smallest period that no neighbouring word
extends.  Every run repeats a Lyndon word of the order of words or of its reverse.
So the texts are grouped by longest Lyndon prefixes under both orders, which is the
first phase of a linear suffix sorter, and Lyndon words that follow each other are
extended to both sides as far as the period holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from barforge.llm.blocks import IS_SPACE, owners, rolling, text_blocks, word_hashes, word_starts
from barforge.llm.suffix_order import lyndon_groups

#: A run repeats its period at least this often, and has at least this many words.
LEAST_REPEATS, LEAST_WORDS = 4, 6
#: Any so many consecutive words of such a run stand in it twice.
_SEED = 5

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of a sequence of numbers, by start and period."""
    symbols = np.unique(words, return_inverse=True)[1]
    n, found = len(words), set()
    for order in (symbols, symbols.max(initial=0) - symbols):
        group, root = np.array(lyndon_groups(order.tolist()), np.int64)
        after = np.arange(n) + root
        # A run holds at least three whole copies of its Lyndon word in a row: suffixes of one group.
        again = np.append(group, -1)[after] == group
        thrice = again & np.append(again, False)[after]
        thrice[after[again]] = False  # only the first copy
        for start in np.flatnonzero(thrice).tolist():
            period = int(root[start])
            end = start + period
            while again[end]:
                end += period
            end += period
            while end < n and symbols[end] == symbols[end - period]:
                end += 1
            while start and symbols[start - 1] == symbols[start - 1 + period]:
                start -= 1
            if end - start >= max(LEAST_WORDS, LEAST_REPEATS * period):
                found.add((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _stretches(hashes: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """(first word, end) of the stretches that can hold runs: words within seeds that their text repeats."""
    seeds = rolling(hashes, _SEED)
    owner = owners(counts)
    whole = np.flatnonzero(owner[: len(seeds)] == owner[_SEED - 1 :]) if len(seeds) else np.zeros(0, np.int64)
    keys = seeds[whole] + owner[whole].astype(np.uint64) * np.uint64(0x9FB21C651E98DF25)
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    edges = np.zeros(len(hashes) + 1, np.int64)
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    repeated = whole[twice]
    edges[repeated] += 1
    edges[repeated + _SEED] -= 1
    covered = np.cumsum(edges[:-1]) > 0
    begins = covered & np.append(True, ~covered[:-1] | (owner[1:] != owner[:-1]))[: len(covered)]
    ends = covered & np.append(~covered[1:] | (owner[1:] != owner[:-1]), True)[: len(covered)]
    yield from zip(np.flatnonzero(begins).tolist(), (np.flatnonzero(ends) + 1).tolist())


def _runs_and_rest(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """(words of each text, runs of each text, rows of ``RUN``, each text without the repeats in its runs)."""
    hashes, counts = word_hashes(data, offsets)
    first_word = np.append(0, np.cumsum(counts))
    found, dropped = [], np.zeros(len(hashes) + 1, np.int64)
    for begin, end in _stretches(hashes, counts):
        for start, length, period in runs_of(hashes[begin:end]):
            found.append((begin + start, length, period))
            dropped[begin + start + period] += 1
            dropped[begin + start + length] -= 1
    runs = np.array(found, np.int64).reshape(-1, 3)
    text = np.searchsorted(first_word, runs[:, 0], "right") - 1
    runs[:, 0] -= first_word[text]

    # The words that stay, each but a text's first with the byte before it, which becomes a space.
    stays = np.cumsum(dropped[:-1]) == 0
    starts = word_starts(data, offsets)
    in_word = ~IS_SPACE[data]
    word = np.cumsum(np.bincount(starts, minlength=len(data))) - 1 if len(starts) else np.zeros(len(data), np.int64)
    kept = in_word & stays[word] if len(starts) else in_word
    owner = owners(counts)[stays]
    gaps = starts[stays][1:][owner[1:] == owner[:-1]] - 1
    kept[gaps] = True
    data = data.copy()
    data[gaps] = 0x20
    rest = data[kept].tobytes()
    at = np.append(0, np.cumsum(kept))[offsets].tolist()
    return counts, np.bincount(text, minlength=len(counts)), runs, [rest[a:b] for a, b in zip(at, at[1:])]


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Periodic runs of every whole text, and the text with each run cut to its first period.

    Per row of ``docs``: the id, ``n_words``, ``runs`` (first word, length and smallest
    period in words, by start and period) and ``collapsed``, the words outside repeats
    joined by single spaces.  A run has at least ``LEAST_WORDS`` words and
    ``LEAST_REPEATS`` periods.  Null texts and texts without words have no runs and
    an empty ``collapsed``; repeated rows each give a row; an empty table gives none;
    other columns are ignored.  Words are told apart by 64-bit hashes.
    """
    columns = [StructField("n_words", LongType()), StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())]
    schema = StructType([StructField(id_col, docs.schema[id_col].dataType), *columns])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch.column(1)):
                counts, n_runs, runs, rest = _runs_and_rest(data, offsets)
                fields = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], fields=list(arrow.field("runs").type.value_type))
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_runs)), pa.int32()), fields, type=arrow.field("runs").type)
                texts = pa.array(rest, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(counts, pa.int64()), lists, texts], schema=arrow)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def strongest(runs: str = "runs") -> F.Column:
    """The run that repeats its period most often, by exact comparison; then the first, then the shortest period."""

    def better(best: F.Column, run: F.Column) -> F.Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    # Runs are ordered by start and period, so the first of equals stays.
    return F.aggregate(runs, F.lit(None).cast(RUN), better)

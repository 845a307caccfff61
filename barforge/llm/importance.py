"""Quality classifier by importance resampling.

Two generative models of hashed n-grams (words, word pairs, word endings), one of raw texts as
they come and one of the accepted texts among them, give every text the log
ratio of its probabilities.  Gumbel top-k draws texts without replacement by
that weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from barforge.llm.blocks import IS_SPACE, distinct, map_texts, owners, rolling, text_blocks, word_hashes
from barforge.llm.stored import stored

#: Buckets for single words and again for pairs of words.
BUCKETS = 1 << 20
#: After these come one bucket for each two-byte word ending and one for five equal words in a row.
ENDINGS = 2 * BUCKETS
FIVEFOLD = ENDINGS + (1 << 16)
SIZE = FIVEFOLD + 1
#: The models are fitted on this many labelled texts at most, chosen by a hash of the id.
MAX_LABELLED = 50_000
#: Counts must differ from what the corpus predicts by this many standard deviations to carry weight.
SIGNIFICANT = 3.5
#: ... and be below this share of it.
LEAST_SHARE = 0.03
#: Divides log weights before noise is added: below 1, likely texts win more often.
TEMPERATURE = 0.25


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket, text number) of every distinct n-gram of a text; the words of each text."""
    words, counts = word_hashes(data, offsets)
    owner = owners(counts)
    low = np.uint64(BUCKETS - 1)
    pairs = np.flatnonzero(owner[:-1] == owner[1:])
    same = pairs[words[pairs] == words[pairs + 1]]
    fivefold = same[3:][same[3:] - same[:-3] == 3]
    in_word = np.append(~IS_SPACE[data], False)
    last = np.flatnonzero(in_word[:-1] & ~np.insert(in_word[1:-1] & ~_begins_text(offsets)[1:], len(data) - 1, False)) if len(data) else pairs
    endings = data[last - 1].astype(np.int64) * 256 + data[last]
    buckets = [(words & low).astype(np.int64), (rolling(words, 2)[pairs] & low).astype(np.int64) + BUCKETS, endings + ENDINGS, np.full(len(fivefold), FIVEFOLD)]
    found = distinct(np.concatenate([owner, owner[pairs], owner, owner[fivefold]]) * SIZE + np.concatenate(buckets))
    return found % SIZE, found // SIZE, counts


def _begins_text(offsets: np.ndarray) -> np.ndarray:
    """True at the first byte of each text."""
    begins = np.zeros(offsets[-1], bool)
    begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return begins


def log_ratios(docs: DataFrame, text_col: str, accepted_col: str) -> dict[int, float]:
    """Log ratio of target to raw probability of the buckets where it is far below zero.

    The raw model counts the texts of ``docs`` that hold a bucket, the target
    model the accepted ones among them.  Buckets whose counts differ little or
    by chance have ratio zero and are left out, so that a text's weight does
    not fall with its length.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, SIZE), np.int64)
        for batch in batches:
            accepted = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for row, _, data, offsets in text_blocks(batch.column(0)):
                buckets, owner, _ = _grams(data, offsets)
                total[0] += np.bincount(buckets[accepted[row + owner]], minlength=SIZE)
                total[1] += np.bincount(buckets, minlength=SIZE)
        used = np.flatnonzero(total[1])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, *total[:, used])], names=["bucket", "accepted", "n"])

    share = docs.agg(F.avg(F.col(accepted_col).cast("double"))).first()[0] or 0.0
    counts = docs.select(text_col, accepted_col).mapInArrow(count, "bucket long, accepted long, n long")
    counts = counts.groupBy("bucket").agg(F.sum("accepted").alias("accepted"), (F.sum("n") * share).alias("expected"))
    far = F.col("expected") - F.col("accepted") > SIGNIFICANT * F.sqrt("expected")
    rare = counts.where(far & (F.col("accepted") < LEAST_SHARE * F.col("expected")))
    ratio = F.log((F.col("accepted") + 0.5) / (F.col("expected") + 0.5))
    return {r["bucket"]: r["ratio"] for r in rare.select("bucket", ratio.alias("ratio")).collect()}


def log_weights(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, log_weight) of every row of ``docs``.

    ``labels`` marks accepted texts with quality 1 and toxic 0.
    """
    accepted = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    known = labels.where("quality in (0, 1)").select(id_col, accepted.alias("_accepted")).dropDuplicates([id_col])
    known = known.orderBy(F.xxhash64(id_col), id_col).limit(MAX_LABELLED)
    # So few ids are sent to the texts, not the texts to them.
    taught = docs.select(id_col, text_col).join(F.broadcast(known), id_col)
    found = log_ratios(taught, text_col, "_accepted")
    rare, ratio = np.array(list(found), np.int64), np.array(list(found.values()))

    def weigh(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        buckets, owner, counts = _grams(data, offsets)
        ratios = np.zeros(SIZE)
        ratios[rare] = ratio
        return [counts, np.bincount(owner, ratios[buckets], minlength=len(counts))]

    columns = StructType([StructField("n_words", LongType()), StructField("log_weight", DoubleType())])
    return map_texts(docs, id_col, text_col, columns, weigh)


def _gumbel(id_col: str, seed: int) -> Column:
    uniform = (F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def kth_largest(df: DataFrame, column: str, k: int, few: int = 1000) -> float:
    """The k-th largest value of a column without nulls, found by narrowing histograms."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    bins = 1024
    while low < high:
        width = (high - low) / bins
        if low + width == low:
            break
        inside = df.where(F.col(column).between(low, high))
        slot = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        found = inside.groupBy(slot.alias("slot")).agg(F.count("*").alias("n"), F.min(column).alias("lo"), F.max(column).alias("hi"))
        for row in sorted(found.collect(), key=lambda r: -r["slot"]):
            if row["n"] >= k:
                break
            k -= row["n"]
        low, high = row["lo"], row["hi"]
        if row["n"] <= few:
            rest = df.where(F.col(column).between(low, high)).select(column).collect()
            return sorted((r[0] for r in rest), reverse=True)[k - 1]
    return high


def resample(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int | None = None, seed: int = 7
) -> DataFrame:
    """Draw texts that look like accepted ones: (id, n_words, log_weight, kept) per row.

    ``size`` texts are kept; by default as many as the capped weights add up to,
    which is the expected number of acceptable texts.  Noise comes from a hash of
    the id, so reruns and repeated rows agree; ties at the last place are all
    kept.  Null texts and texts without words have no weight and are not kept.
    Without accepted labels every text with words weighs the same.
    """
    weights = stored(log_weights(docs, labels, id_col, text_col), "importance-weights")
    key = F.when(F.col("n_words") > 0, F.col("log_weight") / TEMPERATURE + _gumbel(id_col, seed))
    keyed = weights.withColumn("_key", key)
    if size is None:
        size = round(keyed.where("_key is not null").agg(F.sum(F.exp(F.least("log_weight", F.lit(0.0))))).first()[0] or 0)
    drawn = keyed.where("_key is not null")
    size = min(size, drawn.count())
    last = kth_largest(drawn, "_key", size) if size > 0 else float("inf")
    return keyed.withColumn("kept", F.coalesce(F.col("_key") >= last, F.lit(False))).drop("_key")

"""Mixing sources to target weights by temperature.

The token share of every source is raised to one exponent, found by bisection so
that the weights meet a target entropy or no source repeats too often.  Each
source then gives its budget as passes over a permutation of its blocks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.llm.stored import stored

#: Tokens of a source that form one block of its permutation, on average.
BLOCK_TOKENS = 1 << 20


def temperature_weights(tokens: dict, budget: float | None = None, max_repeats: float | None = None, entropy: float | None = None) -> tuple[dict, float]:
    """(weight of each source, exponent): the flattest mixture within the limits.

    ``tokens`` maps sources to their tokens.  With ``entropy`` (in nats) the
    weights have that entropy as nearly as exponents from 0 to 1 allow; otherwise
    no source is repeated more than ``max_repeats`` times in ``budget`` tokens, or,
    without a budget, more than that per pass over the most used-up source.
    """
    total = sum(tokens.values())
    sources = {s: n / total for s, n in tokens.items() if n > 0}
    if not sources:
        return {}, 1.0

    def weights(exponent: float) -> dict:
        raised = {s: p**exponent for s, p in sources.items()}
        return {s: w / sum(raised.values()) for s, w in raised.items()}

    def too_flat(exponent: float) -> bool:
        w = weights(exponent)
        if entropy is not None:
            return -sum(x * math.log(x) for x in w.values()) > entropy
        passes = [w[s] / p for s, p in sources.items()]
        return max(passes) * (budget / total if budget else 1 / min(passes)) > max_repeats

    low, high = 0.0, 1.0
    if not too_flat(low):
        high = low
    for _ in range(60):
        if high <= low:
            break
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return weights(high), high


def mix(
    docs: DataFrame,
    max_repeats: float = 1.5,
    budget: float | None = None,
    entropy: float | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 17,
) -> DataFrame:
    """Repeat or thin the texts of each source to its temperature weight.

    Returns the rows of ``docs`` with ``epoch`` (pass over the source, from 0),
    ``block_order`` and ``text_order``; sorted by these three, a source's rows are
    its permutation in every pass.  Without a ``budget`` the least repeated source
    is used exactly once, so no text is lost.  Tokens are runs of non-spaces; texts
    without any cost nothing and come once per full pass.  A null source is a
    source of its own.  Repeated rows move together.  An empty table gives no rows.
    Columns of ``docs`` that are named like one of the three are replaced.
    """
    docs = docs.drop("epoch", "block_order", "text_order")
    plan = [f"_mix_{c}" for c in ("source", "tokens", "block", "epoch")]
    source, tokens, block, epoch = plan
    words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"\S+"))
    sized = stored(docs.select(id_col, F.col(source_col).alias(source), words.cast("long").alias(tokens)), "mixing-sizes")
    found = {r[0]: r[1] for r in sized.groupBy(source).agg(F.sum(tokens)).collect()}
    weights, _ = temperature_weights(found, budget, max_repeats, entropy)
    total = sum(found.values())
    scale = budget / max(total, 1) if budget else 1 / min((w * total / found[s] for s, w in weights.items()), default=1)
    passes = [(s, w * total * scale / found[s], found[s] // BLOCK_TOKENS + 1) for s, w in weights.items()]
    passes += [(s, 1.0, 1) for s, n in found.items() if not n]
    # Rounding must not make a full pass a partial one.
    passes = [(s, int(p + 1e-9), max(0, int((p - int(p + 1e-9)) * found[s])), n) for s, p, n in passes]
    spark = docs.sparkSession
    shares = spark.createDataFrame(passes, f"_source {docs.schema[source_col].dataType.simpleString()}, _full int, _rest long, _blocks long")

    def ordered(df: DataFrame, id_name: str, epoch_name: str) -> DataFrame:
        number = F.pmod(F.xxhash64(id_name, F.lit(seed)), F.col("_blocks"))
        return df.withColumn("block_order", F.xxhash64(number, epoch_name, F.lit(seed))).withColumn("text_order", F.xxhash64(id_name, epoch_name, F.lit(seed + 1)))

    # Where the last, partial pass ends: first the block, then the text in it.
    partial = sized.join(shares, sized[source].eqNullSafe(shares["_source"])).where("_rest > 0").withColumn(epoch, F.col("_full"))
    partial = ordered(partial, id_col, epoch)
    upto = Window.partitionBy("_source").orderBy("block_order")
    blocks = partial.groupBy("_source", "_rest", "block_order").agg(F.sum(tokens).alias("_n"))
    blocks = blocks.withColumn("_upto", F.sum("_n").over(upto)).where("_upto > _rest and _upto - _n <= _rest")
    blocks = blocks.select(F.col("_source").alias("_cut_source"), F.col("block_order").alias("_cut_block"), (F.col("_rest") - F.col("_upto") + F.col("_n")).alias("_left"))
    last = partial.join(blocks, F.col("_source").eqNullSafe(F.col("_cut_source")) & (F.col("block_order") == F.col("_cut_block")))
    inside = Window.partitionBy("_source").orderBy("text_order")
    last = last.withColumn("_upto", F.sum(tokens).over(inside)).groupBy("_cut_source", "_cut_block")
    cuts = last.agg(F.max(F.when(F.col("_upto") <= F.col("_left"), F.col("text_order"))).alias("_cut_text"))
    cuts = {r[0]: (r[1], r[2]) for r in cuts.collect()}
    lowest = -(1 << 63)
    ends = [(s, full, *(cuts.get(s, (lowest, None)) if rest else (lowest, None)), n) for s, full, rest, n in passes]
    ends = [(s, full, b, lowest if t is None else t, n) for s, full, b, t, n in ends]
    ends = spark.createDataFrame(ends, f"_source {docs.schema[source_col].dataType.simpleString()}, _full int, _cut_block long, _cut_text long, _blocks long")

    every = docs.join(ends, docs[source_col].eqNullSafe(ends["_source"])).withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_full"))))
    every = ordered(every, id_col, "epoch")
    within = (F.col("block_order") < F.col("_cut_block")) | ((F.col("block_order") == F.col("_cut_block")) & (F.col("text_order") <= F.col("_cut_text")))
    return every.where((F.col("epoch") < F.col("_full")) | within).select(*(docs[c] for c in docs.columns), "epoch", "block_order", "text_order")

"""Quality rules learned as an ordered decision list over text statistics.

Sequential covering grows a conjunction of thresholds that picks out rejected
texts among the labelled ones, prunes it on held-out rows, removes what it
covers and goes on.  The list becomes one Spark conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from barforge.llm.blocks import BYTE_VALUES, IS_SPACE, distinct, is_among, map_texts, owners, rolling, segment_hashes, word_hashes
from barforge.llm.stored import stored

#: Words in a window when repeated passages are counted.
WINDOW_WORDS = 8
#: The rules are learned from this many labelled rows at most, chosen by a hash of the id.
MAX_LABELLED = 50_000
#: A rule must be right about this share of the held-out rows it covers.
MIN_PRECISION = 0.9
MAX_RULES, MAX_CONDITIONS, CUTS = 24, 4, 64

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_digits", "n_marks", "n_lines", "n_flagged"]
#: A word is flagged when this many labelled texts hold it and this share of them is toxic.
FLAG_TEXTS, FLAG_SHARE, MAX_FLAGGED = 3, 0.8, 4096

#: What the rules may test, from the counts of a text.
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "flagged_words": ("n_flagged", None),
}


def _byte_set(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) for c in characters]] = True
    return table


_SYMBOLS = _byte_set("#*$%&|<>")
_UPPER = _byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _byte_set("0123456789")
_MARKS = _byte_set(".,;:!?")

_LINE_VALUES = BYTE_VALUES.copy()
_LINE_VALUES[ord("\n")] = 0
_TEXT_STEP = np.uint64(0x9FB21C651E98DF25)


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(total[offsets])


def _duplicate_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text, its lines with a word, and those of them equal to an earlier line."""
    n = len(offsets) - 1
    begins = np.zeros(len(data), bool)
    begins[1:] = data[:-1] == ord("\n")
    begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    lines = np.flatnonzero(begins)
    if not len(lines):
        return np.zeros(n, np.int64), np.zeros(n, np.int64)
    filled = np.add.reduceat(~IS_SPACE[data], lines, dtype=np.int64) > 0
    owner = (np.searchsorted(offsets, lines, "right") - 1)[filled]
    keys = segment_hashes(data, lines, _LINE_VALUES)[filled] + owner.astype(np.uint64) * _TEXT_STEP
    order = np.argsort(keys)
    copies = order[1:][keys[order[1:]] == keys[order[:-1]]]
    return np.bincount(owner, minlength=n), np.bincount(owner[copies], minlength=n)


def _repeated_words(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each text, the words inside windows that the text holds twice or more."""
    windows = rolling(words, WINDOW_WORDS)
    if not len(windows):
        return np.zeros(len(counts), np.int64)
    owner = owners(counts)
    whole = np.flatnonzero(owner[: len(windows)] == owner[WINDOW_WORDS - 1 :])
    keys = windows[whole] + owner[whole].astype(np.uint64) * _TEXT_STEP
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[whole[twice]] += 1
    edges[whole[twice] + WINDOW_WORDS] -= 1
    return np.bincount(owner[np.cumsum(edges[:-1]) > 0], minlength=len(counts))


def _measure(data: np.ndarray, offsets: np.ndarray, flagged: np.ndarray) -> list[np.ndarray]:
    words, n_words = word_hashes(data, offsets)
    n_lines, n_copies = _duplicate_lines(data, offsets)
    word_chars = _per_text(~IS_SPACE[data] & ((data & 0xC0) != 0x80), offsets)
    symbols, upper, digits, marks = (_per_text(t[data], offsets) for t in (_SYMBOLS, _UPPER, _DIGITS, _MARKS))
    n_flagged = np.bincount(owners(n_words)[is_among(words, flagged)], minlength=len(n_words))
    return [n_words, word_chars, symbols, n_copies, _repeated_words(words, n_words), upper, digits, marks, n_lines, n_flagged]


def _words_by_text(data: np.ndarray, offsets: np.ndarray) -> list[list[np.ndarray]]:
    words, n_words = word_hashes(data, offsets)
    return [[distinct(w).view(np.int64) for w in np.split(words, np.cumsum(n_words)[:-1])]]


def flagged_words(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Hashes of the words that, among labelled texts, stand nearly only in toxic ones.

    Learned from at most ``MAX_LABELLED`` labelled texts; at most ``MAX_FLAGGED``
    words come back.  Empty when no text is labelled toxic.
    """
    words = StructType([StructField("words", ArrayType(LongType()))])
    found = (
        map_texts(docs.join(F.broadcast(_sampled(labels.where("toxic in (0, 1)"), id_col)), id_col, "left_semi"), id_col, text_col, words, _words_by_text)
        .join(labels.select(id_col, "toxic").dropDuplicates([id_col]), id_col)
        .select("toxic", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts"))
        .where((F.col("toxic") >= FLAG_TEXTS) & (F.col("toxic") >= FLAG_SHARE * F.col("texts")))
        .orderBy(F.desc("toxic"), "word")
        .limit(MAX_FLAGGED)
        .collect()
    )
    return np.sort(np.array([r["word"] for r in found], np.int64).view(np.uint64))


def _sampled(labels: DataFrame, id_col: str) -> DataFrame:
    return labels.select(id_col).distinct().orderBy(F.xxhash64(id_col), id_col).limit(MAX_LABELLED)


def text_statistics(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", flagged: np.ndarray = np.zeros(0, np.uint64)
) -> DataFrame:
    """Counts over each whole text: one row per input row, with the id and ``COUNTS``.

    Words are runs of bytes other than the space and the control characters from
    tab to carriage return.  A null or empty text has zero everywhere; repeated
    rows each keep their own row; other columns are ignored.  ``n_flagged`` counts
    the words whose hash is in ``flagged``, which must be sorted.
    """
    columns = StructType([StructField(c, LongType()) for c in COUNTS])
    return map_texts(docs, id_col, text_col, columns, lambda data, offsets: _measure(data, offsets, flagged))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    cut: float

    def column(self) -> Column:
        value = _feature_column(self.feature)
        return value > self.cut if self.above else value <= self.cut

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return table[self.feature] > self.cut if self.above else table[self.feature] <= self.cut


Rule = tuple[Condition, ...]


def _feature_column(name: str) -> Column:
    top, bottom = FEATURES[name]
    value = F.col(top).cast("double")
    return value if bottom is None else value / F.greatest(F.col(bottom), F.lit(1)).cast("double")


def _covered(rule: Rule, table: dict[str, np.ndarray], rows: int) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(table) for c in rule), np.ones(rows, bool))


def _precision(bad: np.ndarray, covered: np.ndarray) -> float:
    n = int(covered.sum())
    return float((bad & covered).sum() / n) if n else 0.0


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, left: np.ndarray) -> Rule:
    """Add the condition with the highest information gain until no accepted text is covered."""
    rule: Rule = ()
    covered = left.copy()
    while len(rule) < MAX_CONDITIONS and (covered & ~bad).any():
        p0, n0 = (covered & bad).sum(), covered.sum()
        best, gain = None, 1e-9
        for name, values in table.items():
            inside = values[covered]
            order = np.argsort(inside, kind="stable")
            ranked, hits = inside[order], np.concatenate([[0], np.cumsum(bad[covered][order])])
            cuts = np.unique(np.quantile(ranked, np.linspace(0, 1, CUTS), method="lower"))[:-1]
            below = np.searchsorted(ranked, cuts, "right")
            for above, n, p in ((False, below, hits[below]), (True, n0 - below, p0 - hits[below])):
                gains = np.where(p > 0, p * (np.log(np.maximum(p, 1) / np.maximum(n, 1)) - np.log(p0 / n0)), 0)
                if len(gains) and gains.max() > gain:
                    k = int(gains.argmax())
                    best, gain = Condition(name, above, float(cuts[k])), float(gains[k])
        if best is None:
            break
        rule += (best,)
        covered &= best.holds(table)
    return rule


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray) -> list[Rule]:
    """Ordered rejection rules from feature columns and a flag for texts to reject.

    Every third row is held out: a rule loses its last conditions while that
    makes it no less precise there, and the list ends at the first rule that is
    not precise enough.  Without rejected rows the list is empty.
    """
    rows = len(bad)
    held_out = np.arange(rows) % 3 == 2
    left = np.ones(rows, bool)
    rules: list[Rule] = []
    while len(rules) < MAX_RULES and (left & bad & ~held_out).any():
        rule = _grow(table, bad, left & ~held_out)
        if not rule:
            break
        score = lambda r: _precision(bad, _covered(r, table, rows) & left & held_out)
        while len(rule) > 1 and score(rule[:-1]) >= score(rule):
            rule = rule[:-1]
        if score(rule) < MIN_PRECISION:
            break
        rules.append(rule)
        left &= ~_covered(rule, table, rows)
    return rules


def rule_number(rules: list[Rule]) -> Column:
    """The first rule that a row meets, from 1, or 0: one ordered conditional expression."""
    verdict = F.lit(0)
    for number, rule in reversed(list(enumerate(rules, 1))):
        verdict = F.when(reduce(lambda a, b: a & b, (c.column() for c in rule)), F.lit(number)).otherwise(verdict)
    return verdict


def fit_rules(stats: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> list[Rule]:
    """Learn the decision list from ``labels``: quality 0 or toxic 1 means reject.

    Only rows of ``stats`` that pass the base checks teach, at most
    ``MAX_LABELLED`` of them, the first by a hash of the id.
    """
    reject = (F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)
    known = labels.where("quality in (0, 1)").select(id_col, reject.alias("_reject")).dropDuplicates([id_col])
    rows = (
        stats.where(~_base_failed())
        .join(known, id_col)
        .orderBy(F.xxhash64(id_col), *COUNTS)
        .limit(MAX_LABELLED)
        .select("_reject", *(_feature_column(f).alias(f) for f in FEATURES))
        .toPandas()
    )
    return learn_rules({f: rows[f].to_numpy() for f in FEATURES}, rows["_reject"].to_numpy(bool))


def _base_failed() -> Column:
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics and verdict for every text: ``base_failed``, ``rule`` and ``kept``.

    A text fails the base checks with fewer than 20 words or over 30% of its
    words in repeated windows; null and empty texts fail.  The others are kept
    unless a learned rule, whose number is in ``rule``, rejects them.
    """
    flagged = flagged_words(docs, labels, id_col, text_col)
    stats = stored(text_statistics(docs, id_col, text_col, flagged), "text-statistics")
    rules = fit_rules(stats, labels, id_col)
    return (
        stats.withColumn("base_failed", _base_failed())
        .withColumn("rule", rule_number(rules))
        .withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))
    )

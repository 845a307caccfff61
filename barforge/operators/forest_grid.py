"""Cross-validation of many forest settings in three passes over the training rows.

Trees see a feature only by the bin that its value falls into, so rows in the same
cell (one bin of every feature) take the same way through every tree.  Spark sums each
tree's bootstrap sample by cell; growing a tree then costs as much as there are cells,
however many rows they hold.  A tree of a smaller depth is the upper part of a deeper
one, so each number of bins needs only its deepest forest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.operators.forest import ForestSettings
from barforge.operators.ticker_forests import LEAST_GAIN, bin_thresholds
from barforge.schemas import FEATURES, LABEL

#: Quantiles of a feature from which the thresholds of every number of bins are chosen.
QUANTILES = 4096
#: Rows that a task sums at once.
CHUNK_ROWS = 1 << 18


def _fold_thresholds(rows: DataFrame, bins: tuple[int, ...], folds: int) -> dict[tuple[int, int], list[np.ndarray]]:
    """For each fold and number of bins, the thresholds of every feature, taken from the rows outside the fold."""
    ranks = [i / (QUANTILES - 1) for i in range(QUANTILES)]
    known = rows.agg(
        *[
            F.percentile_approx(F.when(F.col("fold") != fold, F.col(feature)), ranks, 10 * QUANTILES).alias(f"{feature}_{fold}")
            for fold in range(folds)
            for feature in FEATURES
        ]
    ).first()
    return {
        (fold, n): [bin_thresholds(np.array(known[f"{feature}_{fold}"], float), n) for feature in FEATURES] for fold in range(folds) for n in bins
    }


def _cells(x: np.ndarray, thresholds: list[np.ndarray]) -> np.ndarray:
    """The number of the cell that each row of ``x`` falls into."""
    shape = [len(cuts) + 1 for cuts in thresholds]
    return np.ravel_multi_index([np.searchsorted(cuts, column) for cuts, column in zip(thresholds, x.T)], shape)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(features, label, fold) of many rows at a time."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= CHUNK_ROWS:
            yield _columns(held)
            held, size = [], 0
    if size:
        yield _columns(held)


def _columns(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    table = pa.Table.from_batches(batches)
    return np.stack([table[c].to_numpy() for c in FEATURES], axis=1), table[LABEL].to_numpy(), table["fold"].to_numpy()


def _cell_sums(rows: DataFrame, thresholds: dict, trees: int, seed: int) -> DataFrame:
    """Per fold, number of bins and cell: weight and sum of labels in every tree's sample of the other folds' rows."""
    names = [f"{kind}{tree}" for kind in ("w", "s") for tree in range(trees)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The rows' places are fixed, so every run draws the same samples.
        draws = np.random.default_rng([seed, TaskContext.get().partitionId()])
        sums = {key: np.zeros((2 * trees, np.prod([len(cuts) + 1 for cuts in t]))) for key, t in thresholds.items()}
        for x, y, own in _chunks(batches):
            weights = draws.poisson(1.0, (len(y), trees)).T.astype(float)
            # A label that is not finite counts only in samples that drew it.
            labels = np.where(weights > 0, weights * y, 0.0)
            for (fold, n), cuts in thresholds.items():
                used = own != fold
                cell = _cells(x[used], cuts)
                for at, values in enumerate([*weights, *labels]):
                    sums[fold, n][at] += np.bincount(cell, values[used], sums[fold, n].shape[1])
        for (fold, n), found in sums.items():
            filled = np.flatnonzero(found[:trees].any(axis=0))
            keys = [pa.array(np.full(len(filled), value, np.int32)) for value in (fold, n)]
            yield pa.RecordBatch.from_arrays([*keys, pa.array(filled), *map(pa.array, found[:, filled])], ["fold", "bins", "cell", *names])

    schema = "fold int, bins int, cell long, " + ", ".join(f"{name} double" for name in names)
    parts = rows.select(*FEATURES, LABEL, "fold").mapInArrow(add, schema)
    return parts.groupBy("fold", "bins", "cell").agg(*[F.sum(name).alias(name) for name in names])


def _best_cuts(node: np.ndarray, bins: np.ndarray, weight: np.ndarray, label: np.ndarray, nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """For each node the feature (-1: none) and last left bin that lower its squared error most.

    ``node``, ``bins``, ``weight`` and ``label`` (sum of labels) describe the cells."""
    rows, sums = np.bincount(node, weight, nodes), np.bincount(node, label, nodes)
    with np.errstate(divide="ignore", invalid="ignore"):
        least = LEAST_GAIN * np.bincount(node, np.where(weight > 0, label**2 / weight, 0), nodes)
        features, cuts = np.full(nodes, -1), np.zeros(nodes, int)
        for feature, values in enumerate(bins):
            order = np.argsort(node * (values.max() + 1) + values, kind="stable")
            at, value = node[order], values[order]
            first = np.searchsorted(at, np.arange(nodes))
            left, left_sums = (np.concatenate([[0], np.cumsum(w[order])]) for w in (weight, label))
            left, left_sums = left[1:] - left[first][at], left_sums[1:] - left_sums[first][at]
            gain = left_sums**2 / left + (sums[at] - left_sums) ** 2 / (rows[at] - left) - sums[at] ** 2 / rows[at]
            border = np.append((at[1:] == at[:-1]) & (value[1:] != value[:-1]), False)
            gain = np.where(border & (left > 0) & (left < rows[at]) & np.isfinite(gain), gain, 0)
            best = np.maximum.reduceat(gain, first)
            # Of equal gains the lowest threshold counts.
            place = np.flatnonzero(gain == best[at])
            place = place[np.searchsorted(at[place], np.arange(nodes))]
            better = best > least
            least = np.where(better, best, least)
            features, cuts = np.where(better, feature, features), np.where(better, value[place], cuts)
    return features, cuts


def grow_on_cells(shape: list[int], weight: np.ndarray, label: np.ndarray, depths: tuple[int, ...]) -> list[np.ndarray]:
    """For each of the (ascending) ``depths``, a tree's estimate in every cell, grown from the cells' weights and sums of labels."""
    total = weight.sum()
    if not total:
        return [np.full(len(weight), np.nan) for _ in depths]
    # Sums of centred labels lose less to rounding.
    centre = label.sum() / total if np.isfinite(label).all() else 0.0
    label = label - centre * weight
    bins = np.stack(np.unravel_index(np.arange(len(weight)), shape))
    estimate, found = np.full(len(weight), label.sum() / total + centre), []
    cell, node, nodes = np.arange(len(weight)), np.zeros(len(weight), int), 1
    for depth in range(max(depths) + 1):
        if depth in depths:
            found.append(estimate.copy())
        if depth == max(depths) or not nodes:
            continue
        feature, cut = _best_cuts(node, bins[:, cell], weight[cell], label[cell], nodes)
        inner = feature[node] >= 0
        cell, node = cell[inner], node[inner]
        right = bins[feature[node], cell] > cut[node]
        node = (2 * np.cumsum(feature >= 0) - 2)[node] + right
        nodes = 2 * int((feature >= 0).sum())
        if nodes:
            means = np.bincount(node, label[cell], nodes) / np.bincount(node, weight[cell], nodes)
            estimate[cell] = means[node] + centre
    return found


def cross_validated_errors(
    rows: DataFrame, depths: tuple[int, ...], bins: tuple[int, ...], folds: int, settings: ForestSettings = ForestSettings()
) -> dict[tuple[int, int], float]:
    """The mean over the folds of the mean absolute error, for every (depth, bins).

    ``rows`` hold the features, the label and their ``fold``, and must lie in the same
    partitions and order whenever they are read.
    """
    held = {r["fold"]: r["count"] for r in rows.groupBy("fold").count().collect()}
    if len(held) < folds:
        raise ValueError(f"folds without rows: {sorted(set(range(folds)) - set(held))}")
    trees, levels = settings.num_trees, tuple(sorted(set(depths)))
    thresholds = _fold_thresholds(rows, bins, folds)

    def grow(cells: pd.DataFrame) -> pd.DataFrame:
        fold, n = int(cells["fold"].iloc[0]), int(cells["bins"].iloc[0])
        shape = [len(cuts) + 1 for cuts in thresholds[fold, n]]
        sums = np.zeros((2 * trees, np.prod(shape)))
        sums[:, cells["cell"]] = cells.drop(columns=["fold", "bins", "cell"]).to_numpy().T
        grown = [grow_on_cells(shape, sums[tree], sums[trees + tree], levels) for tree in range(trees)]
        # A tree whose sample of very few rows came out empty has no say.
        estimates = [np.nanmean([tree[i] for tree in grown], axis=0) for i in range(len(levels))]
        return pd.DataFrame({"fold": fold, "bins": n, "depth": levels, "estimates": estimates})

    forests = _cell_sums(rows, thresholds, trees, settings.seed).groupBy("fold", "bins")
    grown = forests.applyInPandas(grow, "fold int, bins int, depth int, estimates array<double>").collect()
    estimates = rows.sparkSession.sparkContext.broadcast({(r["fold"], r["bins"], r["depth"]): np.array(r["estimates"]) for r in grown})

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, y, own in _chunks(batches):
            for (fold, n), cuts in thresholds.items():
                inside = own == fold
                cell = _cells(x[inside], cuts)
                errors = [np.abs(y[inside] - estimates.value[fold, n, depth][cell]).sum() for depth in levels]
                yield pa.RecordBatch.from_pandas(
                    pd.DataFrame({"fold": np.int32(fold), "bins": np.int32(n), "depth": np.array(levels, np.int32), "error": errors}), preserve_index=False
                )

    errors = rows.select(*FEATURES, LABEL, "fold").mapInArrow(judge, "fold int, bins int, depth int, error double")
    found = {(r["depth"], r["bins"], r["fold"]): r["error"] for r in errors.groupBy("depth", "bins", "fold").agg(F.sum("error").alias("error")).collect()}
    return {(d, n): float(np.mean([found[d, n, fold] / held[fold] for fold in range(folds)])) for d in depths for n in bins}

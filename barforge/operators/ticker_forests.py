"""A regression forest of its own for every ticker.

MLlib fits one model at a time over the whole cluster.  Thousands of small models are
fitted side by side instead: each ticker's rows, which the calendar bounds, go to one
task, and all trees of its forest grow together, level by level, from histograms.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from barforge.operators.forest import BAR_KEY, ForestSettings
from barforge.schemas import FEATURES, LABEL

TICKER = ["SecurityName", "Symbol"]
#: A forest is a table of nodes whose first ones are the trees' roots.  A node without a feature (-1) is a leaf;
#: otherwise values up to the threshold go to the node ``left`` and others to the one after it.
FOREST = (
    "SecurityName string, Symbol string, train_rows long, trees int, least double, greatest double,"
    " feature array<int>, threshold array<double>, left array<int>, value array<double>"
)
#: A split must lower the squared error by more than this share of the node's sum of squares, which is above rounding.
LEAST_GAIN = 1e-12


def bin_thresholds(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Up to ``max_bins`` - 1 values halfway between neighbouring (quantile) values."""
    known = np.unique(values)
    if len(known) > max_bins:
        known = np.unique(np.quantile(values, np.linspace(0, 1, max_bins), method="lower"))
    middle = known[:-1] / 2 + known[1:] / 2
    return np.where(np.isfinite(middle), middle, known[:-1])


def _best_splits(node: np.ndarray, bins: list[np.ndarray], weight: np.ndarray, label: np.ndarray, nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """For each node the feature (-1: none) and threshold number that lower its squared error most."""
    every = np.arange(nodes)
    rows, sums = (np.bincount(node, w, nodes)[:, None] for w in (weight, weight * label))
    gains = LEAST_GAIN * np.bincount(node, weight * label**2, nodes)
    features, cuts = np.full(nodes, -1), np.zeros(nodes, int)
    for feature, values in enumerate(bins):
        width = int(values.max(initial=0)) + 1
        left, left_sums = (
            np.bincount(node * width + values, w, nodes * width).reshape(nodes, width).cumsum(axis=1) for w in (weight, weight * label)
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = left_sums**2 / left + (sums - left_sums) ** 2 / (rows - left) - sums**2 / rows
        gain = np.where((left > 0) & (left < rows) & np.isfinite(gain), gain, 0)
        cut = gain.argmax(axis=1)
        better = gain[every, cut] > gains
        gains = np.where(better, gain[every, cut], gains)
        features, cuts = np.where(better, feature, features), np.where(better, cut, cuts)
    return features, cuts


def grow_forest(x: np.ndarray, y: np.ndarray, settings: ForestSettings) -> dict[str, np.ndarray]:
    """The nodes of a forest over bootstrap samples of the rows, as columns."""
    thresholds = [bin_thresholds(column, settings.max_bins) for column in x.T]
    bins = [np.searchsorted(cuts, column) for cuts, column in zip(thresholds, x.T)]
    drawn = np.random.default_rng(settings.seed).integers(0, len(y), (settings.num_trees, len(y)))
    weights = np.stack([np.bincount(rows, minlength=len(y)) for rows in drawn])
    node, row = np.nonzero(weights)
    weight = weights[node, row].astype(float)
    centre = y.mean() if np.isfinite(y).all() else 0.0
    levels, nodes, first = [], settings.num_trees, 0
    for depth in range(settings.max_depth + 1):
        label = y[row] - centre
        value = np.bincount(node, weight * label, nodes) / np.bincount(node, weight, nodes) + centre
        feature, cut = np.full(nodes, -1), np.zeros(nodes, int)
        if depth < settings.max_depth:
            feature, cut = _best_splits(node, [b[row] for b in bins], weight, label, nodes)
        threshold = np.array([thresholds[f][c] if f >= 0 else 0.0 for f, c in zip(feature, cut)])
        child = np.where(feature >= 0, 2 * np.cumsum(feature >= 0) - 2, 0)
        first += nodes
        levels.append({"feature": feature, "threshold": threshold, "left": np.where(feature >= 0, first + child, 0), "value": value})
        nodes = 2 * int((feature >= 0).sum())
        if not nodes:
            break
        inner = feature[node] >= 0
        node, row, weight = node[inner], row[inner], weight[inner]
        node = child[node] + (x[row, feature[node]] > threshold[node])
    return {name: np.concatenate([level[name] for level in levels]) for name in levels[0]}


def forest_output(forest: pd.Series, x: np.ndarray) -> np.ndarray:
    """Mean of the trees' leaves for each row, within the labels that taught them."""
    at = np.repeat(np.arange(forest["trees"])[:, None], len(x), axis=1)
    feature, rows = np.asarray(forest["feature"]), np.arange(len(x))
    while (inner := feature[at] >= 0).any():
        right = x[rows, feature[at]] > np.asarray(forest["threshold"])[at]
        at = np.where(inner, np.asarray(forest["left"])[at] + right, at)
    return np.clip(np.asarray(forest["value"])[at].mean(axis=0), forest["least"], forest["greatest"])


def fit_ticker_forests(train: DataFrame, settings: ForestSettings = ForestSettings()) -> DataFrame:
    """One row per ticker with its forest, fitted on its rows of ``train`` alone.

    ``train`` has one row per ticker and date."""

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("Date")
        y = rows[LABEL].to_numpy(float)
        forest = {name: [column] for name, column in grow_forest(rows[FEATURES].to_numpy(float), y, settings).items()}
        names = {c: [rows[c].iloc[0]] for c in TICKER}
        return pd.DataFrame(names | {"train_rows": len(y), "trees": settings.num_trees, "least": y.min(), "greatest": y.max()} | forest)

    return train.select(*BAR_KEY, *FEATURES, LABEL).groupBy(*TICKER).applyInPandas(fit, FOREST)


def score_by_ticker(rows: DataFrame, forests: DataFrame, prediction_col: str = "own") -> DataFrame:
    """(class, ticker, date, estimate) for the rows of every ticker that has a forest."""

    def score(days: pd.DataFrame, forest: pd.DataFrame) -> pd.DataFrame:
        if days.empty or forest.empty:
            return days[BAR_KEY].iloc[:0].assign(**{prediction_col: 0.0})
        return days[BAR_KEY].assign(**{prediction_col: forest_output(forest.iloc[0], days[FEATURES].to_numpy(float))})

    schema = f"SecurityName string, Symbol string, Date date, `{prediction_col}` double"
    return rows.select(*BAR_KEY, *FEATURES).groupBy(*TICKER).cogroup(forests.groupBy(*TICKER)).applyInPandas(score, schema)

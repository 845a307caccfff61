"""Tickers whose daily returns move together.

Every pair of tickers is compared, so the work is laid out as a matrix product:
tickers are dealt to blocks of up to about BLOCK_TICKERS, each pair of blocks is one task,
and a task keeps only the best peers of each of its tickers.  Every block is sent to as
many tasks as there are blocks, so blocks are large; a task compares them in tiles.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.text import is_finite

TICKER = ["SecurityName", "Symbol"]
#: Tickers in a block, at most on average; a year's returns of a pair of blocks are about 65 MB.
BLOCK_TICKERS = 8192
#: Blocks that smaller sets of tickers are dealt to, so that there are tasks for many cores.
LEAST_BLOCKS = 8
#: Tickers compared at once within a task; a pair of tiles takes about 100 MB.
TILE_TICKERS = 1024
#: Below this share of the squares' sum, a variance is computed again from the returns themselves.
CANCELLED = 1e-6


def daily_returns(rebased: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row per ticker with its returns from ``start`` to ``end``, both included.

    ``days`` holds for each return one number made of its date and the date before it
    in the ticker's series, and ``returns`` the returns in the same order.  ``rebased``
    are current bars with adjusted closes on one basis; a return between two bases, or
    one too large for a double, is left out.
    """
    first = F.date_sub(F.lit(start), 1)
    usable = is_finite(F.col("rebased_adj_close")) & (F.col("rebased_adj_close") > 0) & (F.col("parsed_date") <= F.lit(end))
    # Of the days before the start only the last one counts, so all of them share one group.
    bar = F.struct("parsed_date", "line_no", "rebased_adj_close", "basis_file_id")
    days = rebased.where(usable).groupBy(*TICKER, F.greatest("parsed_date", first).alias("day")).agg(F.max(bar).alias("bar"))
    series = days.groupBy(*TICKER).agg(F.sort_array(F.collect_list("bar")).alias("bars"))

    def change(bar: F.Column, at: F.Column) -> F.Column:
        before = F.get("bars", at - 1)
        value = bar["rebased_adj_close"] / before["rebased_adj_close"] - 1
        day, day_before = (F.unix_date(b["parsed_date"]).cast("long") for b in (bar, before))
        comparable = (before["basis_file_id"] == bar["basis_file_id"]) & is_finite(value)
        return F.when(comparable, F.struct((F.shiftleft(day, 32) + day_before).alias("days"), value.alias("returns")))

    changes = F.filter(F.transform("bars", change), lambda c: c.isNotNull())
    # The bar before the start has no earlier one here, hence no return.
    return series.select(*TICKER, changes.alias("changes")).select(*TICKER, "changes.days", "changes.returns")


def correlations(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], least_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Shared days and Pearson correlations of all rows of ``left`` with all of ``right``.

    A side is its values, 0 where there is none, and a mask of 1 where there is one.  The
    correlation is NaN for pairs with fewer shared days than ``least_days`` or with a constant side.
    """
    (x, has_x), (y, has_y) = left, right
    shared = has_x @ has_y.T
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    square_x, square_y = (x * x) @ has_y.T, has_x @ (y * y).T
    spread_x, spread_y = shared * square_x - sum_x**2, shared * square_y - sum_y**2
    enough = shared >= least_days
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (shared * (x @ y.T) - sum_x * sum_y) / (np.sqrt(spread_x) * np.sqrt(spread_y))
        unsure = ~((spread_x > CANCELLED * shared * square_x) & (spread_y > CANCELLED * shared * square_y))
    for i, j in np.argwhere(enough & unsure):
        both = (has_x[i] * has_y[j]) > 0
        found[i, j] = _correlation(x[i, both], y[j, both])
    return shared, np.where(enough, np.clip(found, -1, 1), np.nan)


def _correlation(x: np.ndarray, y: np.ndarray) -> float:
    if x.min() == x.max() or y.min() == y.max():
        return np.nan
    x, y = x - x.mean(), y - y.mean()
    x, y = x / np.abs(x).max(), y / np.abs(y).max()
    return float(x @ y / np.sqrt((x @ x) * (y @ y)))


def _matrix(rows: pd.DataFrame, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Returns by ticker and day, each ticker's less their median, and the mask of those that exist."""
    values, mask = np.zeros((len(rows), len(columns))), np.zeros((len(rows), len(columns)))
    for i, (days, returns) in enumerate(zip(rows["days"], rows["returns"])):
        at = np.searchsorted(columns, days)
        # Around the median, one huge return does not blur the others.
        values[i, at], mask[i, at] = returns - np.median(returns), 1
    return values, mask


def top_peers(
    returns: DataFrame, peers: int = 10, least_days: int = 100, block_tickers: int = BLOCK_TICKERS, tile_tickers: int = TILE_TICKERS
) -> DataFrame:
    """For each ticker its ``peers`` most correlated others, best first.

    Two tickers share a return if its date and the date before it are the same for both.
    Pairs with fewer than ``least_days`` shared returns, or with constant ones on a side,
    do not count.  Equal correlations (to six decimals) go by the peer's class and symbol.
    """
    # A ticker that cannot have a partner is left out before the pairs are formed.
    varied = returns.where((F.size("returns") >= least_days) & (F.array_min("returns") < F.array_max("returns")))
    varied = varied.checkpoint(eager=True)
    tickers = varied.count()
    blocks = max(tickers // block_tickers + 1, min(tickers // tile_tickers + 1, LEAST_BLOCKS))
    block = F.pmod(F.xxhash64(*TICKER), F.lit(blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = varied.withColumn("block", block).withColumn("other", other)
    dealt = dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(TICKER, ignore_index=True)
        sides = [rows[rows["block"] == rows[side].iloc[0]] for side in ("low", "high")]
        same = rows["low"].iloc[0] == rows["high"].iloc[0]
        left, right = ([side[i : i + tile_tickers] for i in range(0, len(side), tile_tickers)] for side in sides)
        found = [_compare_tiles(x, y, same and i == j) for i, x in enumerate(left) for j, y in enumerate(right) if not same or i <= j]
        best = pd.concat(found).sort_values(["correlation", "peer_class", "peer_symbol"], ascending=[False, True, True])
        return best.groupby(TICKER, sort=False).head(peers)

    def _compare_tiles(x: pd.DataFrame, y: pd.DataFrame, same: bool) -> pd.DataFrame:
        columns = np.unique(np.concatenate([*x["days"], *y["days"]]))
        shared, found = correlations(_matrix(x, columns), _matrix(y, columns), least_days)
        if same:
            np.fill_diagonal(found, np.nan)
            return _best(x, y, shared, found)
        return pd.concat([_best(x, y, shared, found), _best(y, x, shared.T, found.T)])

    def _best(tickers: pd.DataFrame, others: pd.DataFrame, shared: np.ndarray, found: np.ndarray) -> pd.DataFrame:
        found = np.round(found, 6) + 0.0
        # Columns are in the order of names, which the stable sort keeps among equals; NaN comes last.
        best = np.argsort(-found, axis=1, kind="stable")[:, :peers]
        i, j = np.repeat(np.arange(len(tickers)), best.shape[1]), best.ravel()
        i, j = (at[~np.isnan(found[i, j])] for at in (i, j))
        names = {c: tickers[c].to_numpy()[i] for c in TICKER}
        names |= {peer: others[c].to_numpy()[j] for peer, c in zip(("peer_class", "peer_symbol"), TICKER)}
        return pd.DataFrame(names | {"shared_days": shared[i, j].astype("int64"), "correlation": found[i, j]})

    schema = "SecurityName string, Symbol string, peer_class string, peer_symbol string, shared_days long, correlation double"
    best = dealt.groupBy("low", "high").applyInPandas(compare, schema)
    order = Window.partitionBy(*TICKER).orderBy(F.desc("correlation"), "peer_class", "peer_symbol")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= peers)
    return ranked.select(*TICKER, "rank", "peer_class", "peer_symbol", "shared_days", "correlation")


# Reference SQL (DuckDB dialect).
def _comoving_sql() -> str:
    from barforge.operators.rebase import ADJ_CLOSE_REBASE_SQL

    return f"""
WITH days AS (
  SELECT SecurityName, Symbol, parsed_date AS day, arg_max(rebased_adj_close, line_no) AS price, arg_max(basis_file_id, line_no) AS basis
  FROM ({ADJ_CLOSE_REBASE_SQL}) WHERE parsed_date IS NOT NULL AND isfinite(rebased_adj_close) AND rebased_adj_close > 0 GROUP BY ALL),
steps AS (
  SELECT SecurityName, Symbol, day, lag(day) OVER w AS before, price / lag(price) OVER w - 1 AS change, basis = lag(basis) OVER w AS comparable
  FROM days WINDOW w AS (PARTITION BY SecurityName, Symbol ORDER BY day)),
changes AS (SELECT * FROM steps WHERE comparable AND day BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'),
pairs AS (
  SELECT a.SecurityName, a.Symbol, b.SecurityName AS peer_class, b.Symbol AS peer_symbol, count(*) AS shared_days,
         round(corr(a.change, b.change), 6) AS correlation
  FROM changes a JOIN changes b ON a.day = b.day AND a.before = b.before AND (a.SecurityName, a.Symbol) <> (b.SecurityName, b.Symbol)
  GROUP BY ALL HAVING count(*) >= 100 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY SecurityName, Symbol ORDER BY correlation DESC, peer_class, peer_symbol) AS rank FROM pairs)
SELECT SecurityName, Symbol, rank::INTEGER AS rank, peer_class, peer_symbol, shared_days, correlation FROM ranked WHERE rank <= 10
"""


#: The ten tickers that moved most like each one in 2023 (comoving_tickers).
COMOVING_TICKERS_SQL = _comoving_sql()

"""The two month-bounded bar features.

* ``vol_moving_avg``: month-to-date mean of Volume per (class, ticker, calendar
  month), current day included, so bars sharing a date share the value; rounded
  to one decimal, halves away from zero.
* ``adj_close_rolling_med``: interpolated median of the adjusted close of the
  previous and the current bar within the month (their mean), unrounded; the
  first bar of a month uses itself.

Both restart every calendar month.  Bars whose date does not parse form one
extra group per (class, ticker).  Dated groups hold at most one month of
current bars, so a window per group is bounded; the undated group of a ticker
can grow with every delivery, so it is handled without gathering it into one
task (an aggregate for the mean, a range-partitioned ordering for the median).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.operators.ranking import global_position

GROUP = ["SecurityName", "Symbol", "year", "month"]

#: Order of bars inside a group for the rolling median: date, then the bar's
#: values (nulls first, NaN above every number), then its source position.
MEDIAN_ORDER = [
    "parsed_date",
    "AdjClose",
    "Volume",
    "Open",
    "High",
    "Low",
    "Close",
    "file_id",
    "line_no",
]


def with_calendar_parts(bars: DataFrame) -> DataFrame:
    """Add year and month of parsed_date (null when the date is null)."""
    return bars.withColumn("year", F.year("parsed_date")).withColumn(
        "month", F.month("parsed_date")
    )


def two_bar_median(current: Column, previous: Column) -> Column:
    """Median of the non-null values among the current and previous value."""
    return (
        F.when(current.isNull(), previous)
        .when(previous.isNull(), current)
        .otherwise((current + previous) / F.lit(2.0))
    )


def round_half_up(value: Column, digits: int = 1) -> Column:
    """Round halves away from zero on the value's shortest decimal form."""
    return F.round(value, digits)


def _dated_features(dated: DataFrame) -> DataFrame:
    by_order = Window.partitionBy(*GROUP).orderBy(*MEDIAN_ORDER)
    by_date = (
        Window.partitionBy(*GROUP)
        .orderBy("parsed_date")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # The median window is evaluated first: its sort order starts with the date,
    # so the month-to-date window reuses the same exchange and sort.
    with_median = dated.withColumn(
        "adj_close_rolling_med",
        two_bar_median(F.col("AdjClose"), F.lag("AdjClose").over(by_order)),
    )
    return with_median.withColumn(
        "vol_moving_avg", round_half_up(F.avg("Volume").over(by_date))
    )


def _undated_features(undated: DataFrame) -> DataFrame:
    """Features of the undated group of each ticker: the mean over the whole
    group and the two-bar median in value order.

    Rows are range-partitioned on the full sort key, so a ticker with very many
    undated bars spreads over tasks; each row then meets the one before it by
    position.
    """
    ticker = ["SecurityName", "Symbol"]
    positioned = global_position(undated, ticker, MEDIAN_ORDER[1:], name="_pos")
    previous = positioned.select(
        *ticker, (F.col("_pos") + 1).alias("_pos"), F.col("AdjClose").alias("_prev_adj")
    )
    means = positioned.groupBy(*ticker).agg(round_half_up(F.avg("Volume")).alias("vol_moving_avg"))
    return (
        positioned.join(previous, [*ticker, "_pos"], "left")
        .withColumn("adj_close_rolling_med", two_bar_median(F.col("AdjClose"), F.col("_prev_adj")))
        .drop("_pos", "_prev_adj")
        .join(means, ticker, "left")
    )


def add_features(current: DataFrame) -> DataFrame:
    """Add year, month, vol_moving_avg and adj_close_rolling_med to current bars.

    ``current`` needs parsed_date, the six numeric columns, Symbol, SecurityName,
    file_id and line_no.  Returns every input row with the four new columns.
    """
    parts = with_calendar_parts(current)
    dated = _dated_features(parts.where(F.col("parsed_date").isNotNull()))
    undated = _undated_features(parts.where(F.col("parsed_date").isNull()))
    return dated.unionByName(undated)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).  Rounding goes through the shortest decimal
# text of the mean, as the Spark job rounds.
# ---------------------------------------------------------------------------


def _features_sql() -> str:
    from barforge.operators.upsert import BRONZE_UPSERT_SQL

    order = ", ".join(f"{c} ASC NULLS FIRST" for c in MEDIAN_ORDER)
    part = "SecurityName, Symbol, year(parsed_date), month(parsed_date)"
    return f"""
SELECT * EXCLUDE (_mean),
  CASE WHEN isnan(_mean) THEN _mean
       ELSE CAST(round(CAST(CAST(_mean AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) END AS vol_moving_avg
FROM (
  SELECT *,
    avg(Volume) OVER (PARTITION BY {part} ORDER BY parsed_date ASC NULLS FIRST
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _mean,
    CASE WHEN AdjClose IS NULL THEN lag(AdjClose) OVER w
         WHEN lag(AdjClose) OVER w IS NULL THEN AdjClose
         ELSE (AdjClose + lag(AdjClose) OVER w) / 2 END AS adj_close_rolling_med
  FROM ({BRONZE_UPSERT_SQL})
  WINDOW w AS (PARTITION BY {part} ORDER BY {order}))
"""


#: Current bars with both features.
FEATURES_SQL = _features_sql()

VOL_MOVING_AVG_SQL = f"""
SELECT file_id, line_no, SecurityName, Symbol, parsed_date, vol_moving_avg FROM ({FEATURES_SQL})
"""

ADJ_CLOSE_ROLLING_MED_SQL = f"""
SELECT file_id, line_no, SecurityName, Symbol, parsed_date, adj_close_rolling_med FROM ({FEATURES_SQL})
"""

#: Gold rows (silver of both classes).
GOLD_SQL = f"""
SELECT parsed_date AS Date, Open, High, Low, Close, AdjClose, Volume, Symbol, SecurityName,
       vol_moving_avg, adj_close_rolling_med
FROM ({FEATURES_SQL})
"""

#: Gold without the files that landed in August 2024 (delivery_withdrawal with its default span).
GOLD_AFTER_WITHDRAWAL_SQL = GOLD_SQL.replace(
    "landed_files",
    "(SELECT * FROM landed_files WHERE landed_at < TIMESTAMPTZ '2024-08-01 00:00+00' OR landed_at >= TIMESTAMPTZ '2024-09-01 00:00+00')",
)

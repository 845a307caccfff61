"""A next-day volume model for every ticker, next to the one that all tickers share."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.operators.forest import BAR_KEY
from barforge.operators.ticker_forests import TICKER, fit_ticker_forests, score_by_ticker
from barforge.plans import forecast


def load_ticker_forest(spark: SparkSession, output: str, security_name: str, symbol: str) -> DataFrame:
    """The saved forest of one ticker (no row if it had no training rows), ready for ``score_by_ticker``."""
    saved = spark.read.parquet(f"{output}/ticker_models")
    return saved.where((F.col("SecurityName") == security_name) & (F.col("Symbol") == symbol))


def compare_ticker_models(spark: SparkSession, featured: DataFrame, output: str, cutoff: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """One row per ticker: errors of its own and the shared model, and the better one's forecast of the next trading day.

    Both are taught with days whose next one lies before ``cutoff`` and judged on the later
    ones.  The shared model stays unless the ticker's own has a smaller mean absolute error.
    Below ``output`` are saved the shared forecasting job's files and the ``ticker_models``,
    ordered by ticker, so that looking one up reads little.
    """
    rows = forecast.next_day_rows(featured).checkpoint(eager=True)
    shared = forecast.forecast_days(spark, rows, f"{output}/shared", cutoff)
    forests = fit_ticker_forests(forecast.training_days(rows, cutoff))
    forests.sort(*TICKER).write.mode("overwrite").parquet(f"{output}/ticker_models")
    forests = spark.read.parquet(f"{output}/ticker_models")

    judged = shared.join(score_by_ticker(shared, forests), BAR_KEY, "left")
    tested = F.col("actual").isNotNull()
    errors = [F.avg(F.when(tested, F.abs(F.col(c) - F.col("actual")))).alias(name) for c, name in (("own", "own_mae"), ("forecast", "shared_mae"))]
    # A ticker's last day has no next one yet, so it is always among the forecasts.
    last = [F.max_by(c, "Date").alias(f"_{c}") for c in ("own", "forecast")]
    tickers = judged.groupBy(*TICKER).agg(F.count_if(tested).alias("test_rows"), *errors, F.max("Date").alias("last_date"), *last)
    own_is_better = F.coalesce(F.col("own_mae") < F.col("shared_mae"), F.lit(False))
    return tickers.join(forests.select(*TICKER, "train_rows"), TICKER, "left").select(
        *TICKER,
        F.coalesce("train_rows", F.lit(0)).cast("long").alias("train_rows"),
        "test_rows",
        "own_mae",
        "shared_mae",
        F.when(own_is_better, "own").otherwise("shared").alias("chosen"),
        "last_date",
        F.when(own_is_better, F.col("_own")).otherwise(F.col("_forecast")).alias("forecast"),
    )

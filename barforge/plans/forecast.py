"""Forecasts of a ticker's volume on its next trading day.

The volume model's own features contain the day's volume.  Here the label is the
volume of the next trading day, which no feature of today can hold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.operators import forest as fo
from barforge.operators.features import MEDIAN_ORDER
from barforge.plans.training import EmptySplitError
from barforge.schemas import FEATURES, LABEL
from barforge.storage import write_text_file

TICKER = ["SecurityName", "Symbol"]


def next_day_rows(featured: DataFrame) -> DataFrame:
    """One row per ticker and date with both features, ``next_date`` and ``actual``, the volume of that day.

    ``featured`` is current bars with both features.  Rows with missing values are left
    out; of several on one date, the last in the rolling median's order stays."""
    complete = fo.complete_rows(featured.where("parsed_date is not null"))
    last = F.max(F.struct(*MEDIAN_ORDER, *FEATURES)).alias("last")
    days = complete.groupBy(*TICKER, F.col("parsed_date").alias("Date")).agg(last)
    # The calendar bounds a ticker's dates.
    by_date = Window.partitionBy(*TICKER).orderBy("Date")
    return days.select(
        *fo.BAR_KEY,
        F.lead("Date").over(by_date).alias("next_date"),
        *[F.col(f"last.{c}").alias(c) for c in FEATURES],
        F.lead(f"last.{LABEL}").over(by_date).alias("actual"),
    )


def _taught(cutoff: dt.date) -> Column:
    return F.coalesce(F.col("next_date") < F.lit(cutoff), F.lit(False))


def training_days(rows: DataFrame, cutoff: dt.date) -> DataFrame:
    """Features of the days whose next one lies before ``cutoff``, with its volume as the label."""
    return rows.where(_taught(cutoff)).select(*fo.BAR_KEY, *FEATURES, F.col("actual").alias(LABEL))


def forecast_next_day(spark: SparkSession, featured: DataFrame, output: str, cutoff: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """``forecast_days`` for current bars with both features."""
    return forecast_days(spark, next_day_rows(featured).checkpoint(eager=True), output, cutoff)


def forecast_days(spark: SparkSession, rows: DataFrame, output: str, cutoff: dt.date) -> DataFrame:
    """Fit the forest on days whose next one lies before ``cutoff`` and forecast all others.

    Rows without an actual volume are the live forecasts.  Below ``output`` are saved the
    ``model``, the ``forecasts``, and ``error_logs.txt`` with the errors over rows with an actual volume.
    """
    train = training_days(rows, cutoff)
    if train.isEmpty():
        raise EmptySplitError(f"no day's next trading day lies before {cutoff}")
    model = fo.fit_forest(train)
    model.write().overwrite().save(f"{output}/model")
    scored = fo.score(model, rows.where(~_taught(cutoff)), "forecast")
    scored.select(*fo.BAR_KEY, "next_date", *FEATURES, "actual", "forecast").write.mode("overwrite").parquet(f"{output}/forecasts")
    forecasts = spark.read.parquet(f"{output}/forecasts")
    errors = fo.error_measures(forecasts.where("actual is not null"), "actual", "forecast").first()
    write_text_file(spark, f"{output}/error_logs.txt", fo.metrics_line(errors["mean_absolute_error"], errors["mean_squared_error"]))
    return forecasts

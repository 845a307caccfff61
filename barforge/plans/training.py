"""The volume-model jobs on stored gold: split, fit, evaluate, save, score and
backtest.  Each fit is a distributed MLlib job; only one-row summaries (counts,
error measures) ever reach the Spark driver."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.operators import forest as fo
from barforge.operators.forest_grid import cross_validated_errors
from barforge.plans.etl import Warehouse, read_gold
from barforge.schemas import FEATURES, LABEL
from barforge.storage import path_exists, write_text_file


class EmptySplitError(RuntimeError):
    """Raised when the train or the test side of a split holds no rows."""


def split_rows(gold: DataFrame) -> DataFrame:
    """Complete gold rows with their train/test side."""
    return fo.assign_split(fo.complete_rows(gold))


def check_sides(split: DataFrame) -> tuple[int, int]:
    """Sizes of the train and test sides; raises when either is empty."""
    row = split.agg(
        F.count_if(F.col("split") == "train").alias("train"),
        F.count_if(F.col("split") == "test").alias("test"),
    ).first()
    if not row["train"] or not row["test"]:
        raise EmptySplitError(f"split sides train={row['train']} test={row['test']}")
    return int(row["train"]), int(row["test"])


def model_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/metadata/_SUCCESS")


def fit_and_save(
    spark: SparkSession,
    gold: DataFrame,
    model_path: str,
    settings: fo.ForestSettings = fo.ForestSettings(),
) -> tuple[PipelineModel, dict]:
    """Fit the forest on the train side and save it, overwriting an earlier model."""
    split = split_rows(gold).checkpoint(eager=True)
    train_rows, _ = check_sides(split)
    model = fo.fit_forest(split.where(F.col("split") == "train"), settings)
    model.write().overwrite().save(model_path)
    return model, fo.model_summary(model, train_rows, settings)


def load_or_fit(spark: SparkSession, wh: Warehouse, settings: fo.ForestSettings = fo.ForestSettings()) -> PipelineModel:
    """The warehouse's saved model, fitted first if none was saved yet."""
    if not model_exists(spark, wh.model):
        fit_and_save(spark, read_gold(spark, wh), wh.model, settings)
    return PipelineModel.load(wh.model)


def holdout_rows(gold: DataFrame) -> DataFrame:
    return split_rows(gold).where(F.col("split") == "test")


def training_rows(gold: DataFrame) -> DataFrame:
    return split_rows(gold).where(F.col("split") == "train")


def train_volume_model(spark: SparkSession, gold: str, model: str, logs: str) -> DataFrame:
    """The training job on the gold table at ``gold``; the model and the logs go to locations of their own."""
    return train_and_evaluate(spark, Warehouse(logs, gold_at=gold, model_at=model, logs_at=logs))


def train_and_evaluate(
    spark: SparkSession,
    wh: Warehouse,
    settings: fo.ForestSettings = fo.ForestSettings(),
    gold: DataFrame | None = None,
) -> DataFrame:
    """Whole training job on stored gold: drop incomplete rows, split, fit, save
    the model, score the test side, write the metrics log line and the
    actual-versus-predicted CSV (all overwritten).  Returns the pairs.

    ``gold`` defaults to the warehouse's stored gold."""
    gold = gold if gold is not None else read_gold(spark, wh)
    model, _ = fit_and_save(spark, gold, wh.model, settings)
    pairs = fo.actual_vs_predicted(model, holdout_rows(gold)).checkpoint(eager=True)
    metrics = fo.error_measures(pairs).first()
    write_text_file(
        spark,
        f"{wh.metrics_log}.txt",
        fo.metrics_line(metrics["mean_absolute_error"], metrics["mean_squared_error"]),
    )
    pairs.write.mode("overwrite").option("header", True).csv(wh.predictions_csv)
    return pairs


def regression_report(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Error measures of the saved forest on the test side, also written as the log line."""
    model = load_or_fit(spark, wh)
    pairs = fo.actual_vs_predicted(model, holdout_rows(read_gold(spark, wh)))
    metrics = fo.error_measures(pairs).checkpoint(eager=True)
    row = metrics.first()
    write_text_file(
        spark,
        f"{wh.metrics_log}.txt",
        fo.metrics_line(row["mean_absolute_error"], row["mean_squared_error"]),
    )
    return metrics


def mean_baseline(spark: SparkSession, gold: DataFrame) -> DataFrame:
    """Errors of always predicting the training mean volume."""
    split = split_rows(gold)
    stats = split.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.avg(F.when(F.col("split") == "train", F.col(LABEL))).alias("train_mean"),
    ).first()
    mean = stats["train_mean"]
    test = split.where(F.col("split") == "test").withColumn("_mean", F.lit(mean).cast("double"))
    errors = fo.error_measures(test, actual=LABEL, predicted="_mean")
    return errors.select(
        F.lit(stats["train_rows"]).cast("long").alias("train_rows"),
        "test_rows",
        F.lit(mean).cast("double").alias("train_mean"),
        "mean_absolute_error",
        "mean_squared_error",
    )


def importance(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Share of the forest's total impurity decrease per feature, read from the
    saved model's node table."""
    load_or_fit(spark, wh)
    nodes = spark.read.parquet(f"{wh.model}/stages/*RandomForest*/data")
    names = F.element_at(F.array(*[F.lit(f) for f in FEATURES]), F.col("feature_index") + 1)
    found = fo.split_importance(nodes).select(names.alias("feature"), "importance")
    every = spark.createDataFrame([(f,) for f in FEATURES], "feature string")
    return every.join(found, "feature", "left").select(
        "feature", F.coalesce("importance", F.lit(0.0)).alias("importance")
    )


def holdout_errors(
    train: DataFrame, test: DataFrame, settings: fo.ForestSettings = fo.ForestSettings()
) -> dict:
    """Fit on ``train``, score ``test``: sizes, forest errors and the error of
    predicting the train mean."""
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg(LABEL).alias("mean")).first()
    test_n = test.count()
    if not stats["n"] or not test_n:
        raise EmptySplitError(f"train rows {stats['n']}, test rows {test_n}")
    model = fo.fit_forest(train, settings)
    scored = fo.score(model, test).withColumn("_mean", F.lit(stats["mean"]).cast("double"))
    diff = F.col(LABEL) - F.col("Predicted")
    row = scored.agg(
        F.avg(F.abs(diff)).alias("mae"),
        F.avg(diff * diff).alias("mse"),
        F.avg(F.abs(F.col(LABEL) - F.col("_mean"))).alias("baseline"),
    ).first()
    return {
        "train_rows": int(stats["n"]),
        "test_rows": int(test_n),
        "mean_absolute_error": row["mae"],
        "mean_squared_error": row["mse"],
        "baseline_mae": row["baseline"],
    }


_BACKTEST_SCHEMA = (
    "train_rows bigint, test_rows bigint, mean_absolute_error double, "
    "mean_squared_error double, baseline_mae double"
)


def time_backtest(
    spark: SparkSession, gold: DataFrame, cutoff: dt.date = dt.date(2024, 1, 1)
) -> DataFrame:
    """Train on complete dated bars before ``cutoff``, test on bars from it on."""
    rows = fo.complete_rows(gold).where(F.col("Date").isNotNull())
    day = F.lit(cutoff).cast("date")
    result = holdout_errors(rows.where(F.col("Date") < day), rows.where(F.col("Date") >= day))
    return spark.createDataFrame(
        [(cutoff, *[result[k] for k in ("train_rows", "test_rows", "mean_absolute_error", "mean_squared_error", "baseline_mae")])],
        f"cutoff date, {_BACKTEST_SCHEMA}",
    )


def walk_forward(
    spark: SparkSession,
    gold: DataFrame,
    first_month: dt.date = dt.date(2024, 1, 1),
    last_month: dt.date = dt.date(2024, 12, 1),
) -> DataFrame:
    """For each month of the span holding rows: train on all earlier complete
    dated bars, test on that month.  Months without earlier rows are skipped."""
    rows = fo.complete_rows(gold).where(F.col("Date").isNotNull()).checkpoint(eager=True)
    month_col = F.trunc("Date", "month")
    present = {
        r["m"]
        for r in rows.where(
            (month_col >= F.lit(first_month)) & (month_col <= F.lit(last_month))
        )
        .select(month_col.alias("m"))
        .distinct()
        .collect()
    }
    out = []
    for month in sorted(present):
        start = F.lit(month).cast("date")
        train = rows.where(F.col("Date") < start)
        test = rows.where(month_col == start)
        if train.limit(1).count() == 0:
            continue
        result = holdout_errors(train, test)
        out.append((month, *[result[k] for k in ("train_rows", "test_rows", "mean_absolute_error", "mean_squared_error", "baseline_mae")]))
    return spark.createDataFrame(out, f"month date, {_BACKTEST_SCHEMA}")


def grid_search(
    spark: SparkSession,
    gold: DataFrame,
    depths: tuple[int, ...] = (5, 10, 20),
    bins: tuple[int, ...] = (32, 128, 256),
    folds: int = 3,
) -> DataFrame:
    """Three-fold cross-validated mean absolute error of every (depth, bins)
    pair on the train side; folds come from the split hash.  ``chosen`` marks
    the least error (ties to the smaller depth, then fewer bins)."""
    train = fo.complete_rows(gold)
    train = fo.assign_split(train).where(F.col("split") == "train").withColumn("fold", fo.hash_fold(folds))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = fo.stable_layout(train, n).select(*fo.BAR_KEY, *FEATURES, LABEL, "fold").checkpoint(eager=True)
    errors = cross_validated_errors(laid_out, depths, bins, folds)
    rows = [(d, b, errors[d, b]) for d in depths for b in bins]
    best = min(rows, key=lambda r: (r[2], r[0], r[1]))
    return spark.createDataFrame(
        [(d, b, m, (d, b, m) == best) for d, b, m in rows],
        "max_depth int, max_bins int, cv_mae double, chosen boolean",
    )

"""Training rows, the volume forest and its error measures.

One regression forest estimates a bar's traded volume from its two features
(month-to-date mean volume, two-bar median adjusted close).  MLlib trains it on
the cluster; the training rows are hash-partitioned on their values to a fixed
count and sorted, so refitting the same data with the same partitioning gives
the same model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.schemas import FEATURES, GOLD_COLUMNS, LABEL, PRICE_COLUMNS

#: The split seed and the share of rows held out for testing: a row is a test
#: row when the first eight hex digits of its key's MD5 sort below 33333333
#: (a fifth of the 32-bit range).
SPLIT_SEED = 42
TEST_THRESHOLD = "33333333"

BAR_KEY = ["SecurityName", "Symbol", "Date"]


@dataclass(frozen=True)
class ForestSettings:
    """Forest settings.  Tree count, seed, all-features splits, bootstrap and
    variance impurity are fixed by the model's definition; depth and the number
    of split thresholds (bins) are tunable and recorded with the model."""

    num_trees: int = 10
    seed: int = 42
    max_depth: int = 10
    max_bins: int = 128
    partitions: int | None = None


def complete_rows(gold: DataFrame) -> DataFrame:
    """Gold rows usable for training: no null or NaN outside the Date column.
    Infinite values are kept; repeated rows stay repeated."""
    checks: list[Column] = []
    for c in GOLD_COLUMNS[1:]:
        col = F.col(c)
        if c in ("Symbol", "SecurityName"):
            checks.append(col.isNotNull())
        else:
            checks.append(col.isNotNull() & ~F.isnan(col))
    cond = checks[0]
    for c in checks[1:]:
        cond = cond & c
    return gold.where(cond)


def split_hash(seed: int = SPLIT_SEED) -> Column:
    """MD5 of ``seed|SecurityName|Symbol|Date`` (Date as yyyy-mm-dd, left out
    with its separator when null), as lower-case hex."""
    key = F.concat_ws(
        "|",
        F.lit(str(seed)),
        F.col("SecurityName"),
        F.col("Symbol"),
        F.date_format("Date", "yyyy-MM-dd"),
    )
    return F.md5(key)


def assign_split(complete: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Training rows with ``split`` = test (about 20%) or train, decided by the
    bar's identity alone, so repeated bars fall on the same side."""
    digest = split_hash(seed)
    return complete.select(
        *BAR_KEY,
        *FEATURES,
        LABEL,
        F.when(F.substring(digest, 1, 8) < F.lit(TEST_THRESHOLD), F.lit("test"))
        .otherwise(F.lit("train"))
        .alias("split"),
    )


def hash_fold(folds: int = 3, seed: int = SPLIT_SEED) -> Column:
    """Cross-validation fold of a row: its split hash's first hex digit modulo ``folds``."""
    return F.pmod(F.conv(F.substring(split_hash(seed), 1, 1), 16, 10).cast("int"), F.lit(folds))


def stable_layout(rows: DataFrame, partitions: int) -> DataFrame:
    """Hash-partition on all columns to a fixed count and sort each partition,
    so a seeded fit sees the same rows in the same places on every run.

    The features and the label spread a ticker's undated bars, which share one key."""
    order = [*BAR_KEY, *FEATURES, LABEL]
    return rows.repartition(partitions, *order).sortWithinPartitions(*order)


def forest_pipeline(settings: ForestSettings, prediction_col: str = "Predicted") -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    forest = RandomForestRegressor(
        featuresCol="features",
        labelCol=LABEL,
        predictionCol=prediction_col,
        numTrees=settings.num_trees,
        seed=settings.seed,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        featureSubsetStrategy="all",
        bootstrap=True,
        subsamplingRate=1.0,
        impurity="variance",
    )
    return Pipeline(stages=[assembler, forest])


def fit_forest(train: DataFrame, settings: ForestSettings = ForestSettings()) -> PipelineModel:
    """Fit the forest on training rows (features and label columns present)."""
    n = settings.partitions or int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = stable_layout(train.select(*BAR_KEY, *FEATURES, LABEL), n)
    return forest_pipeline(settings).fit(laid_out)


def forest_of(model: PipelineModel):
    return model.stages[-1]


def score(model: PipelineModel, rows: DataFrame, prediction_col: str = "Predicted") -> DataFrame:
    """Rows with the model's unrounded estimate in ``prediction_col``."""
    scored = model.transform(rows).drop("features")
    if prediction_col != "Predicted":
        scored = scored.withColumnRenamed("Predicted", prediction_col)
    return scored


def actual_vs_predicted(model: PipelineModel, test: DataFrame) -> DataFrame:
    scored = score(model, test)
    return scored.select(*BAR_KEY, F.col(LABEL).alias("Actual"), "Predicted")


def error_measures(pairs: DataFrame, actual: str = "Actual", predicted: str = "Predicted") -> DataFrame:
    """One row: test_rows, mean_absolute_error, mean_squared_error (one pass)."""
    diff = F.col(actual) - F.col(predicted)
    return pairs.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(diff)).alias("mean_absolute_error"),
        F.avg(diff * diff).alias("mean_squared_error"),
    )


def metrics_line(mae: float, mse: float) -> str:
    """The one-line error log: ``mean_absolute_error = <mae>, mean_squared_error <mse>``."""
    return f"mean_absolute_error = {mae}, mean_squared_error {mse}"


def model_summary(model: PipelineModel, train_rows: int, settings: ForestSettings) -> dict:
    forest = forest_of(model)
    return {
        "num_trees": len(forest.trees),
        "features": list(FEATURES),
        "label": LABEL,
        "train_rows": int(train_rows),
        "max_depth": int(forest.getOrDefault("maxDepth")),
        "max_bins": int(forest.getOrDefault("maxBins")),
        "total_nodes": int(forest.totalNumNodes),
    }


def split_importance(tree_nodes: DataFrame) -> DataFrame:
    """Per feature index: total impurity decrease of the splits on it (node gain
    times the node's weighted instance count), summed over all trees and
    normalised to sum to one.  ``tree_nodes`` is the forest's stored node table."""
    internal = tree_nodes.where(F.col("nodeData.leftChild") >= 0)
    decrease = internal.select(
        F.col("nodeData.split.featureIndex").alias("feature_index"),
        (F.col("nodeData.gain") * F.element_at("nodeData.impurityStats", 1)).alias("decrease"),
    )
    per_feature = decrease.groupBy("feature_index").agg(F.sum("decrease").alias("decrease"))
    from pyspark.sql import Window

    total = F.sum("decrease").over(Window.partitionBy())
    return per_feature.select("feature_index", (F.col("decrease") / total).alias("importance"))


# Reference SQL (DuckDB dialect).
def _gold_sql() -> str:
    from barforge.operators.features import GOLD_SQL

    return GOLD_SQL


_COMPLETE = " AND ".join(
    [f"{c} IS NOT NULL AND NOT isnan({c})" for c in [*PRICE_COLUMNS, *FEATURES]]
    + ["Symbol IS NOT NULL", "SecurityName IS NOT NULL"]
)

#: Complete gold rows (drop_incomplete).
DROP_INCOMPLETE_SQL = f"SELECT * FROM ({_gold_sql()}) WHERE {_COMPLETE}"

#: Train/test side of every complete gold row (train_test_split).
TRAIN_TEST_SPLIT_SQL = f"""
SELECT SecurityName, Symbol, Date, vol_moving_avg, adj_close_rolling_med, Volume,
       CASE WHEN substr(md5(concat_ws('|', '42', SecurityName, Symbol, strftime(Date, '%Y-%m-%d'))), 1, 8)
                 < '33333333' THEN 'test' ELSE 'train' END AS split
FROM ({DROP_INCOMPLETE_SQL})
"""

#: Errors of predicting the training mean on the test side (mean_predictor_baseline).
MEAN_PREDICTOR_BASELINE_SQL = f"""
WITH s AS ({TRAIN_TEST_SPLIT_SQL}),
m AS (SELECT count(*)::BIGINT AS train_rows, avg(Volume) AS train_mean FROM s WHERE split = 'train')
SELECT m.train_rows, count(*)::BIGINT AS test_rows, m.train_mean,
       avg(abs(s.Volume - m.train_mean)) AS mean_absolute_error,
       avg((s.Volume - m.train_mean) * (s.Volume - m.train_mean)) AS mean_squared_error
FROM s, m WHERE s.split = 'test'
GROUP BY m.train_rows, m.train_mean
"""

#: How often the volume feature already holds the label, per class and side (label_leak_audit).
LABEL_LEAK_AUDIT_SQL = f"""
WITH s AS ({TRAIN_TEST_SPLIT_SQL}),
f AS (SELECT SecurityName, Symbol, year(Date) AS y, month(Date) AS m, min(Date) AS first_date
      FROM ({_gold_sql()}) WHERE Date IS NOT NULL GROUP BY ALL)
SELECT s.SecurityName, s.split, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE s.Date = f.first_date)::BIGINT AS month_first_rows,
       count(*) FILTER (WHERE s.vol_moving_avg =
           CAST(round(CAST(CAST(s.Volume AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE))::BIGINT AS equal_rows,
       count(*) FILTER (WHERE s.vol_moving_avg =
           CAST(round(CAST(CAST(s.Volume AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE)) / count(*) AS leak_share
FROM s LEFT JOIN f ON s.SecurityName = f.SecurityName AND s.Symbol = f.Symbol
                  AND year(s.Date) = f.y AND month(s.Date) = f.m
GROUP BY s.SecurityName, s.split
"""

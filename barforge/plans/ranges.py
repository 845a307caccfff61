"""Ranges that hold a bar's volume with a wanted probability.

A regression tree over the two features gathers training bars with like volumes in its
leaves.  The percentiles of the volumes in each leaf are stored with the tree, so new
requests get ranges of any coverage without refitting.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.operators.forest import SPLIT_SEED, stable_layout
from barforge.schemas import FEATURES, LABEL

#: Training bars in a leaf, at least: enough for its outer percentiles.
LEAF_ROWS = 200
MAX_DEPTH = 10
#: Stored percentiles of each leaf: steps of half a percent.
STEPS = 200


def fit_ranges(spark: SparkSession, train: DataFrame, path: str) -> None:
    """Fit the tree and the percentiles of its leaves on training rows and save both below ``path``."""
    laid_out = stable_layout(train, int(spark.conf.get("spark.sql.shuffle.partitions")))
    tree = DecisionTreeRegressor(
        labelCol=LABEL, predictionCol="_mean", leafCol="leaf", maxDepth=MAX_DEPTH, maxBins=128, minInstancesPerNode=LEAF_ROWS, seed=SPLIT_SEED
    )
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep"), tree]).fit(laid_out)
    model.write().overwrite().save(f"{path}/tree")
    # Percentiles come from mergeable sketches, so no leaf is gathered in one task.
    shares = [i / STEPS for i in range(STEPS + 1)]
    leaves = model.transform(laid_out).groupBy("leaf").agg(F.percentile_approx(LABEL, shares, 10_000).alias("volumes"))
    leaves.write.mode("overwrite").parquet(f"{path}/leaves")


def add_ranges(spark: SparkSession, rows: DataFrame, path: str, coverage: float = 0.9) -> DataFrame:
    """``rows`` (with both features) and the range ``low`` to ``high`` of the ranges saved at ``path``."""
    if not 0 <= coverage <= 1:
        raise ValueError("coverage must lie between 0 and 1")
    outside = int(STEPS * (1 - coverage) / 2 + 1e-9)
    # A tree of this depth has a thousand leaves at most.
    leaves = F.broadcast(spark.read.parquet(f"{path}/leaves"))
    found = PipelineModel.load(f"{path}/tree").transform(rows).join(leaves, "leaf", "left")
    low, high = F.col("volumes")[outside], F.col("volumes")[STEPS - outside]
    return found.select(*rows.columns, low.alias("low"), high.alias("high"))

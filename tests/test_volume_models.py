"""Forecasts, ranges and the model in service, by their laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barforge import catalog, schemas
from barforge.operators import forest, forest_grid
from barforge.operators.features import add_features
from barforge.plans import etl, forecast, ranges, serving, training


def test_forecasts_know_nothing_from_the_cutoff_on(spark, sf001, tmp_path):
    featured = add_features(catalog.stored_current(spark, sf001)).checkpoint()
    cutoff = dt.date(2023, 1, 1)
    rows = forecast.forecast_next_day(spark, featured, str(tmp_path / "a"), cutoff)
    days = forecast.next_day_rows(featured)
    taught = days.where(F.col("next_date") < F.lit(cutoff))
    assert rows.count() + taught.count() == days.count() == days.select(*forest.BAR_KEY).distinct().count()
    assert not rows.where(F.col("next_date") < F.lit(cutoff)).count()
    least, greatest = taught.agg(F.min("actual"), F.max("actual")).first()
    assert not rows.where((F.col("forecast") < least) | (F.col("forecast") > greatest)).count()
    live = rows.where("actual is null")
    assert live.count() == live.select("SecurityName", "Symbol").distinct().count() > 0
    assert (tmp_path / "a" / "error_logs.txt").read_text().startswith("mean_absolute_error = ")

    # Other volumes from the cutoff on lead to the same model.
    volume = F.when(F.col("parsed_date") >= F.lit(cutoff), F.col("Volume") * 7 + 1).otherwise(F.col("Volume"))
    forecast.forecast_next_day(spark, featured.withColumn("Volume", volume), str(tmp_path / "b"), cutoff)
    trees = [training.PipelineModel.load(str(tmp_path / run / "model")).stages[-1].toDebugString for run in "ab"]
    assert trees[0].split("\n", 1)[1] == trees[1].split("\n", 1)[1]
    with pytest.raises(training.EmptySplitError):
        forecast.forecast_next_day(spark, featured, str(tmp_path / "c"), dt.date(1990, 1, 1))


def test_a_candidate_serves_only_if_it_is_better(spark, sf001, tmp_path):
    gold = etl.read_gold(spark, catalog.built_warehouse(spark, sf001)).checkpoint()
    service = str(tmp_path / "service")
    test = training.holdout_rows(gold)

    def served_error():
        return forest.error_measures(forest.actual_vs_predicted(serving.load_model(spark, service), test)).first()["mean_absolute_error"]

    first = serving.promote(spark, service, gold.where("SecurityName = 'ETFS'")).collect()
    assert [(r["role"], r["chosen"]) for r in first] == [("candidate", True)]
    # A poor model is taught with volumes that say nothing about the features.
    poor = gold.withColumn("Volume", F.when(F.crc32(forest.split_hash().cast("binary")) % 2 == 0, 1.0).otherwise(1e9))
    serving.start_service(spark, service, poor)
    rows = {r["role"]: r for r in serving.promote(spark, service, gold).collect()}
    assert rows["candidate"]["chosen"] and not rows["in_service"]["chosen"]
    assert served_error() == pytest.approx(rows["candidate"]["mean_absolute_error"])
    assert rows["candidate"]["test_rows"] == test.count()
    # The same data again give a tie, and the model in service stays.
    kept = (tmp_path / "service" / "in_service.json").read_text()
    rows = {r["role"]: r for r in serving.promote(spark, service, gold).collect()}
    assert rows["in_service"]["chosen"] and (tmp_path / "service" / "in_service.json").read_text() == kept


def test_ranges_hold_the_volumes(spark, sf001, tmp_path):
    found = catalog.volume_prediction_ranges(spark, sf001).checkpoint()
    inside = found.agg(
        F.avg((F.col("Actual").between(F.col("low"), F.col("high"))).cast("double")).alias("within"),
        F.avg(((F.col("Actual") > F.col("low")) & (F.col("Actual") < F.col("high"))).cast("double")).alias("strictly"),
        F.percentile_approx(F.col("high") - F.col("low"), 0.5).alias("width"),
        F.min(F.col("high") - F.col("low")).alias("least"),
    ).first()
    gold = etl.read_gold(spark, catalog.built_warehouse(spark, sf001))
    train, test = training.training_rows(gold), training.holdout_rows(gold)
    low, high = train.agg(F.percentile_approx("Volume", [0.05, 0.95])).first()[0]
    assert found.count() == test.count() >= 1000
    assert inside["within"] >= 0.85 and inside["strictly"] <= 0.95 and inside["least"] >= 0 and inside["width"] < high - low

    ranges.fit_ranges(spark, train, str(tmp_path))
    narrow = ranges.add_ranges(spark, test, str(tmp_path), 0.5).withColumnsRenamed({"low": "low_50", "high": "high_50"})
    both = ranges.add_ranges(spark, narrow, str(tmp_path), 0.95)
    assert not both.where("low > low_50 or high < high_50 or low_50 > high_50").count()


@pytest.fixture(scope="module")
def small_gold(spark):
    """Made-up gold of six tickers over five months, whose volume follows the first feature."""
    rows = []
    for ticker in range(6):
        for day in range(150):
            date, volume = dt.date(2024, 1, 1) + dt.timedelta(days=day), 1000.0 * (ticker + 1) + day % 7
            rows.append((date, 1.0, 2.0, 0.5, 1.5, 1.4, volume, f"T{ticker}", "ETFS", volume + ticker, 1.4 + ticker))
    return spark.createDataFrame(rows, schemas.GOLD).checkpoint()


def test_walk_forward_tests_each_month_on_earlier_ones(spark, small_gold):
    rows = training.walk_forward(spark, small_gold, dt.date(2024, 1, 1), dt.date(2024, 4, 1)).orderBy("month").collect()
    # January has no earlier bars; May lies outside the span.
    assert [r["month"] for r in rows] == [dt.date(2024, m, 1) for m in (2, 3, 4)]
    for r in rows:
        before = (r["month"] - dt.date(2024, 1, 1)).days
        assert r["train_rows"] == 6 * before
        assert r["test_rows"] == small_gold.where(F.trunc("Date", "month") == F.lit(r["month"])).count()
        assert r["mean_absolute_error"] < r["baseline_mae"]


def test_grid_search_chooses_the_least_error(spark, small_gold):
    rows = training.grid_search(spark, small_gold, depths=(1, 5), bins=(16, 32), folds=3).collect()
    assert {(r["max_depth"], r["max_bins"]) for r in rows} == {(1, 16), (1, 32), (5, 16), (5, 32)}
    best = min(rows, key=lambda r: (r["cv_mae"], r["max_depth"], r["max_bins"]))
    assert [r for r in rows if r["chosen"]] == [best] and best["max_depth"] == 5


def test_grid_search_takes_no_more_jobs_for_deep_trees(spark, small_gold):
    def jobs(depth):
        spark.sparkContext.setJobGroup(f"depth-{depth}", "grid search")
        assert training.grid_search(spark, small_gold, (depth,), (64,)).count() == 1
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"depth-{depth}"))

    try:
        assert jobs(20) == jobs(2)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_cross_validation_agrees_with_fitted_forests(spark):
    rows = spark.range(6000, numPartitions=2).selectExpr(
        "'ETFS' AS SecurityName", "concat('T', id) AS Symbol", "DATE'2024-01-01' AS Date",
        "pmod(hash(id), 1000) * 1.0D AS vol_moving_avg", "pmod(hash(id, 1), 1000) * 1.0D AS adj_close_rolling_med", "int(id % 3) AS fold",
    ).withColumn("Volume", F.expr("vol_moving_avg * adj_close_rolling_med + pmod(hash(Symbol), 100000)")).checkpoint()
    found = forest_grid.cross_validated_errors(rows, (2, 6, 12), (16, 64), 3)
    for (depth, bins), error in found.items():
        settings = forest.ForestSettings(max_depth=depth, max_bins=bins)
        fitted = [training.holdout_errors(rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold), settings) for fold in range(3)]
        assert error == pytest.approx(sum(f["mean_absolute_error"] for f in fitted) / 3, rel=0.04)
    with pytest.raises(ValueError):
        forest_grid.cross_validated_errors(rows.where("fold != 1"), (2,), (16,), 3)


def test_every_complete_gold_bar_is_scored(spark, sf001):
    scored = catalog.score_gold_bars(spark, sf001)
    complete = catalog.drop_incomplete(spark, sf001)
    assert scored.count() == complete.count() and not scored.where("Predicted is null").count()
    test = scored.join(training.holdout_rows(complete).select(*forest.BAR_KEY).distinct(), forest.BAR_KEY, "left_semi")
    assert forest.error_measures(test, "Volume", "Predicted").first()["mean_absolute_error"] > 0
    pairs = {tuple(r) for r in catalog.forest_predict(spark, sf001).where("Date is not null").collect()}
    assert pairs <= {tuple(r) for r in scored.select(*forest.BAR_KEY, "Volume", "Predicted").collect()}

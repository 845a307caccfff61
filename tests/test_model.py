"""Laws of the volume forest on the sf0.01 warehouse."""

import math

from pyspark.sql import functions as F

from barforge import catalog
from barforge.operators.forest import error_measures, metrics_line, stable_layout
from barforge.plans import training


def test_error_measures(spark):
    pairs = spark.createDataFrame(
        [(100.0, 110.0), (200.0, 180.0), (300.0, 300.0), (0.0, 10.0)], "Actual double, Predicted double"
    )
    row = error_measures(pairs).first()
    assert row["test_rows"] == 4
    assert math.isclose(row["mean_absolute_error"], 10.0)
    assert math.isclose(row["mean_squared_error"], 150.0)
    assert metrics_line(10.0, 150.0) == "mean_absolute_error = 10.0, mean_squared_error 150.0"


def test_forest_laws(spark, sf001):
    fit = catalog.forest_fit(spark, sf001).first()
    assert fit["num_trees"] == 10 and fit["features"] == ["vol_moving_avg", "adj_close_rolling_med"]
    pairs = catalog.forest_predict(spark, sf001)
    split = catalog.train_test_split(spark, sf001)
    bounds = split.where("split = 'train'").agg(F.min("Volume").alias("lo"), F.max("Volume").alias("hi")).first()
    outside = pairs.where((F.col("Predicted") < bounds["lo"]) | (F.col("Predicted") > bounds["hi"])).count()
    assert outside == 0
    assert pairs.count() == split.where("split = 'test'").count()
    forest_mae = error_measures(pairs).first()["mean_absolute_error"]
    baseline = catalog.mean_predictor_baseline(spark, sf001).first()["mean_absolute_error"]
    assert forest_mae < baseline


def test_reloaded_model_scores_identically(spark, sf001):
    rows = catalog.model_roundtrip(spark, sf001)
    assert rows.where(F.col("predicted_original") != F.col("predicted_reloaded")).count() == 0


def test_importance_sums_to_one(spark, sf001):
    rows = catalog.feature_importance(spark, sf001).collect()
    assert {r["feature"] for r in rows} == {"vol_moving_avg", "adj_close_rolling_med"}
    assert math.isclose(sum(r["importance"] for r in rows), 1.0, abs_tol=1e-9)


def test_error_breakdown_weights_back_to_total(spark, sf001):
    groups = catalog.error_by_class_month(spark, sf001).collect()
    total = catalog.regression_metrics(spark, sf001).first()
    n = sum(g["test_rows"] for g in groups)
    weighted = sum(g["test_rows"] * g["mean_absolute_error"] for g in groups) / n
    assert n == total["test_rows"]
    assert math.isclose(weighted, total["mean_absolute_error"], rel_tol=1e-9)


def test_form_prediction_is_truncated_json_prediction(spark, sf001):
    json_rows = catalog.score_json_requests(spark, sf001)
    assert json_rows.count() == catalog.parse_json_requests(spark, sf001).count()
    assert json_rows.where(F.col("error").isNotNull() & F.col("prediction").isNotNull()).count() == 0
    form = catalog.score_form_requests(spark, sf001)
    assert form.where(F.col("error").isNull() & F.col("prediction").isNull()).count() == 0


def test_refit_gives_the_same_model(spark, sf001):
    from barforge.operators.forest import fit_forest
    from barforge.plans import etl, training

    wh = catalog.built_warehouse(spark, sf001)
    gold = etl.read_gold(spark, wh)
    train = training.training_rows(gold)
    test = training.holdout_rows(gold)
    a, b = fit_forest(train), fit_forest(train)
    assert a.stages[-1].totalNumNodes == b.stages[-1].totalNumNodes
    pa = a.transform(test).select("Predicted").collect()
    pb = b.transform(test).select("Predicted").collect()
    assert pa == pb


def test_training_job_writes_log_and_pairs(spark, sf001, tmp_path):
    from barforge.plans import etl, training
    from barforge.storage import read_text_file

    wh = etl.Warehouse(str(tmp_path / "wh"))
    pairs = training.train_and_evaluate(spark, wh, gold=catalog.stored_gold(spark, sf001))
    line = read_text_file(spark, f"{wh.metrics_log}.txt")
    m = error_measures(pairs).first()
    assert line == metrics_line(m["mean_absolute_error"], m["mean_squared_error"])
    assert line.count("=") == 1
    csv = spark.read.option("header", True).csv(wh.predictions_csv)
    assert csv.columns == ["SecurityName", "Symbol", "Date", "Actual", "Predicted"]
    assert csv.count() == pairs.count()
    assert training.model_exists(spark, wh.model)


def test_time_backtest_sides_follow_the_cutoff(spark, sf001):
    import datetime as dt

    rows = catalog.drop_incomplete(spark, sf001).where(F.col("Date").isNotNull())
    cutoff = dt.date(2024, 1, 1)
    result = catalog.time_based_backtest(spark, sf001, cutoff).first()
    assert result["cutoff"] == cutoff
    assert result["train_rows"] == rows.where(F.col("Date") < F.lit(cutoff)).count()
    assert result["test_rows"] == rows.where(F.col("Date") >= F.lit(cutoff)).count()
    assert result["mean_absolute_error"] >= 0 and result["baseline_mae"] >= 0


def test_undated_bars_of_one_ticker_spread_over_partitions(spark):
    rows = spark.range(200).selectExpr(
        "'ETFS' AS SecurityName", "'HOT' AS Symbol", "CAST(NULL AS DATE) AS Date",
        "id * 1.0D AS vol_moving_avg", "id * 2.0D AS adj_close_rolling_med", "id * 3.0D AS Volume",
    )
    sizes = [len(part) for part in stable_layout(rows, 4).rdd.glom().collect()]
    assert sum(sizes) == 200 and max(sizes) < 100


def test_training_takes_locations(spark, sf001, tmp_path):
    gold = catalog.built_warehouse(spark, sf001).gold
    pairs = training.train_volume_model(spark, gold, str(tmp_path / "model"), str(tmp_path / "logs"))
    assert pairs.count() > 0
    assert training.model_exists(spark, str(tmp_path / "model"))
    assert (tmp_path / "logs" / "error_logs.txt").exists() and (tmp_path / "logs" / "test_predictions").exists()

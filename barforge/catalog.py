"""Ready-to-run jobs over a folder of landing tables.

Each function takes a Spark session and a folder holding ``landed_files``,
``price_lines`` and ``scoring_requests`` (as ``<name>.parquet``) and returns a
DataFrame.  Jobs that need stored layers (bronze, silver, gold, the model)
build them once per input folder in a warehouse below the session's shared
work folder (``spark.checkpoint.dir``) and reuse them afterwards.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge import schemas
from barforge.functions.dates import utc_timestamp
from barforge.operators import audits, comovement, point_in_time, rebase, rollups
from barforge.operators import features as feature_ops
from barforge.operators import forest
from barforge.operators import requests as request_ops
from barforge.operators import upsert
from barforge.plans import etl, forecast, history, ranges, serving, ticker_models, training
from barforge.session import new_run_folder, work_root
from barforge.sources import landed
from barforge.sources.tables import LandingTables
from barforge.storage import is_committed_table
from barforge.streaming import deliveries
from barforge.streaming import requests as stream_requests


#: Bumped whenever the stored layout or a stored column's meaning changes, so a
#: warehouse built by an older version is never reused.
WAREHOUSE_VERSION = "5"


def warehouse_for(spark: SparkSession, folder: str) -> etl.Warehouse:
    """The shared warehouse built from what one input folder holds now.

    New or corrected deliveries change the tables' files, which leads to a new
    warehouse, so no report is answered from an old one.  Only the files' names,
    times and sizes are read."""
    t = _tables(spark, folder)
    listed = spark.read.format("binaryFile").load([t.path("landed_files"), t.path("price_lines")])
    files = listed.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()
    held = f"{WAREHOUSE_VERSION}|{folder.rstrip('/')}|{tuple(files)}"
    key = hashlib.sha1(held.encode("utf-8")).hexdigest()[:16]
    return etl.Warehouse(f"{work_root(spark)}/warehouses/{key}")


def _tables(spark: SparkSession, folder: str) -> LandingTables:
    return LandingTables(spark, folder)


# Jobs started from several threads of one application build a shared
# warehouse (or its model) only once.
_BUILD_LOCK = threading.Lock()


def built_warehouse(spark: SparkSession, folder: str) -> etl.Warehouse:
    """The warehouse of ``folder`` with the delivery log, current bronze, silver and gold built."""
    wh = warehouse_for(spark, folder)
    with _BUILD_LOCK:
        if not is_committed_table(spark, wh.gold):
            t = _tables(spark, folder)
            # Reports read the delivery log, so bronze by ticker is not written here.
            etl.ingest_deliveries(spark, t.price_lines(), t.landed_files(), wh, mode="overwrite")
            etl.build_layers(spark, wh, mode="overwrite")
    return wh


def stored_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Every ingested bar with its parsed date (the stored delivery log)."""
    return etl.read_bronze(spark, built_warehouse(spark, folder))


def stored_current(spark: SparkSession, folder: str) -> DataFrame:
    """Current bronze: the bars of the latest landed file per ticker-date."""
    return etl.read_current(spark, built_warehouse(spark, folder))


def stored_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Gold: current bars of both classes with their two features."""
    return etl.read_gold(spark, built_warehouse(spark, folder))


# ---------------------------------------------------------------------------
# Ingest
# ---------------------------------------------------------------------------


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line of every listed file, typed with the seven-column schema."""
    t = _tables(spark, folder)
    return landed.scan_bars(t.price_lines(), t.landed_files())


def symbol_from_filename(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker (file name minus its last four characters) and class of each landed file."""
    return landed.file_tags(_tables(spark, folder).landed_files()).select(
        "file_id", "Symbol", "SecurityName"
    )


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Files and CSV files per class folder; an empty class stops the ETL."""
    return landed.audit_sources(_tables(spark, folder).landed_files())


def file_limit(spark: SparkSession, folder: str, max_files: int | None = 40) -> DataFrame:
    """The first ``max_files`` files per folder by name, with their rank."""
    return landed.limit_files(_tables(spark, folder).landed_files(), max_files)


def directory_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """All bars of both folders tagged with ticker, class and landing time."""
    t = _tables(spark, folder)
    landed.require_sources(t.landed_files())
    return landed.tagged_bars(t.price_lines(), t.landed_files())


def raw_to_bronze_ingest(
    spark: SparkSession, folder: str, output: str | None = None, mode: str = "error", max_files: int | None = None
) -> DataFrame:
    """The bronze job; returns the stored rows read back.

    ``output`` is the warehouse folder, by default a new run folder.  ``mode`` says what
    happens if it holds bronze already; ``max_files`` caps the files per class."""
    t = _tables(spark, folder)
    wh = etl.Warehouse(output or new_run_folder(spark, "bronze-job"))
    return etl.ingest_bronze(spark, t.price_lines(), t.landed_files(), wh, mode, max_files)


def parse_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each bar's date text as a UTC calendar date, with its year and month."""
    bars = stored_bars(spark, folder)
    return bars.select(
        "file_id",
        "line_no",
        "Date",
        "parsed_date",
        F.year("parsed_date").alias("year"),
        F.month("parsed_date").alias("month"),
    )


def bronze_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current bronze of the shared warehouse."""
    return stored_current(spark, folder)


def bronze_as_of(spark: SparkSession, folder: str, as_of: str = "2024-07-01 00:00:00") -> DataFrame:
    """Current bronze as it stood at ``as_of``, counting only files landed by then."""
    return upsert.bars_as_of(stored_bars(spark, folder), as_of)


def bar_version_history(spark: SparkSession, folder: str, batches: tuple[str, ...] = ("2024-07-01 00:00:00",)) -> DataFrame:
    """Every version of every bar with its span of validity, delivered in batches that end at these moments."""
    bars = stored_bars(spark, folder)
    run = etl.Warehouse(new_run_folder(spark, "history-job"))
    ends = [utc_timestamp(moment) for moment in batches]
    for start, end in zip([None, *ends], [*ends, None]):
        batch = bars if start is None else bars.where(F.col("landed_at") >= start)
        history.extend_history(spark, run, batch if end is None else batch.where(F.col("landed_at") < end))
    return history.read_history(spark, run)


# ---------------------------------------------------------------------------
# Features and layers
# ---------------------------------------------------------------------------


def vol_moving_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Month-to-date mean volume of every current bar."""
    with_features = feature_ops.add_features(stored_current(spark, folder))
    return with_features.select(
        "file_id", "line_no", "SecurityName", "Symbol", "parsed_date", "vol_moving_avg"
    )


def adj_close_rolling_med(spark: SparkSession, folder: str) -> DataFrame:
    """Two-bar median adjusted close of every current bar."""
    with_features = feature_ops.add_features(stored_current(spark, folder))
    return with_features.select(
        "file_id", "line_no", "SecurityName", "Symbol", "parsed_date", "adj_close_rolling_med"
    )


def bronze_to_silver_features(spark: SparkSession, folder: str, asset_class: str | None = None) -> DataFrame:
    """Silver of both classes, or of one, written by its own run from the shared current bronze."""
    current = stored_current(spark, folder)
    run = etl.Warehouse(new_run_folder(spark, "silver-job"))
    return etl.build_silver(spark, run, classes=[asset_class] if asset_class else None, current=current)


def silver_class_overwrite(
    spark: SparkSession, folder: str, asset_class: str = "ETFS", as_of: str = "2024-07-01 00:00:00"
) -> DataFrame:
    """Silver as it stood at ``as_of``, with one class rewritten from all deliveries since."""
    run = etl.Warehouse(new_run_folder(spark, "silver-class-job"))
    etl.build_silver(spark, run, current=bronze_as_of(spark, folder, as_of))
    return etl.rewrite_silver_class(spark, run, asset_class, stored_current(spark, folder))


def silver_to_gold_union(spark: SparkSession, folder: str, output: str | None = None, mode: str = "error") -> DataFrame:
    """Gold published from silver that the run stored first, in ``output`` or a new run folder."""
    current = stored_current(spark, folder)
    run = etl.Warehouse(output or new_run_folder(spark, "gold-job"))
    etl.build_silver(spark, run, current=current)
    return etl.publish_gold(spark, run, mode)


def etl_raw_to_gold(
    spark: SparkSession, folder: str, output: str | None = None, mode: str = "error", max_files: int | None = None
) -> DataFrame:
    """The whole ETL from the landing tables in ``folder`` to a warehouse in ``output``; returns gold.

    By default the warehouse is a new run folder.  ``mode`` is ``error`` (fail if it is
    built already) or ``overwrite``; ``max_files`` caps the files per class."""
    t = _tables(spark, folder)
    wh = etl.Warehouse(output or new_run_folder(spark, "etl-job"))
    return etl.run_etl(spark, t.price_lines(), t.landed_files(), wh, mode, max_files)


def incremental_feature_refresh(
    spark: SparkSession,
    folder: str,
    batch_start: str = "2024-12-01 00:00:00",
    batch_end: str = "2025-01-01 00:00:00",
) -> DataFrame:
    """Build the warehouse from files landed before ``batch_start``, then
    deliver the files landed in [batch_start, batch_end) as one batch."""
    t = _tables(spark, folder)
    files = t.landed_files()
    start = utc_timestamp(batch_start)
    end = utc_timestamp(batch_end)
    earlier = files.where(F.col("landed_at") < start)
    batch = files.where((F.col("landed_at") >= start) & (F.col("landed_at") < end))
    wh = etl.Warehouse(new_run_folder(spark, "refresh-job"))
    etl.run_etl(spark, t.price_lines(), earlier, wh, mode="error")
    return etl.deliver_batch(spark, t.price_lines(), batch, wh)


def delivery_withdrawal(
    spark: SparkSession, folder: str, from_time: str = "2024-08-01 00:00:00", to_time: str = "2024-09-01 00:00:00"
) -> DataFrame:
    """Gold after the files landed in [from_time, to_time) are taken back out of a warehouse of all deliveries."""
    files = _tables(spark, folder).landed_files()
    run = new_run_folder(spark, "withdrawal-job")
    etl_raw_to_gold(spark, folder, run)
    faulty = files.where((F.col("landed_at") >= utc_timestamp(from_time)) & (F.col("landed_at") < utc_timestamp(to_time)))
    return etl.withdraw_files(spark, etl.Warehouse(run), faulty)


# ---------------------------------------------------------------------------
# Volume model
# ---------------------------------------------------------------------------


def trained_warehouse(spark: SparkSession, folder: str) -> etl.Warehouse:
    """The warehouse of ``folder`` with gold built and the forest saved."""
    wh = built_warehouse(spark, folder)
    with _BUILD_LOCK:
        if not training.model_exists(spark, wh.model):
            training.fit_and_save(spark, etl.read_gold(spark, wh), wh.model)
    return wh


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Gold rows with no null or NaN outside the date."""
    return forest.complete_rows(stored_gold(spark, folder))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Complete gold rows with their hash-chosen train or test side."""
    split = training.split_rows(stored_gold(spark, folder))
    training.check_sides(split)
    return split


def forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the forest in its own run folder; one row describing it."""
    gold = stored_gold(spark, folder)
    run = etl.Warehouse(new_run_folder(spark, "fit-job"))
    _, summary = training.fit_and_save(spark, gold, run.model)
    return spark.createDataFrame(
        [summary],
        "num_trees int, features array<string>, label string, train_rows bigint, "
        "max_depth int, max_bins int, total_nodes bigint",
    )


def forest_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Actual and predicted volume of every test row, by the shared model."""
    wh = trained_warehouse(spark, folder)
    model = training.load_or_fit(spark, wh)
    return forest.actual_vs_predicted(model, training.holdout_rows(etl.read_gold(spark, wh)))


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """MAE and MSE of the shared model on the test rows; also written as the log line."""
    return training.regression_report(spark, trained_warehouse(spark, folder))


def volume_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """The training job on the shared gold, saving its outputs in its own run folder."""
    run = etl.Warehouse(new_run_folder(spark, "training-job"))
    return training.train_and_evaluate(spark, run, gold=stored_gold(spark, folder))


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    gold = stored_gold(spark, folder)
    run = etl.Warehouse(new_run_folder(spark, "roundtrip-job"))
    model, _ = training.fit_and_save(spark, gold, run.model)
    model.write().overwrite().save(run.model)
    reloaded = training.PipelineModel.load(run.model)
    test = training.holdout_rows(gold)
    first = forest.score(model, test, "predicted_original")
    both = forest.score(reloaded, first, "predicted_reloaded")
    return both.select(*forest.BAR_KEY, "Volume", "predicted_original", "predicted_reloaded")


def mean_predictor_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of always predicting the training mean volume."""
    return training.mean_baseline(spark, stored_gold(spark, folder))


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the forest's impurity decrease per feature."""
    return training.importance(spark, trained_warehouse(spark, folder))


def hyperparameter_search(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated MAE over the depth and bins grid, with the chosen pair."""
    return training.grid_search(spark, stored_gold(spark, folder))


def time_based_backtest(spark: SparkSession, folder: str, cutoff: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Train before ``cutoff``, test from it on: errors next to the mean baseline."""
    return training.time_backtest(spark, stored_gold(spark, folder), cutoff)


def walk_forward_backtest(
    spark: SparkSession,
    folder: str,
    first_month: dt.date = dt.date(2024, 1, 1),
    last_month: dt.date = dt.date(2024, 12, 1),
) -> DataFrame:
    """Month-by-month retraining on all earlier bars, tested on each month of the span."""
    return training.walk_forward(spark, stored_gold(spark, folder), first_month, last_month)


def score_gold_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete gold bar scored by the shared model, also stored as a table."""
    wh = trained_warehouse(spark, folder)
    model = training.load_or_fit(spark, wh)
    rows = forest.complete_rows(etl.read_gold(spark, wh)).select(
        *forest.BAR_KEY, *schemas.FEATURES, schemas.LABEL
    )
    scored = forest.score(model, rows)
    path = new_run_folder(spark, "scored-bars")
    scored.write.parquet(path)
    return spark.read.parquet(path)


def error_by_class_month(spark: SparkSession, folder: str) -> DataFrame:
    """Test error per class and calendar month."""
    pairs = forest_predict(spark, folder)
    diff = F.col("Actual") - F.col("Predicted")
    return pairs.groupBy(
        "SecurityName", F.year("Date").alias("year"), F.month("Date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(diff)).alias("mean_absolute_error"),
        F.avg(diff * diff).alias("mean_squared_error"),
    )


def next_day_volume_forecast(spark: SparkSession, folder: str, cutoff: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Forecasts of each ticker's next trading day, by a forest taught with the days before ``cutoff``."""
    featured = feature_ops.add_features(stored_current(spark, folder))
    return forecast.forecast_next_day(spark, featured, new_run_folder(spark, "forecast-job"), cutoff)


def ticker_volume_models(spark: SparkSession, folder: str, cutoff: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Each ticker's own next-day volume model against the shared one, and the better one's latest forecast."""
    featured = feature_ops.add_features(stored_current(spark, folder))
    return ticker_models.compare_ticker_models(spark, featured, new_run_folder(spark, "ticker-models"), cutoff)


def model_promotion(spark: SparkSession, folder: str, as_of: str = "2024-07-01 00:00:00") -> DataFrame:
    """The forest of gold as it stood at ``as_of``, in service, against one retrained on current gold."""
    service = new_run_folder(spark, "service")
    try:
        serving.start_service(spark, service, rollups.gold_from_bars(bronze_as_of(spark, folder, as_of)))
    except training.EmptySplitError:  # gold was too small then, so nothing is in service yet
        pass
    return serving.promote(spark, service, stored_gold(spark, folder))


def volume_prediction_ranges(spark: SparkSession, folder: str, coverage: float = 0.9) -> DataFrame:
    """Actual and predicted volume of every test row, with the range that holds the volume with probability ``coverage``."""
    wh = trained_warehouse(spark, folder)
    gold = etl.read_gold(spark, wh)
    run = new_run_folder(spark, "range-job")
    ranges.fit_ranges(spark, training.training_rows(gold), run)
    scored = forest.score(training.load_or_fit(spark, wh), training.holdout_rows(gold))
    found = ranges.add_ranges(spark, scored, run, coverage)
    return found.select(*forest.BAR_KEY, F.col(schemas.LABEL).alias("Actual"), "Predicted", "low", "high")


def point_in_time_training_set(
    spark: SparkSession, folder: str, first: dt.date = dt.date(2024, 1, 1), last: dt.date = dt.date(2024, 12, 31)
) -> DataFrame:
    """Each ticker's features as known on every day of a span, with the volume that followed."""
    versions = history.bar_versions(stored_bars(spark, folder))
    return point_in_time.training_set(versions, stored_current(spark, folder), first, last)


def label_leak_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How often the volume feature already equals the label, per class and side."""
    gold = stored_gold(spark, folder)
    month_key = ["SecurityName", "Symbol", "year", "month"]
    firsts = (
        gold.where(F.col("Date").isNotNull())
        .groupBy("SecurityName", "Symbol", F.year("Date").alias("year"), F.month("Date").alias("month"))
        .agg(F.min("Date").alias("_first"))
    )
    split = training.split_rows(gold).withColumn("year", F.year("Date")).withColumn("month", F.month("Date"))
    flagged = split.join(firsts, month_key, "left")
    return flagged.groupBy("SecurityName", "split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("Date") == F.col("_first")).alias("month_first_rows"),
        F.count_if(F.col("vol_moving_avg") == F.round(F.col("Volume"), 1)).alias("equal_rows"),
    ).withColumn("leak_share", F.col("equal_rows") / F.col("rows"))


# ---------------------------------------------------------------------------
# Scoring requests
# ---------------------------------------------------------------------------


def parse_json_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded JSON requests: the two features or a rejection code."""
    return request_ops.parse_json_requests(_tables(spark, folder).scoring_requests())


def parse_form_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded form requests: field texts, the two features or a rejection code."""
    return request_ops.parse_form_requests(_tables(spark, folder).scoring_requests())


def score_json_requests(spark: SparkSession, folder: str) -> DataFrame:
    """JSON requests scored by the shared model; rejected ones keep their code."""
    model = training.load_or_fit(spark, built_warehouse(spark, folder))
    return request_ops.score_json_requests(model, _tables(spark, folder).scoring_requests())


def score_form_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Form requests scored by the shared model, truncated to whole volumes."""
    model = training.load_or_fit(spark, built_warehouse(spark, folder))
    return request_ops.score_form_requests(model, _tables(spark, folder).scoring_requests())


def request_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per day and route, split into valid ones and each rejection."""
    return request_ops.error_summary(_tables(spark, folder).scoring_requests())


def request_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per request id: attempts, first and last receipt, distinct bodies."""
    return request_ops.dedup_requests(_tables(spark, folder).scoring_requests())


def request_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate daily p50, p95 and p99 latency per route."""
    return request_ops.latency_quantiles(_tables(spark, folder).scoring_requests())


def late_request_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: rows without a client time and rows received over an hour late."""
    return request_ops.late_requests(_tables(spark, folder).scoring_requests())


def out_of_range_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly share of valid requests outside the training feature range."""
    train = training.training_rows(stored_gold(spark, folder))
    bounds = train.agg(
        F.min("vol_moving_avg").alias("ma_min"),
        F.max("vol_moving_avg").alias("ma_max"),
        F.min("adj_close_rolling_med").alias("rm_min"),
        F.max("adj_close_rolling_med").alias("rm_max"),
    ).first()
    return request_ops.out_of_range(_tables(spark, folder).scoring_requests(), bounds.asDict())


# ---------------------------------------------------------------------------
# Audits and reports
# ---------------------------------------------------------------------------


def line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that did not parse cleanly, with their first reason."""
    return etl.read_quarantine(spark, built_warehouse(spark, folder))


def file_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: lines, bars, defects, header check and date span."""
    t = _tables(spark, folder)
    wh = built_warehouse(spark, folder)
    return audits.file_quality(
        t.price_lines(), t.landed_files(), etl.read_bronze(spark, wh), etl.read_quarantine(spark, wh)
    )


def duplicate_date_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker dates carried by several bars, and whether the copies agree."""
    return audits.duplicate_dates(stored_bars(spark, folder))


def restated_adj_close_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker dates whose adjusted close differs between deliveries."""
    return audits.restated_adj_close(stored_bars(spark, folder), stored_current(spark, folder))


def adj_close_rebase(spark: SparkSession, folder: str) -> DataFrame:
    """Current bars with the adjusted closes of all deliveries on one basis."""
    return rebase.rebase_closes(stored_bars(spark, folder), stored_current(spark, folder))


def comoving_tickers(
    spark: SparkSession, folder: str, start: dt.date = dt.date(2023, 1, 1), end: dt.date = dt.date(2023, 12, 31)
) -> DataFrame:
    """For each ticker the ten others whose daily returns from ``start`` to ``end`` follow its own most closely."""
    return comovement.top_peers(comovement.daily_returns(adj_close_rebase(spark, folder), start, end))


def calendar_gap_report(spark: SparkSession, folder: str, min_gap_days: int = 7) -> DataFrame:
    """Holes longer than ``min_gap_days`` in each ticker's trading dates."""
    return audits.calendar_gaps(stored_current(spark, folder), min_gap_days)


def volume_spike_report(spark: SparkSession, folder: str) -> DataFrame:
    """Days whose volume is over 1,000 times the previous trading day's."""
    return audits.volume_spikes(stored_current(spark, folder))


def price_sanity_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Current bars that break bar rules, with every rule broken."""
    return audits.sanity_violations(stored_current(spark, folder))


def symbol_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker and class: files, raw and current bars, dates and missing volumes."""
    t = _tables(spark, folder)
    return audits.symbol_coverage(t.landed_files(), stored_bars(spark, folder), stored_current(spark, folder))


def cross_class_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers delivered both as ETF and as stock."""
    return audits.cross_class(_tables(spark, folder).landed_files(), stored_current(spark, folder))


def late_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: bars restating earlier-delivered dates and its delivery lag."""
    return audits.late_deliveries(stored_bars(spark, folder))


def corporate_action_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Dividend and split dates inferred from the adjusted-to-raw close ratio."""
    return audits.corporate_actions(stored_bars(spark, folder))


def deliveries_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily landing volume per folder: files, lines, bars and tickers."""
    t = _tables(spark, folder)
    return audits.deliveries_per_day(t.price_lines(), t.landed_files())


def approx_distinct_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Files per landing day and folder, next to an estimate of distinct tickers."""
    return audits.approx_tickers_per_day(_tables(spark, folder).landed_files())


def new_tickers_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers landing for the first time, per class and month."""
    return audits.new_tickers(_tables(spark, folder).landed_files())


def gold_change_log(
    spark: SparkSession,
    folder: str,
    t1: str = "2024-07-01 00:00:00",
    t2: str = "2025-01-01 00:00:00",
) -> DataFrame:
    """Gold rows whose count differs between gold as of ``t1`` and as of ``t2``."""
    return rollups.gold_changes(stored_bars(spark, folder), t1, t2)


def monthly_volume_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly tickers, bars, total and largest volume per class."""
    return rollups.monthly_volume(stored_gold(spark, folder))


def top_volume_days(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` highest-volume bars per class and month."""
    return rollups.top_volume_days(stored_gold(spark, folder), k)


def approx_volume_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate volume percentiles per class."""
    return rollups.volume_quantiles(stored_gold(spark, folder))


def month_end_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker and month: trading days, bars, volume and final features."""
    return rollups.month_end(feature_ops.add_features(stored_current(spark, folder)))


def latest_features_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker's latest feature pair, ready to send for scoring."""
    return rollups.latest_features(feature_ops.add_features(stored_current(spark, folder)))


# ---------------------------------------------------------------------------
# Streams
# ---------------------------------------------------------------------------


def streaming_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files merged into current bronze by a checkpointed stream."""
    t = _tables(spark, folder)
    run = new_run_folder(spark, "file-stream")
    wh = etl.Warehouse(f"{run}/warehouse")
    deliveries.ingest_stream(spark, t.path("landed_files"), t.price_lines(), wh, f"{run}/checkpoint")
    return etl.read_current(spark, wh)


def streaming_bar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files merged through to gold by a checkpointed stream."""
    t = _tables(spark, folder)
    run = new_run_folder(spark, "feature-stream")
    wh = etl.Warehouse(f"{run}/warehouse")
    deliveries.ingest_stream(
        spark, t.path("landed_files"), t.price_lines(), wh, f"{run}/checkpoint", refresh_features=True
    )
    return etl.read_gold(spark, wh)


def score_request_stream(spark: SparkSession, folder: str) -> DataFrame:
    """JSON requests scored by a checkpointed stream into an append-only table."""
    wh = trained_warehouse(spark, folder)
    run = new_run_folder(spark, "scoring-stream")
    query = stream_requests.start_scoring_stream(
        spark, _tables(spark, folder).path("scoring_requests"), wh.model, f"{run}/out", f"{run}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.parquet(f"{run}/out").select(
        "request_id", "received_at", "moving_average", "rolling_median", "prediction", "error"
    )


def request_stream_dedup(spark: SparkSession, folder: str, max_delay: dt.timedelta | None = None) -> DataFrame:
    """Requests left after dropping retries within ten minutes, by a stream."""
    run = new_run_folder(spark, "dedup-stream")
    query = stream_requests.start_dedup_stream(
        spark,
        _tables(spark, folder).path("scoring_requests"),
        f"{run}/out",
        f"{run}/checkpoint",
        max_delay=max_delay,
    )
    query.awaitTermination()
    return stream_requests.kept_requests(spark, f"{run}/out")


def request_rate_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per route in five-minute windows of send time, by a stream."""
    run = new_run_folder(spark, "rate-stream")
    query = stream_requests.start_rate_stream(
        spark, _tables(spark, folder).path("scoring_requests"), f"{run}/out", f"{run}/checkpoint"
    )
    query.awaitTermination()
    return stream_requests.window_counts(spark, f"{run}/out")

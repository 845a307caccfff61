"""The bar warehouse jobs: raw lines -> bronze -> current bronze -> silver -> gold.

Layout below one warehouse root (every table is Parquet):

* ``deliveries``  every parsed line of every ingested file, tagged with ticker,
                  class and landing time, plus its parsed date.  Append-only: the
                  delivery log, which all later steps and reports read.
* ``bronze``      the same bars, partitioned by SecurityName and Symbol for whoever
                  looks up single tickers.  Batches are added to it once it exists.
* ``current``     current bronze: per (class, ticker, date) the bars of the latest
                  landed file.
* ``quarantine``  lines that did not parse cleanly, with the first reason.
* ``silver``      current bars with the two month-bounded features, one folder per class.
* ``gold``        both classes of silver in one table, for model training.

``current``, ``silver`` and ``gold`` are partitioned by SecurityName and the month of
the bar's date.  Neither a bar's merge nor its features reach beyond its month, so a
delivery rewrites only the months that it carries (dynamic partition overwrite), and
the number of folders follows the calendar.  Writes go through a ``rebalance`` hint so
adaptive execution splits a large month over several tasks.

Files can be withdrawn (``withdraw_files``).  Their bars leave current, silver and gold;
the delivery log keeps them, but its readers leave them out.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge import schemas
from barforge.operators.audits import diagnose_lines
from barforge.operators.features import GROUP, add_features
from barforge.operators.upsert import KEY, current_bars
from barforge.session import new_run_folder
from barforge.sources.landed import (
    file_tags,
    limit_files,
    require_sources,
)
from barforge.storage import path_exists, remove_folder

TICKER = ["SecurityName", "Symbol"]

#: Partition folders of current, silver and gold; the month of undated bars is 0.
PART = ["SecurityName", "year_month"]

#: Bronze as stored: the bronze columns plus the parsed date.
STORED_BRONZE = schemas.CURRENT


@dataclass(frozen=True)
class Warehouse:
    """Paths of the warehouse tables below one root folder.

    Gold, the model and the logs may be given locations of their own."""

    root: str
    gold_at: str | None = None
    model_at: str | None = None
    logs_at: str | None = None

    def _p(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def deliveries(self) -> str:
        return self._p("deliveries")

    @property
    def bronze(self) -> str:
        return self._p("bronze")

    @property
    def current(self) -> str:
        return self._p("current")

    @property
    def quarantine(self) -> str:
        return self._p("quarantine")

    @property
    def silver(self) -> str:
        return self._p("silver")

    @property
    def gold(self) -> str:
        return self.gold_at or self._p("gold")

    @property
    def model(self) -> str:
        return self.model_at or self._p("model")

    @property
    def metrics_log(self) -> str:
        return f"{self.logs_at or self._p('logs')}/error_logs"

    @property
    def predictions_csv(self) -> str:
        return f"{self.logs_at or self._p('logs')}/test_predictions"

    @property
    def file_log(self) -> str:
        return self._p("file_log")

    @property
    def awaited_files(self) -> str:
        return self._p("awaited_files")

    @property
    def file_starts(self) -> str:
        return self._p("file_starts")

    @property
    def withdrawn_files(self) -> str:
        return self._p("withdrawn_files")

    @property
    def history(self) -> str:
        return self._p("history")


def _partition_safe(df: DataFrame) -> DataFrame:
    """Restore values that a partition folder cannot hold: an empty ticker is
    stored as the default partition and reads back as null."""
    return df.withColumn("Symbol", F.coalesce(F.col("Symbol"), F.lit(""))).withColumn(
        "SecurityName", F.coalesce(F.col("SecurityName"), F.lit(""))
    )


def read_partitioned(spark: SparkSession, path: str, schema, columns: list[str]) -> DataFrame:
    """Read a ticker-partitioned table with its declared schema, so partition
    values stay text (``0001234`` keeps its zeros), in the declared column order."""
    return _partition_safe(spark.read.schema(schema).parquet(path)).select(*columns)


def without_withdrawn(spark: SparkSession, wh: Warehouse, rows: DataFrame) -> DataFrame:
    """``rows`` (with file_id) that belong to no withdrawn file."""
    if not path_exists(spark, wh.withdrawn_files):
        return rows
    return rows.join(spark.read.schema("file_id bigint").parquet(wh.withdrawn_files).distinct(), "file_id", "left_anti")


def read_bronze(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Every delivered bar.  The delivery log has few files however many tickers there are."""
    bars = spark.read.schema(STORED_BRONZE).parquet(wh.deliveries)
    return without_withdrawn(spark, wh, bars).select(*schemas.CURRENT_COLUMNS)


def read_bronze_by_ticker(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The bronze table partitioned by class and ticker, which lists a folder for every ticker."""
    bars = read_partitioned(spark, wh.bronze, STORED_BRONZE, schemas.CURRENT_COLUMNS)
    return without_withdrawn(spark, wh, bars).select(*schemas.CURRENT_COLUMNS)


def read_current(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_partitioned(spark, wh.current, schemas.CURRENT, schemas.CURRENT_COLUMNS)


def read_silver(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_partitioned(spark, wh.silver, schemas.GOLD, schemas.GOLD_COLUMNS)


def read_gold(spark: SparkSession, wh: Warehouse) -> DataFrame:
    if not path_exists(spark, wh.gold):
        raise FileNotFoundError(f"no gold table at {wh.gold}")
    return read_partitioned(spark, wh.gold, schemas.GOLD, schemas.GOLD_COLUMNS)


def _write_partitioned(df: DataFrame, path: str, mode: str, columns: list[str] = TICKER, dynamic: bool = False) -> None:
    writer = (
        df.hint("rebalance", *columns)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .partitionBy(*columns)
    )
    writer.parquet(path)


def _with_month(df: DataFrame) -> DataFrame:
    """``df`` with the month (as yyyymm) that holds each bar."""
    date = "parsed_date" if "parsed_date" in df.columns else "Date"
    return df.withColumn("year_month", F.coalesce(F.year(date) * 100 + F.month(date), F.lit(0)))


def parts_of(df: DataFrame) -> list[tuple[str, int]]:
    """The partitions (class, month) that hold the bars of ``df``: as many as the calendar has months."""
    return sorted(tuple(row) for row in _with_month(df).select(*PART).distinct().collect())


def read_parts(spark: SparkSession, path: str, schema, parts: list[tuple[str, int]]) -> DataFrame:
    """All rows of some partitions of a table of bars, in the schema's columns; none if there is no table."""
    if not path_exists(spark, path) or not parts:
        return spark.createDataFrame([], schema)
    wanted = F.lit(False)
    for label in {label for label, _ in parts}:
        months = [month for other, month in parts if other == label]
        wanted |= (F.coalesce("SecurityName", F.lit("")) == F.lit(label)) & F.col("year_month").isin(months)
    stored = spark.read.schema(schema).parquet(path)
    return _partition_safe(stored.where(wanted)).select(*schema.names)


def write_layer(df: DataFrame, path: str) -> None:
    """Replace a whole table of bars."""
    _write_partitioned(_with_month(df), path, "overwrite", PART)


def write_parts(df: DataFrame, path: str, parts: list[tuple[str, int]]) -> None:
    """Replace some partitions of a table of bars by the rows of ``df``, which lie in them.

    ``df`` may read these partitions."""
    spark = df.sparkSession
    if not path_exists(spark, path):
        _write_partitioned(_with_month(df), path, "overwrite", PART, dynamic=True)
        return
    # The new rows are complete before the old ones go.
    scratch = new_run_folder(spark, "new-parts")
    df.write.parquet(scratch)
    df = spark.read.schema(df.schema).parquet(scratch)
    _write_partitioned(_with_month(df), path, "overwrite", PART, dynamic=True)
    # A partition that has no rows any more is not part of that write.
    escape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    for label, month in sorted(set(parts) - set(parts_of(df))):
        folder = f"{path}/SecurityName={escape(label)}/year_month={month}"
        if path_exists(spark, folder):
            df.limit(0).drop(*PART).write.mode("overwrite").parquet(folder)
    remove_folder(spark, scratch)


def select_files(landed_files: DataFrame, max_files: int | None) -> DataFrame:
    """The files an ingest reads: all of them, or the first ``max_files`` per folder."""
    if max_files is None:
        return landed_files
    chosen = limit_files(landed_files, max_files).select("file_id")
    return landed_files.join(chosen, "file_id", "left_semi")


def ingest_deliveries(
    spark: SparkSession,
    price_lines: DataFrame,
    landed_files: DataFrame,
    wh: Warehouse,
    mode: str = "error",
    max_files: int | None = None,
) -> None:
    """Audit the sources and parse every listed file's lines in one pass into the
    delivery log and the quarantine.

    Raises before writing when a class folder holds no files.  ``mode`` is
    ``error`` (fail if the log exists) or ``overwrite``.
    """
    if mode not in ("error", "overwrite"):
        raise ValueError("mode must be 'error' or 'overwrite'")
    landed_files = without_withdrawn(spark, wh, landed_files)
    require_sources(landed_files)
    files = select_files(landed_files, max_files)
    # One parse feeds both: the log keeps the reason and the text of lines for the quarantine.
    text = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    diagnose_lines(price_lines, files).select(*schemas.CURRENT_COLUMNS, "reason", text).write.mode(mode).parquet(wh.deliveries)
    parsed = spark.read.schema("file_id bigint, line_no int, line string, reason string").parquet(wh.deliveries)
    _write_quarantine(parsed, wh, mode)
    file_tags(files).select("file_id", *TICKER, "landed_at").write.mode(mode).parquet(wh.file_log)


def ingest_bronze(
    spark: SparkSession,
    price_lines: DataFrame,
    landed_files: DataFrame,
    wh: Warehouse,
    mode: str = "error",
    max_files: int | None = None,
) -> DataFrame:
    """Bronze job: ``ingest_deliveries``, then bronze partitioned by class and ticker.

    Returns the stored rows read back with the declared bronze schema.
    """
    _write_bronze(spark, price_lines, landed_files, wh, mode, max_files)
    return read_bronze_by_ticker(spark, wh).select(*schemas.BRONZE_COLUMNS)


def _write_bronze(
    spark: SparkSession, price_lines: DataFrame, landed_files: DataFrame, wh: Warehouse, mode: str, max_files: int | None
) -> None:
    ingest_deliveries(spark, price_lines, landed_files, wh, mode, max_files)
    _write_partitioned(read_bronze(spark, wh), wh.bronze, mode)


def _write_quarantine(diagnosed: DataFrame, wh: Warehouse, mode: str) -> None:
    bad = diagnosed.where(F.col("reason").isNotNull()).select("file_id", "line_no", "line", "reason")
    bad.write.mode(mode).partitionBy("reason").parquet(wh.quarantine)


def append_quarantine(spark: SparkSession, diagnosed: DataFrame, wh: Warehouse) -> None:
    """Add a batch's lines that did not parse cleanly; lines stored before are not repeated."""
    if path_exists(spark, wh.quarantine):
        stored = read_quarantine(spark, wh).select("file_id", "line_no")
        diagnosed = diagnosed.join(stored, ["file_id", "line_no"], "left_anti")
    _write_quarantine(diagnosed, wh, "append")


def read_quarantine(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return spark.read.schema(
        "file_id bigint, line_no int, line string, reason string"
    ).parquet(wh.quarantine).select("file_id", "line_no", "line", "reason")


def rebuild_current(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Recompute current bronze from the whole delivery log and store it."""
    write_layer(current_bars(read_bronze(spark, wh)), wh.current)
    return read_current(spark, wh)


def _silver_rows(current: DataFrame) -> DataFrame:
    with_features = add_features(current)
    return with_features.select(
        F.col("parsed_date").alias("Date"), *schemas.GOLD_COLUMNS[1:]
    )


def build_silver(
    spark: SparkSession,
    wh: Warehouse,
    classes: list[str] | None = None,
    current: DataFrame | None = None,
) -> DataFrame:
    """Silver job: add both features to current bronze and overwrite one
    feature table per asset class; other classes' folders are left untouched.

    ``current`` defaults to the warehouse's own current bronze."""
    wanted = classes or schemas.ASSET_CLASSES
    source = current if current is not None else read_current(spark, wh)
    if sorted(wanted) == sorted(schemas.ASSET_CLASSES):
        # Every class: one pass over current bronze replaces the whole table.
        write_layer(_silver_rows(source), wh.silver)
    else:
        for label in wanted:
            # The class is a key of every feature window, so this filter reaches
            # the scan of current bronze; only this class's folder is replaced.
            part = _silver_rows(source.where(F.col("SecurityName") == F.lit(label))).drop("SecurityName")
            (
                _with_month(part).hint("rebalance", "year_month")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "static")
                .partitionBy("year_month")
                .parquet(f"{wh.silver}/SecurityName={label}")
            )
    return read_silver(spark, wh).where(F.col("SecurityName").isin(wanted))


def _stored_files(spark: SparkSession, folder: str) -> tuple:
    """Number of data files below ``folder`` and a fingerprint of their names and contents."""
    if not path_exists(spark, folder):
        return (0, None)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    return tuple(files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "content"))).first())


def rewrite_silver_class(spark: SparkSession, wh: Warehouse, label: str, current: DataFrame) -> DataFrame:
    """Rewrite one asset class of silver from ``current`` and return the whole table.

    Raises if a stored file of another class changed in name or content."""
    others = [f"{wh.silver}/SecurityName={c}" for c in schemas.ASSET_CLASSES if c != label]
    before = [_stored_files(spark, folder) for folder in others]
    build_silver(spark, wh, classes=[label], current=current)
    if [_stored_files(spark, folder) for folder in others] != before:
        raise RuntimeError(f"files of another class changed while {label} was rewritten in {wh.silver}")
    return read_silver(spark, wh)


def publish_gold(spark: SparkSession, wh: Warehouse, mode: str = "error") -> DataFrame:
    """Gold job: union the stored silver of both classes (repeats kept) into gold."""
    if mode not in ("error", "overwrite"):
        raise ValueError("mode must be 'error' or 'overwrite'")
    if mode == "error" and path_exists(spark, wh.gold):
        raise FileExistsError(f"gold already exists at {wh.gold}")
    silver = read_silver(spark, wh)
    by_class = [silver.where(F.col("SecurityName") == F.lit(c)) for c in schemas.ASSET_CLASSES]
    others = silver.where(~F.col("SecurityName").isin(schemas.ASSET_CLASSES))
    gold = by_class[0]
    for part in [*by_class[1:], others]:
        gold = gold.unionByName(part)
    # Silver's files hold one month each, so gold's months need no other shuffle.
    _with_month(gold).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*PART).parquet(wh.gold)
    return read_gold(spark, wh)


def run_etl(
    spark: SparkSession,
    price_lines: DataFrame,
    landed_files: DataFrame,
    wh: Warehouse,
    mode: str = "error",
    max_files: int | None = None,
) -> DataFrame:
    """The whole ETL: source audit, bronze ingest, merge into current bronze,
    silver per class and gold.  Returns the gold rows."""
    # Later steps read the delivery log, so the folder of every ticker is not listed here.
    _write_bronze(spark, price_lines, landed_files, wh, mode, max_files)
    return build_layers(spark, wh, mode)


def build_layers(spark: SparkSession, wh: Warehouse, mode: str = "error") -> DataFrame:
    """Current bronze, silver and gold from the delivery log.  Returns the gold rows."""
    rebuild_current(spark, wh)
    build_silver(spark, wh)
    return publish_gold(spark, wh, mode=mode)


# ---------------------------------------------------------------------------
# Incremental deliveries
# ---------------------------------------------------------------------------


def merge_delivery(
    spark: SparkSession, wh: Warehouse, new_bars: DataFrame
) -> DataFrame:
    """Merge a batch of parsed bars (bronze columns plus parsed_date) into the
    delivery log and current bronze.

    Files already in the log are skipped, so rerunning a batch changes nothing;
    current bronze is recomputed for the months that the batch touches, from their
    existing current rows plus the new bars, and replaced month by month.  The
    outcome does not depend on batch sizes or order.  Returns the batch bars
    that were new to the log.  ``new_bars`` are read several times, so they should be
    stored or checkpointed.
    """
    new_bars = without_withdrawn(spark, wh, new_bars).select(*schemas.CURRENT_COLUMNS)
    batch_files = new_bars.select("file_id", *TICKER, "landed_at").distinct()
    # The file log holds one row per merged file, so finding the batch's files
    # that were merged before never scans a hot ticker's whole history.
    if path_exists(spark, wh.file_log):
        done = spark.read.schema("file_id bigint").parquet(wh.file_log)
        todo = batch_files.join(done, "file_id", "left_anti")
    else:
        todo = batch_files
    todo = todo.checkpoint(eager=True)
    suspects = _started_before(spark, wh, todo)
    # Mark the files as started, append their bars, then log them as merged: a
    # batch that stops between the writes is recognised on its rerun.
    todo.write.mode("append").parquet(wh.file_starts)
    if path_exists(spark, wh.bronze):
        _write_partitioned(_not_appended(new_bars, todo, suspects, lambda: read_bronze_by_ticker(spark, wh)), wh.bronze, "append")
    logged = path_exists(spark, wh.deliveries)
    fresh = _not_appended(new_bars, todo, suspects if logged else None, lambda: read_bronze(spark, wh))
    fresh.write.mode("append").parquet(wh.deliveries)
    todo.write.mode("append").parquet(wh.file_log)

    parts = parts_of(new_bars)
    candidates = read_parts(spark, wh.current, schemas.CURRENT, parts).unionByName(new_bars)
    write_parts(current_bars(candidates.dropDuplicates(["file_id", "line_no"])), wh.current, parts)
    return fresh


def _started_before(spark: SparkSession, wh: Warehouse, todo: DataFrame) -> DataFrame | None:
    """Files of ``todo`` that an earlier attempt started but did not log as merged, if any.

    Normally there are none and this is one small join of two file lists."""
    if path_exists(spark, wh.file_starts):
        started = spark.read.schema("file_id bigint").parquet(wh.file_starts)
        suspects = todo.join(started, "file_id", "left_semi")
    elif not path_exists(spark, wh.file_log):
        suspects = todo
    else:
        return None
    suspects = suspects.checkpoint(eager=True)
    return None if suspects.isEmpty() else suspects


def _not_appended(bars: DataFrame, todo: DataFrame, suspects: DataFrame | None, stored: Callable[[], DataFrame]) -> DataFrame:
    """Bars of the files of ``todo`` that the ``stored`` table does not hold yet.

    Only suspects are looked up there.  An append is one job, so a file's bars are either all there or none."""
    if suspects is not None:
        held = stored().join(suspects.select(*TICKER).distinct(), TICKER, "left_semi").select("file_id")
        todo = todo.join(held.join(suspects.select("file_id"), "file_id", "left_semi").distinct().checkpoint(eager=True), "file_id", "left_anti")
    return bars.join(todo.select("file_id"), "file_id", "left_semi")


def touched_groups(bars: DataFrame) -> DataFrame:
    """Feature groups a batch touches: (class, ticker, year, month) of its dated
    bars, and the undated group (null year and month) of tickers with undated bars."""
    return (
        bars.select(
            "SecurityName",
            "Symbol",
            F.year("parsed_date").alias("year"),
            F.month("parsed_date").alias("month"),
        )
        .distinct()
    )


def refresh_features(
    spark: SparkSession, wh: Warehouse, batch_bars: DataFrame, current: DataFrame | None = None
) -> DataFrame:
    """Recompute features only for the groups ``batch_bars`` touched and replace
    their months in silver and gold.  Returns the gold rows of the touched groups.
    Rerunning with the same batch changes nothing.

    ``current`` holds the current bars of the touched months, by default those stored."""
    groups = touched_groups(batch_bars).checkpoint(eager=True)
    parts = parts_of(batch_bars)
    if current is None:
        current = read_parts(spark, wh.current, schemas.CURRENT, parts)
    current = current.withColumn("year", F.year("parsed_date")).withColumn("month", F.month("parsed_date"))
    in_group = [current[c].eqNullSafe(groups[c]) for c in GROUP]
    refreshed = _silver_rows(current.join(groups, in_group, "left_semi").drop("year", "month"))

    old = read_parts(spark, wh.silver, schemas.GOLD, parts)
    old = old.withColumn("year", F.year("Date")).withColumn("month", F.month("Date"))
    untouched = old.join(groups, [old[c].eqNullSafe(groups[c]) for c in GROUP], "left_anti").drop("year", "month")
    write_parts(untouched.unionByName(refreshed), wh.silver, parts)
    write_parts(read_parts(spark, wh.silver, schemas.GOLD, parts), wh.gold, parts)
    return refreshed


def withdraw_files(spark: SparkSession, wh: Warehouse, files: DataFrame) -> DataFrame:
    """Take the bars of ``files`` (file_id) back out of the warehouse; returns gold afterwards.

    A date whose bars came from a withdrawn file gets those of the latest remaining file
    that carries it, or none.  The files are recorded, so no later run ingests them
    again.  Withdrawing files twice, or files that were never delivered, changes nothing.
    """
    files.select("file_id").distinct().write.mode("append").parquet(wh.withdrawn_files)
    gone = spark.read.schema("file_id bigint").parquet(wh.withdrawn_files).distinct()
    lost = read_current(spark, wh).join(gone, "file_id", "left_semi").checkpoint(eager=True)
    parts = parts_of(lost)
    if parts:
        kept = read_parts(spark, wh.current, schemas.CURRENT, parts).join(gone, "file_id", "left_anti")
        dates = lost.where("parsed_date is not null").select(*KEY).distinct()
        replaced = current_bars(read_bronze(spark, wh).join(dates, KEY, "left_semi"))
        merged = kept.select(*schemas.CURRENT_COLUMNS).unionByName(replaced).checkpoint(eager=True)
        # Current comes last: until then, a withdrawal that stopped half-way finds its bars again.
        refresh_features(spark, wh, lost, merged)
        write_parts(merged, wh.current, parts)
    return read_gold(spark, wh)


def deliver_batch(
    spark: SparkSession,
    price_lines: DataFrame,
    batch_files: DataFrame,
    wh: Warehouse,
) -> DataFrame:
    """Ingest one delivery batch end to end: parse its files, merge them into
    bronze and current bronze, and refresh the touched feature groups in silver
    and gold.  Returns the refreshed gold rows."""
    diagnosed = diagnose_lines(price_lines, batch_files).checkpoint(eager=True)
    append_quarantine(spark, diagnosed, wh)
    bars = diagnosed.select(*schemas.CURRENT_COLUMNS)
    merge_delivery(spark, wh, bars)
    return refresh_features(spark, wh, bars)

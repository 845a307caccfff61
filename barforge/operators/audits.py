"""Data-quality audits of deliveries and bars.

Every audit is an aggregation keyed by file, by ticker or by ticker date, with
map-side partial aggregation, or a window over a ticker's distinct dates,
which the calendar bounds however many deliveries repeat them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.dates import utc_date
from barforge.functions.filenames import is_csv_name
from barforge.functions.text import is_finite, plain_double
from barforge.schemas import CSV_HEADER, PRICE_COLUMNS
from barforge.sources.landed import file_tags, parse_lines, strip_carriage_return

TICKER = ["SecurityName", "Symbol"]
TICKER_DATE = ["SecurityName", "Symbol", "parsed_date"]

#: Quarantine reasons, in the order they are tested.
QUARANTINE_REASONS = [
    "not_csv",
    "field_count",
    "bad_date",
    "null_row",
    "bad_number",
    "missing_number",
    "nan",
]

#: Bar rules, in the order they are reported.
SANITY_RULES = [
    "nonpositive_price",
    "low_above_high",
    "open_outside",
    "close_outside",
    "negative_volume",
]


def _usable(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def diagnose_lines(price_lines: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Every data line of every listed file, parsed as a tagged bar with its
    parsed date, plus the raw ``line`` (carriage return removed) and
    ``reason``, the first problem found (null for a clean line).

    One parse serves both bronze and the quarantine."""
    from barforge.functions.dates import parse_date
    from barforge.functions.filenames import security_name_from_folder, symbol_from_file_name

    text = strip_carriage_return(F.col("line"))
    fields = F.split(text, ",", -1)
    raw = [F.get(fields, i + 1) for i in range(len(PRICE_COLUMNS))]
    lines = price_lines.where((F.col("line_no") != 1) & (text != "")).select(
        "file_id",
        "line_no",
        text.alias("line"),
        F.size(fields).alias("_nfields"),
        F.get(fields, 0).alias("Date"),
        *[r.alias(f"_raw{i}") for i, r in enumerate(raw)],
        *[plain_double(r).alias(name) for r, name in zip(raw, PRICE_COLUMNS)],
    )
    files = landed_files.select(
        "file_id",
        "file_name",
        "landed_at",
        symbol_from_file_name(F.col("file_name")).alias("Symbol"),
        security_name_from_folder(F.col("folder")).alias("SecurityName"),
    )
    joined = lines.join(files, "file_id", "inner").withColumn("parsed_date", parse_date(F.col("Date")))
    raws = [F.col(f"_raw{i}") for i in range(len(PRICE_COLUMNS))]
    nums = [F.col(name) for name in PRICE_COLUMNS]
    reason = (
        F.when(~is_csv_name(F.col("file_name")), F.lit("not_csv"))
        .when(F.col("_nfields") != 7, F.lit("field_count"))
        .when(F.col("parsed_date").isNull(), F.lit("bad_date"))
        .when(_all([n.isNull() for n in nums]), F.lit("null_row"))
        .when(
            _any([n.isNull() & (r != "") for r, n in zip(raws, nums)]),
            F.lit("bad_number"),
        )
        .when(_any([(r == "") | (r == "null") for r in raws]), F.lit("missing_number"))
        .when(_any([F.isnan(n) for n in nums]), F.lit("nan"))
    )
    return joined.withColumn("reason", reason).drop("_nfields", "file_name", *[f"_raw{i}" for i in range(len(PRICE_COLUMNS))])


def file_quality(
    price_lines: DataFrame, landed_files: DataFrame, bars: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Per landed file: lines, bars, quarantined and clean counts, header check,
    date span and how many dates repeat inside the file."""
    header_text = F.regexp_replace(strip_carriage_return(F.col("line")), "^\ufeff", "")
    per_lines = price_lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max(F.when(F.col("line_no") == 1, header_text == F.lit(CSV_HEADER))).alias("header_ok"),
    )
    per_bars = bars.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("bars"),
        F.min("parsed_date").alias("first_date"),
        F.max("parsed_date").alias("last_date"),
    )
    repeats = (
        bars.where(F.col("parsed_date").isNotNull())
        .groupBy("file_id", "parsed_date")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("file_id")
        .agg(F.count_if(F.col("_n") > 1).alias("repeated_dates"))
    )
    per_quarantine = quarantine.groupBy("file_id").agg(F.count(F.lit(1)).alias("quarantined"))
    out = (
        landed_files.select("file_id", "folder", "file_name")
        .join(per_lines, "file_id", "left")
        .join(per_bars, "file_id", "left")
        .join(per_quarantine, "file_id", "left")
        .join(repeats, "file_id", "left")
    )
    zero = F.lit(0).cast("long")
    return out.select(
        "file_id",
        "folder",
        "file_name",
        F.coalesce("lines", zero).alias("lines"),
        F.coalesce("bars", zero).alias("bars"),
        F.coalesce("quarantined", zero).alias("quarantined"),
        (F.coalesce("bars", zero) - F.coalesce("quarantined", zero)).alias("clean"),
        "header_ok",
        "first_date",
        "last_date",
        F.coalesce("repeated_dates", zero).alias("repeated_dates"),
    )


def duplicate_dates(bars: DataFrame) -> DataFrame:
    """Ticker dates carried by two or more bars, with whether the copies agree
    (null equals null, NaN equals NaN)."""
    values = F.struct(*PRICE_COLUMNS)
    return (
        bars.where(F.col("parsed_date").isNotNull())
        .groupBy(*TICKER_DATE)
        .agg(
            F.count(F.lit(1)).alias("bars"),
            F.count_distinct("file_id").alias("files"),
            F.count_distinct("Volume").alias("distinct_volumes"),
            F.count_distinct(values).alias("_versions"),
        )
        .where(F.col("bars") >= 2)
        .select(*TICKER_DATE, "bars", "files", "distinct_volumes", (F.col("_versions") == 1).alias("identical"))
    )


def restated_adj_close(bars: DataFrame, current: DataFrame) -> DataFrame:
    """Ticker dates whose adjusted close differs between deliveries, with the
    value current bronze keeps."""
    usable = bars.where(F.col("parsed_date").isNotNull() & _usable(F.col("AdjClose")))
    close_ok = _usable(F.col("Close"))
    restated = (
        usable.groupBy(*TICKER_DATE)
        .agg(
            F.count_distinct("file_id").alias("files"),
            F.count_distinct("AdjClose").alias("_adj_values"),
            F.min("AdjClose").alias("min_adj_close"),
            F.max("AdjClose").alias("max_adj_close"),
            F.count_distinct(F.when(close_ok, F.col("Close"))).alias("_close_values"),
        )
        .where((F.col("files") >= 2) & (F.col("_adj_values") >= 2))
    )
    kept = (
        current.where(F.col("parsed_date").isNotNull() & _usable(F.col("AdjClose")))
        .groupBy(*TICKER_DATE)
        .agg(F.max("AdjClose").alias("kept_adj_close"))
    )
    return restated.join(kept, TICKER_DATE, "left").select(
        *TICKER_DATE,
        "files",
        "min_adj_close",
        "max_adj_close",
        "kept_adj_close",
        (F.col("_close_values") >= 2).alias("close_changed"),
    )


def _ticker_dates(current: DataFrame) -> DataFrame:
    return current.where(F.col("parsed_date").isNotNull()).select(*TICKER_DATE).distinct()


def calendar_gaps(current: DataFrame, min_gap_days: int = 7) -> DataFrame:
    """Consecutive distinct dates of a ticker more than ``min_gap_days`` apart."""
    w = Window.partitionBy(*TICKER).orderBy("parsed_date")
    dates = _ticker_dates(current).withColumn("prev_date", F.lag("parsed_date").over(w))
    gaps = dates.select(
        *TICKER,
        "prev_date",
        F.col("parsed_date").alias("next_date"),
        F.datediff("parsed_date", "prev_date").alias("gap_days"),
    )
    return gaps.where(F.col("gap_days") > min_gap_days)


def volume_spikes(current: DataFrame, factor: float = 1000.0) -> DataFrame:
    """Dates whose day volume exceeds ``factor`` times the previous trading
    date's (dates without a usable volume are skipped)."""
    day = (
        current.where(F.col("parsed_date").isNotNull() & _usable(F.col("Volume")))
        .groupBy(*TICKER_DATE)
        .agg(F.max("Volume").alias("volume"))
    )
    w = Window.partitionBy(*TICKER).orderBy("parsed_date")
    with_prev = day.withColumn("prev_date", F.lag("parsed_date").over(w)).withColumn(
        "prev_volume", F.lag("volume").over(w)
    )
    spikes = with_prev.where(
        (F.col("prev_volume") > 0) & (F.col("volume") > F.lit(factor) * F.col("prev_volume"))
    )
    return spikes.select(
        *TICKER,
        F.col("parsed_date").alias("spike_date"),
        "prev_date",
        "volume",
        "prev_volume",
        (F.col("volume") / F.col("prev_volume")).alias("ratio"),
    )


def sanity_violations(current: DataFrame) -> DataFrame:
    """Current bars breaking bar rules, listing every broken rule in order.
    A rule with a null or NaN operand does not fire."""
    o, h, lo, c, a, v = (F.col(n) for n in PRICE_COLUMNS)
    ok = _usable
    checks = [
        _any([ok(x) & (x <= 0) for x in (o, h, lo, c, a)]),
        ok(lo) & ok(h) & (lo > h),
        ok(o) & ok(lo) & ok(h) & ((o < lo) | (o > h)),
        ok(c) & ok(lo) & ok(h) & ((c < lo) | (c > h)),
        ok(v) & (v < 0),
    ]
    flags = F.array(*[F.when(cond, F.lit(name)) for cond, name in zip(checks, SANITY_RULES)])
    listed = F.filter(flags, lambda x: x.isNotNull())
    return current.select(
        "file_id", "line_no", *TICKER_DATE, listed.alias("violations")
    ).where(F.size("violations") > 0)


def symbol_coverage(landed_files: DataFrame, bars: DataFrame, current: DataFrame) -> DataFrame:
    """Per ticker and class: files, raw bars, current bars, date span and bars
    with no volume."""
    files = file_tags(landed_files).groupBy(*TICKER).agg(F.count(F.lit(1)).alias("files"))
    raw = bars.groupBy(*TICKER).agg(F.count(F.lit(1)).alias("raw_bars"))
    cur = current.groupBy(*TICKER).agg(
        F.count(F.lit(1)).alias("current_bars"),
        F.count_distinct("parsed_date").alias("distinct_dates"),
        F.min("parsed_date").alias("first_date"),
        F.max("parsed_date").alias("last_date"),
        F.count_if(F.col("Volume").isNull()).alias("null_volume_bars"),
    )
    zero = F.lit(0).cast("long")
    out = files.join(raw, TICKER, "left").join(cur, TICKER, "left")
    return out.select(
        *TICKER,
        "files",
        F.coalesce("raw_bars", zero).alias("raw_bars"),
        F.coalesce("current_bars", zero).alias("current_bars"),
        F.coalesce("distinct_dates", zero).alias("distinct_dates"),
        "first_date",
        "last_date",
        F.coalesce("null_volume_bars", zero).alias("null_volume_bars"),
    )


def cross_class(landed_files: DataFrame, current: DataFrame) -> DataFrame:
    """Tickers delivered in both folders, with their file counts and the dates
    present among current bars of both classes."""
    tags = file_tags(landed_files)
    per_symbol = (
        tags.groupBy("Symbol")
        .agg(
            F.count_if(F.col("SecurityName") == "ETFS").alias("etf_files"),
            F.count_if(F.col("SecurityName") == "STOCKS").alias("stock_files"),
        )
        .where((F.col("etf_files") > 0) & (F.col("stock_files") > 0))
    )
    common = (
        _ticker_dates(current)
        .where(F.col("SecurityName").isin("ETFS", "STOCKS"))
        .groupBy("Symbol", "parsed_date")
        .agg(F.count_distinct("SecurityName").alias("_classes"))
        .where(F.col("_classes") == 2)
        .groupBy("Symbol")
        .agg(F.count(F.lit(1)).alias("common_dates"))
    )
    return per_symbol.join(common, "Symbol", "left").select(
        "Symbol", "etf_files", "stock_files", F.coalesce("common_dates", F.lit(0).cast("long")).alias("common_dates")
    )


def _prior_max_by_landing(per_file: DataFrame) -> DataFrame:
    """Add prior_max_date: the greatest file_max of the ticker's files landed
    earlier (landing time, then file id).

    A ticker's file count grows with every delivery, so the running maximum is
    taken in two levels: over hourly landing buckets of the ticker (bounded by
    the calendar), then over the files inside one bucket.
    """
    hour = F.date_trunc("hour", "landed_at")
    files = per_file.withColumn("_hour", hour)
    buckets = files.groupBy(*TICKER, "_hour").agg(F.max("_file_max").alias("_bucket_max"))
    earlier_buckets = (
        Window.partitionBy(*TICKER).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets = buckets.withColumn("_before_bucket", F.max("_bucket_max").over(earlier_buckets))
    earlier_in_bucket = (
        Window.partitionBy(*TICKER, "_hour")
        .orderBy("landed_at", "file_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    files = files.withColumn("_in_bucket", F.max("_file_max").over(earlier_in_bucket))
    joined = files.join(buckets.select(*TICKER, "_hour", "_before_bucket"), [*TICKER, "_hour"], "inner")
    return joined.withColumn(
        "prior_max_date", F.greatest("_before_bucket", "_in_bucket")
    ).drop("_hour", "_before_bucket", "_in_bucket")


def late_deliveries(bars: DataFrame) -> DataFrame:
    """Per file with dated bars: the newest date of the ticker's earlier files,
    how many of its bars restate dates up to it, and its delivery lag."""
    dated = bars.where(F.col("parsed_date").isNotNull())
    per_file = dated.groupBy("file_id", *TICKER, "landed_at").agg(
        F.max("parsed_date").alias("_file_max")
    )
    files = _prior_max_by_landing(per_file)
    counted = dated.select("file_id", "parsed_date").join(
        files.select("file_id", "prior_max_date"), "file_id", "inner"
    )
    late = counted.groupBy("file_id").agg(
        F.count_if(F.col("parsed_date") <= F.col("prior_max_date")).alias("late_bars"),
        F.count_if(
            F.col("prior_max_date").isNull() | (F.col("parsed_date") > F.col("prior_max_date"))
        ).alias("new_bars"),
    )
    return files.join(late, "file_id", "inner").select(
        "file_id",
        *TICKER,
        "landed_at",
        "prior_max_date",
        "late_bars",
        "new_bars",
        F.datediff(utc_date(F.col("landed_at")), F.col("_file_max")).alias("lag_days"),
    )


def corporate_actions(bars: DataFrame, threshold: float = 1.0005) -> DataFrame:
    """Within each file, consecutive dates where the adjusted-to-raw close ratio
    rises by more than ``threshold``: a dividend or split between them."""
    positive = _all(
        [is_finite(F.col(c)) & (F.col(c) > 0) for c in ("Close", "AdjClose")]
    )
    usable = bars.where(F.col("parsed_date").isNotNull() & positive)
    per_date = usable.groupBy("file_id", *TICKER, "parsed_date").agg(
        F.max_by(F.col("AdjClose") / F.col("Close"), F.col("line_no")).alias("ratio")
    )
    w = Window.partitionBy("file_id").orderBy("parsed_date")
    pairs = per_date.withColumn("before_date", F.lag("parsed_date").over(w)).withColumn(
        "_before_ratio", F.lag("ratio").over(w)
    )
    jumps = pairs.where(F.col("ratio") / F.col("_before_ratio") > F.lit(threshold))
    return jumps.select(
        "file_id",
        *TICKER,
        "before_date",
        F.col("parsed_date").alias("after_date"),
        (F.col("_before_ratio") / F.col("ratio")).alias("factor"),
    )


def deliveries_per_day(price_lines: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Per UTC landing day and folder: files, CSV files, lines, bars, tickers."""
    lines = price_lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("_lines"))
    bars = parse_lines(price_lines).groupBy("file_id").agg(F.count(F.lit(1)).alias("_bars"))
    tags = file_tags(landed_files).select("file_id", "Symbol")
    files = (
        landed_files.join(tags, "file_id", "inner")
        .join(lines, "file_id", "left")
        .join(bars, "file_id", "left")
    )
    return files.groupBy(utc_date(F.col("landed_at")).alias("day"), "folder").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(is_csv_name(F.col("file_name"))).alias("csv_files"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.sum("_bars"), F.lit(0)).cast("long").alias("bars"),
        F.count_distinct("Symbol").alias("tickers"),
    )


def approx_tickers_per_day(landed_files: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Per UTC landing day and folder: exact file count and an estimate of the
    distinct tickers from a sketch that is exact for small counts."""
    tags = file_tags(landed_files).select("file_id", "Symbol")
    files = landed_files.join(tags, "file_id", "inner")
    return files.groupBy(utc_date(F.col("landed_at")).alias("day"), "folder").agg(
        F.count(F.lit(1)).alias("files"),
        F.hll_sketch_estimate(F.hll_sketch_agg("Symbol", log_buckets)).alias("tickers"),
    )


def new_tickers(landed_files: DataFrame) -> DataFrame:
    """Per class and UTC month: tickers landing for the first time."""
    first = file_tags(landed_files).groupBy(*TICKER).agg(F.min("landed_at").alias("_first"))
    return first.groupBy(
        "SecurityName", F.trunc(utc_date(F.col("_first")), "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("new_tickers"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------


def _dated_bars_sql() -> str:
    from barforge.sources.landed import DATED_BARS_SQL

    return DATED_BARS_SQL


def _current_sql() -> str:
    from barforge.operators.upsert import BRONZE_UPSERT_SQL

    return BRONZE_UPSERT_SQL


DUPLICATE_DATE_REPORT_SQL = f"""
SELECT SecurityName, Symbol, parsed_date, count(*)::BIGINT AS bars, count(DISTINCT file_id)::BIGINT AS files,
       count(DISTINCT Volume)::BIGINT AS distinct_volumes,
       count(DISTINCT (Open, High, Low, Close, AdjClose, Volume)) = 1 AS identical
FROM ({_dated_bars_sql()}) WHERE parsed_date IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""

CALENDAR_GAP_REPORT_SQL = f"""
SELECT SecurityName, Symbol, prev_date, next_date, gap_days FROM (
  SELECT SecurityName, Symbol, lag(parsed_date) OVER (PARTITION BY SecurityName, Symbol ORDER BY parsed_date) AS prev_date,
         parsed_date AS next_date,
         (parsed_date - lag(parsed_date) OVER (PARTITION BY SecurityName, Symbol ORDER BY parsed_date))::INTEGER AS gap_days
  FROM (SELECT DISTINCT SecurityName, Symbol, parsed_date FROM ({_current_sql()}) WHERE parsed_date IS NOT NULL))
WHERE gap_days > 7
"""

VOLUME_SPIKE_REPORT_SQL = f"""
SELECT SecurityName, Symbol, spike_date, prev_date, volume, prev_volume, volume / prev_volume AS ratio FROM (
  SELECT SecurityName, Symbol, parsed_date AS spike_date, volume,
         lag(parsed_date) OVER w AS prev_date, lag(volume) OVER w AS prev_volume
  FROM (SELECT SecurityName, Symbol, parsed_date, max(Volume) AS volume
        FROM ({_current_sql()})
        WHERE parsed_date IS NOT NULL AND Volume IS NOT NULL AND NOT isnan(Volume)
        GROUP BY ALL)
  WINDOW w AS (PARTITION BY SecurityName, Symbol ORDER BY parsed_date))
WHERE prev_volume > 0 AND volume > 1000 * prev_volume
"""

NEW_TICKERS_PER_MONTH_SQL = """
SELECT SecurityName, month, count(*)::BIGINT AS new_tickers FROM (
  SELECT CASE folder WHEN 'etfs' THEN 'ETFS' WHEN 'stocks' THEN 'STOCKS' ELSE upper(folder) END AS SecurityName,
         CASE WHEN length(file_name) > 4 THEN substr(file_name, 1, length(file_name) - 4) ELSE '' END AS Symbol,
         date_trunc('month', CAST(min(landed_at AT TIME ZONE 'UTC') AS DATE))::DATE AS month
  FROM landed_files GROUP BY 1, 2)
GROUP BY ALL
"""

SYMBOL_COVERAGE_SQL = f"""
WITH files AS (
  SELECT CASE folder WHEN 'etfs' THEN 'ETFS' WHEN 'stocks' THEN 'STOCKS' ELSE upper(folder) END AS SecurityName,
         CASE WHEN length(file_name) > 4 THEN substr(file_name, 1, length(file_name) - 4) ELSE '' END AS Symbol,
         count(*)::BIGINT AS files
  FROM landed_files GROUP BY 1, 2),
raw AS (SELECT SecurityName, Symbol, count(*)::BIGINT AS raw_bars FROM ({_dated_bars_sql()}) GROUP BY ALL),
cur AS (SELECT SecurityName, Symbol, count(*)::BIGINT AS current_bars,
               count(DISTINCT parsed_date)::BIGINT AS distinct_dates,
               min(parsed_date) AS first_date, max(parsed_date) AS last_date,
               count(*) FILTER (WHERE Volume IS NULL)::BIGINT AS null_volume_bars
        FROM ({_current_sql()}) GROUP BY ALL)
SELECT f.SecurityName, f.Symbol, f.files, COALESCE(raw_bars, 0)::BIGINT AS raw_bars,
       COALESCE(current_bars, 0)::BIGINT AS current_bars, COALESCE(distinct_dates, 0)::BIGINT AS distinct_dates,
       first_date, last_date, COALESCE(null_volume_bars, 0)::BIGINT AS null_volume_bars
FROM files f LEFT JOIN raw USING (SecurityName, Symbol) LEFT JOIN cur USING (SecurityName, Symbol)
"""

PRICE_SANITY_VIOLATIONS_SQL = f"""
SELECT file_id, line_no, SecurityName, Symbol, parsed_date, violations FROM (
  SELECT *, list_filter([
      CASE WHEN (Open <= 0 AND NOT isnan(Open)) OR (High <= 0 AND NOT isnan(High)) OR (Low <= 0 AND NOT isnan(Low))
                OR (Close <= 0 AND NOT isnan(Close)) OR (AdjClose <= 0 AND NOT isnan(AdjClose)) THEN 'nonpositive_price' END,
      CASE WHEN NOT isnan(Low) AND NOT isnan(High) AND Low > High THEN 'low_above_high' END,
      CASE WHEN NOT isnan(Open) AND NOT isnan(Low) AND NOT isnan(High) AND (Open < Low OR Open > High) THEN 'open_outside' END,
      CASE WHEN NOT isnan(Close) AND NOT isnan(Low) AND NOT isnan(High) AND (Close < Low OR Close > High) THEN 'close_outside' END,
      CASE WHEN NOT isnan(Volume) AND Volume < 0 THEN 'negative_volume' END], lambda x: x IS NOT NULL) AS violations
  FROM ({_current_sql()}))
WHERE len(violations) > 0
"""


def _quarantine_sql() -> str:
    from barforge.sources.landed import _duck_number, duck_parse_date

    raws = [f"f[{i}]" for i in range(2, 8)]
    nums = [_duck_number(r) for r in raws]
    all_null = " AND ".join(f"({n}) IS NULL" for n in nums)
    bad = " OR ".join(f"(({n}) IS NULL AND {r} <> '')" for r, n in zip(raws, nums))
    missing = " OR ".join(f"({r} = '' OR {r} = 'null')" for r in raws)
    nan = " OR ".join(f"isnan({n})" for n in nums)
    return f"""
SELECT file_id, line_no, line, reason FROM (
  SELECT file_id, line_no, line,
    CASE WHEN NOT lower(file_name) LIKE '%.csv' THEN 'not_csv'
         WHEN len(f) <> 7 THEN 'field_count'
         WHEN ({duck_parse_date('f[1]')}) IS NULL THEN 'bad_date'
         WHEN {all_null} THEN 'null_row'
         WHEN {bad} THEN 'bad_number'
         WHEN {missing} THEN 'missing_number'
         WHEN {nan} THEN 'nan' END AS reason
  FROM (SELECT p.file_id, p.line_no, regexp_replace(p.line, '\\r$', '') AS line, l.file_name,
               string_split(regexp_replace(p.line, '\\r$', ''), ',') AS f
        FROM price_lines p JOIN landed_files l USING (file_id)
        WHERE p.line_no <> 1 AND regexp_replace(p.line, '\\r$', '') <> ''))
WHERE reason IS NOT NULL
"""


LINE_QUARANTINE_SQL = _quarantine_sql()

FILE_QUALITY_REPORT_SQL = f"""
WITH pl AS (
  SELECT file_id, count(*)::BIGINT AS lines,
         bool_or(CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{{FEFF}}', '')
                                            = '{CSV_HEADER}' END) AS header_ok
  FROM price_lines GROUP BY file_id),
b AS (SELECT file_id, count(*)::BIGINT AS bars, min(parsed_date) AS first_date, max(parsed_date) AS last_date
      FROM ({_dated_bars_sql()}) GROUP BY file_id),
r AS (SELECT file_id, count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_dates
      FROM (SELECT file_id, parsed_date, count(*) AS n FROM ({_dated_bars_sql()})
            WHERE parsed_date IS NOT NULL GROUP BY ALL) GROUP BY file_id),
q AS (SELECT file_id, count(*)::BIGINT AS quarantined FROM ({LINE_QUARANTINE_SQL}) GROUP BY file_id)
SELECT l.file_id, l.folder, l.file_name, COALESCE(lines, 0)::BIGINT AS lines, COALESCE(bars, 0)::BIGINT AS bars,
       COALESCE(quarantined, 0)::BIGINT AS quarantined,
       (COALESCE(bars, 0) - COALESCE(quarantined, 0))::BIGINT AS clean,
       header_ok, first_date, last_date, COALESCE(repeated_dates, 0)::BIGINT AS repeated_dates
FROM landed_files l LEFT JOIN pl USING (file_id) LEFT JOIN b USING (file_id)
LEFT JOIN q USING (file_id) LEFT JOIN r USING (file_id)
"""

_FILE_SYMBOL_SQL = (
    "CASE WHEN length(file_name) > 4 THEN substr(file_name, 1, length(file_name) - 4) ELSE '' END"
)

DELIVERIES_PER_DAY_SQL = f"""
WITH pl AS (SELECT file_id, count(*) AS n FROM price_lines GROUP BY file_id),
b AS (SELECT file_id, count(*) AS n FROM ({_dated_bars_sql()}) GROUP BY file_id)
SELECT CAST(l.landed_at AT TIME ZONE 'UTC' AS DATE) AS day, l.folder, count(*)::BIGINT AS files,
       count(*) FILTER (WHERE lower(l.file_name) LIKE '%.csv')::BIGINT AS csv_files,
       COALESCE(sum(pl.n), 0)::BIGINT AS lines, COALESCE(sum(b.n), 0)::BIGINT AS bars,
       count(DISTINCT {_FILE_SYMBOL_SQL.replace('file_name', 'l.file_name')})::BIGINT AS tickers
FROM landed_files l LEFT JOIN pl USING (file_id) LEFT JOIN b USING (file_id)
GROUP BY 1, 2
"""

RESTATED_ADJ_CLOSE_AUDIT_SQL = f"""
WITH u AS (SELECT * FROM ({_dated_bars_sql()})
           WHERE parsed_date IS NOT NULL AND AdjClose IS NOT NULL AND NOT isnan(AdjClose)),
r AS (SELECT SecurityName, Symbol, parsed_date, count(DISTINCT file_id)::BIGINT AS files,
             count(DISTINCT AdjClose) AS adj_values, min(AdjClose) AS min_adj_close, max(AdjClose) AS max_adj_close,
             count(DISTINCT CASE WHEN Close IS NOT NULL AND NOT isnan(Close) THEN Close END) AS close_values
      FROM u GROUP BY ALL HAVING count(DISTINCT file_id) >= 2 AND count(DISTINCT AdjClose) >= 2),
k AS (SELECT SecurityName, Symbol, parsed_date, max(AdjClose) AS kept_adj_close FROM ({_current_sql()})
      WHERE parsed_date IS NOT NULL AND AdjClose IS NOT NULL AND NOT isnan(AdjClose) GROUP BY ALL)
SELECT r.SecurityName, r.Symbol, r.parsed_date, files, min_adj_close, max_adj_close, kept_adj_close,
       close_values >= 2 AS close_changed
FROM r LEFT JOIN k USING (SecurityName, Symbol, parsed_date)
"""

CROSS_CLASS_TICKERS_SQL = f"""
WITH f AS (SELECT {_FILE_SYMBOL_SQL} AS Symbol,
                  count(*) FILTER (WHERE folder = 'etfs')::BIGINT AS etf_files,
                  count(*) FILTER (WHERE folder = 'stocks')::BIGINT AS stock_files
           FROM landed_files GROUP BY 1 HAVING etf_files > 0 AND stock_files > 0),
c AS (SELECT Symbol, count(*)::BIGINT AS common_dates FROM (
        SELECT Symbol, parsed_date FROM ({_current_sql()})
        WHERE parsed_date IS NOT NULL AND SecurityName IN ('ETFS', 'STOCKS')
        GROUP BY ALL HAVING count(DISTINCT SecurityName) = 2) GROUP BY Symbol)
SELECT f.Symbol, etf_files, stock_files, COALESCE(common_dates, 0)::BIGINT AS common_dates
FROM f LEFT JOIN c USING (Symbol)
"""

LATE_DELIVERY_REPORT_SQL = f"""
WITH d AS (SELECT * FROM ({_dated_bars_sql()}) WHERE parsed_date IS NOT NULL),
pf AS (SELECT file_id, SecurityName, Symbol, landed_at, max(parsed_date) AS file_max FROM d GROUP BY ALL),
pm AS (SELECT *, max(file_max) OVER (PARTITION BY SecurityName, Symbol ORDER BY landed_at, file_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_date FROM pf)
SELECT pm.file_id, pm.SecurityName, pm.Symbol, pm.landed_at, pm.prior_max_date,
       count(*) FILTER (WHERE d.parsed_date <= pm.prior_max_date)::BIGINT AS late_bars,
       count(*) FILTER (WHERE pm.prior_max_date IS NULL OR d.parsed_date > pm.prior_max_date)::BIGINT AS new_bars,
       (CAST(pm.landed_at AT TIME ZONE 'UTC' AS DATE) - pm.file_max)::INTEGER AS lag_days
FROM pm JOIN d USING (file_id)
GROUP BY pm.file_id, pm.SecurityName, pm.Symbol, pm.landed_at, pm.prior_max_date, pm.file_max
"""

CORPORATE_ACTION_DETECTION_SQL = f"""
WITH u AS (SELECT * FROM ({_dated_bars_sql()})
           WHERE parsed_date IS NOT NULL AND Close > 0 AND AdjClose > 0 AND NOT isnan(Close) AND NOT isnan(AdjClose)
             AND NOT isinf(Close) AND NOT isinf(AdjClose)),
p AS (SELECT file_id, SecurityName, Symbol, parsed_date, arg_max(AdjClose / Close, line_no) AS ratio
      FROM u GROUP BY ALL),
l AS (SELECT *, lag(parsed_date) OVER w AS before_date, lag(ratio) OVER w AS before_ratio
      FROM p WINDOW w AS (PARTITION BY file_id ORDER BY parsed_date))
SELECT file_id, SecurityName, Symbol, before_date, parsed_date AS after_date, before_ratio / ratio AS factor
FROM l WHERE ratio / before_ratio > 1.0005
"""

"""From landed file lines to typed daily bars.

Vendor files carry one CSV per ticker in a class folder (``etfs`` or
``stocks``).  The lines of every file are parsed in one distributed pass with
the fixed seven-column positional schema; a malformed field becomes null and
the row stays.  The file listing supplies the ticker (file name minus its
extension) and the asset class (the folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.functions.dates import with_date_column
from barforge.functions.filenames import (
    is_csv_name,
    security_name_from_folder,
    symbol_from_file_name,
)
from barforge.functions.text import plain_double
from barforge.schemas import ASSET_CLASSES, BRONZE_COLUMNS, CLASS_BY_FOLDER, PRICE_COLUMNS

SCAN_COLUMNS = ["file_id", "line_no", "Date", *PRICE_COLUMNS]


class EmptySourceError(RuntimeError):
    """Raised when an asset-class folder holds no files; the ETL must stop."""


def strip_carriage_return(line: F.Column) -> F.Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), F.left(line, F.char_length(line) - 1)).otherwise(line)


def parse_lines(price_lines: DataFrame) -> DataFrame:
    """Typed bars from raw lines, without checking the file listing.

    Line 1 of every file (the header position) and lines that are empty once a
    trailing carriage return is removed are skipped.  Fields after the seventh
    are ignored; a missing field is null.
    """
    text = strip_carriage_return(F.col("line"))
    fields = F.split(text, ",", -1)
    numbers = [plain_double(F.get(fields, i + 1)).alias(name) for i, name in enumerate(PRICE_COLUMNS)]
    return price_lines.where((F.col("line_no") != 1) & (text != "")).select(
        "file_id", "line_no", F.get(fields, 0).alias("Date"), *numbers
    )


def file_tags(landed_files: DataFrame) -> DataFrame:
    """Per landed file: its ticker, asset class and landing time."""
    return landed_files.select(
        "file_id",
        "landed_at",
        symbol_from_file_name(F.col("file_name")).alias("Symbol"),
        security_name_from_folder(F.col("folder")).alias("SecurityName"),
    )


def scan_bars(price_lines: DataFrame, landed_files: DataFrame) -> DataFrame:
    """One typed bar per data line of every listed file (csv_scan)."""
    listed = landed_files.select("file_id")
    return parse_lines(price_lines).join(listed, "file_id", "left_semi").select(*SCAN_COLUMNS)


def tagged_bars(price_lines: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Bars tagged with ticker, class and landing time (directory ingest).

    Every file contributes, whatever its extension; nothing is deduplicated,
    and a ticker found in both folders keeps both classes apart.  The listing
    is small next to the lines, so adaptive execution broadcasts it when its
    measured size allows and falls back to a shuffle join otherwise.
    """
    return parse_lines(price_lines).join(file_tags(landed_files), "file_id", "inner").select(
        *BRONZE_COLUMNS
    )


def with_parsed_date(bars: DataFrame) -> DataFrame:
    """Add parsed_date, the UTC calendar date of the Date text (null when invalid)."""
    return with_date_column(bars, "Date", "parsed_date")


def audit_sources(landed_files: DataFrame) -> DataFrame:
    """Files and CSV files per asset-class folder, always one row per class.

    A single aggregation pass yields one row, which is unpivoted; a class with
    no files reports zeros and ``has_data`` false.
    """
    folder_of = {label: folder for folder, label in CLASS_BY_FOLDER.items()}
    aggs = []
    for label in ASSET_CLASSES:
        in_folder = F.col("folder") == F.lit(folder_of[label])
        aggs.append(F.count_if(in_folder).alias(f"{label}_files"))
        aggs.append(F.count_if(in_folder & is_csv_name(F.col("file_name"))).alias(f"{label}_csv"))
    counts = landed_files.agg(*aggs)
    stacked = ", ".join(f"'{label}', {label}_files, {label}_csv" for label in ASSET_CLASSES)
    return counts.selectExpr(
        f"stack({len(ASSET_CLASSES)}, {stacked}) as (SecurityName, file_count, csv_count)"
    ).withColumn("has_data", F.col("file_count") > 0)


def require_sources(landed_files: DataFrame) -> DataFrame:
    """Run the source audit and raise :class:`EmptySourceError` if a class is empty.

    Returns the audit rows.  Only the one-row-per-class summary reaches the
    Spark driver.
    """
    audit = audit_sources(landed_files)
    rows = audit.collect()
    empty = [r["SecurityName"] for r in rows if not r["has_data"]]
    if empty:
        raise EmptySourceError(f"no landed files for asset class(es): {', '.join(empty)}")
    return audit


def limit_files(landed_files: DataFrame, max_files: int | None = None) -> DataFrame:
    """The first ``max_files`` files of each folder by file name, then landing
    time, then file id, with their 1-based rank.  ``None`` selects every file.

    With a cap the rank filter is pushed below the shuffle (per-partition top-k),
    so each folder's candidates shrink to ``max_files`` per task before they
    meet.  Without a cap every file is ranked with a range-partitioned sort.
    """
    from barforge.operators.ranking import global_position

    order = ["file_name", "landed_at", "file_id"]
    if max_files is None:
        ranked = global_position(landed_files, ["folder"], order, name="rank")
    else:
        from pyspark.sql import Window

        w = Window.partitionBy("folder").orderBy(*order)
        ranked = landed_files.withColumn("rank", F.row_number().over(w)).where(
            F.col("rank") <= F.lit(int(max_files))
        )
    return ranked.select("file_id", "folder", "file_name", F.col("rank").cast("int").alias("rank"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over views named after the tables).  Tests run
# it next to the Spark jobs above; it states the results, not the plan.
# ---------------------------------------------------------------------------

_DUCK_DECIMAL = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def _duck_number(field: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({field}, '{_DUCK_DECIMAL}') THEN TRY_CAST({field} AS DOUBLE) "
        f"WHEN {field} = 'NaN' THEN 'NaN'::DOUBLE END"
    )


def duck_parse_date(text: str) -> str:
    """DuckDB expression: UTC date of an ISO date or timestamp text, else NULL."""
    t = f"trim({text})"
    pat = "^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[T ]([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2})(?:\\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$"

    def g(i: int) -> str:
        return f"regexp_extract({t}, '{pat}', {i})"

    def num(i: int) -> str:
        return f"COALESCE(TRY_CAST(NULLIF({g(i)}, '') AS INTEGER), 0)"

    zone = g(7)
    digits = f"replace(substr({zone}, 2), ':', '')"
    off_h = f"COALESCE(TRY_CAST(NULLIF(substr({digits}, 1, 2), '') AS INTEGER), 0)"
    off_m = f"COALESCE(TRY_CAST(NULLIF(substr({digits}, 3, 2), '') AS INTEGER), 0)"
    sign = f"CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END"
    offset = f"CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE {sign} * ({off_h} * 3600 + {off_m} * 60) END"
    day = f"TRY_CAST({g(1)} || '-' || lpad({g(2)}, 2, '0') || '-' || lpad({g(3)}, 2, '0') AS DATE)"
    secs = f"({num(4)} * 3600 + {num(5)} * 60 + {num(6)} - {offset})"
    clock_ok = f"{num(4)} <= 23 AND {num(5)} <= 59 AND {num(6)} <= 59 AND {off_h} <= 23 AND {off_m} <= 59"
    return (
        f"CASE WHEN regexp_full_match({t}, '{pat}') AND {clock_ok} "
        f"THEN CAST({day} + CAST(floor({secs} / 86400.0) AS INTEGER) AS DATE) END"
    )


_FIELDS = "string_split(regexp_replace(line, '\\r$', ''), ',')"

#: Typed bars of every listed file (csv_scan).
CSV_SCAN_SQL = f"""
SELECT file_id, line_no, f[1] AS Date,
       {_duck_number('f[2]')} AS Open, {_duck_number('f[3]')} AS High,
       {_duck_number('f[4]')} AS Low, {_duck_number('f[5]')} AS Close,
       {_duck_number('f[6]')} AS AdjClose, {_duck_number('f[7]')} AS Volume
FROM (SELECT file_id, line_no, {_FIELDS} AS f
      FROM price_lines
      WHERE line_no <> 1 AND regexp_replace(line, '\\r$', '') <> ''
        AND file_id IN (SELECT file_id FROM landed_files))
"""

#: Ticker and class per landed file (symbol_from_filename).
SYMBOL_FROM_FILENAME_SQL = """
SELECT file_id,
       CASE WHEN length(file_name) > 4 THEN substr(file_name, 1, length(file_name) - 4) ELSE '' END AS Symbol,
       CASE folder WHEN 'etfs' THEN 'ETFS' WHEN 'stocks' THEN 'STOCKS' ELSE upper(folder) END AS SecurityName
FROM landed_files
"""

#: Files per class folder (source_audit).
SOURCE_AUDIT_SQL = """
SELECT c.SecurityName,
       count(f.file_id)::BIGINT AS file_count,
       count(CASE WHEN lower(f.file_name) LIKE '%.csv' THEN 1 END)::BIGINT AS csv_count,
       count(f.file_id) > 0 AS has_data
FROM (VALUES ('ETFS', 'etfs'), ('STOCKS', 'stocks')) c(SecurityName, folder)
LEFT JOIN landed_files f ON f.folder = c.folder
GROUP BY c.SecurityName
"""

#: First 40 files per folder by name (file_limit).
FILE_LIMIT_SQL = """
SELECT file_id, folder, file_name, rank::INTEGER AS rank FROM (
  SELECT file_id, folder, file_name,
         row_number() OVER (PARTITION BY folder ORDER BY file_name COLLATE "binary", landed_at, file_id) AS rank
  FROM landed_files)
WHERE rank <= 40
"""

#: Bars tagged with ticker, class and landing time (directory_ingest).
DIRECTORY_INGEST_SQL = f"""
SELECT b.file_id, b.line_no, l.landed_at, b.Date, b.Open, b.High, b.Low, b.Close, b.AdjClose, b.Volume,
       s.Symbol, s.SecurityName
FROM ({CSV_SCAN_SQL}) b
JOIN landed_files l USING (file_id)
JOIN ({SYMBOL_FROM_FILENAME_SQL}) s USING (file_id)
"""

#: Tagged bars with their parsed date (the stored delivery log).
DATED_BARS_SQL = f"""
SELECT *, {duck_parse_date('Date')} AS parsed_date FROM ({DIRECTORY_INGEST_SQL})
"""

#: Parsed dates of every bar (parse_date).
PARSE_DATE_SQL = f"""
SELECT file_id, line_no, Date, parsed_date,
       year(parsed_date)::INTEGER AS year, month(parsed_date)::INTEGER AS month
FROM ({DATED_BARS_SQL})
"""

"""Current bronze: for every (class, ticker, trading date) keep the bars of the
most recently landed file carrying that date.

Update files repeat earlier dates, so a hot ticker's date can be carried by an
unbounded number of files.  The winner is therefore found with a partially
aggregated ``max`` (map-side combine collapses the copies before the shuffle),
and the bars are filtered with a semi-join on (class, ticker, date, file_id):
the file id in the key spreads a hot date's copies over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.functions.dates import utc_timestamp
from barforge.schemas import CURRENT_COLUMNS

KEY = ["SecurityName", "Symbol", "parsed_date"]


_ID_SPAN = "9223372036854775808"  # 2**63: file ids are below it.


def landing_rank(landed_at: F.Column, file_id: F.Column) -> F.Column:
    """One decimal that orders files by landing time, then file id.

    Packing both keys into a single number turns "latest file" into a plain
    ``max``, which Spark aggregates with hashing and combines map-side; a max
    over a struct would fall back to a sort-based aggregate."""
    micros = F.coalesce(F.unix_micros(landed_at), F.lit(-(1 << 53)).cast("long"))
    span = F.lit(_ID_SPAN).cast("decimal(38,0)")
    return micros.cast("decimal(38,0)") * span + file_id.cast("decimal(38,0)")


def file_of_rank(rank: F.Column) -> F.Column:
    """The file id packed into a landing rank."""
    return F.pmod(rank, F.lit(_ID_SPAN).cast("decimal(38,0)")).cast("long")


def winning_files(bars: DataFrame) -> DataFrame:
    """Per (class, ticker, date): the file with the latest landing (ties: greater
    file id).  Undated bars form a null-date key that never joins back, so no
    filter on the date is needed (a filter would be pushed into the scan and
    re-evaluate the date parser there)."""
    best = bars.groupBy(*KEY).agg(F.max(landing_rank(F.col("landed_at"), F.col("file_id"))).alias("_rank"))
    return best.select(*KEY, file_of_rank(F.col("_rank")).alias("file_id"))


def current_bars(bars: DataFrame) -> DataFrame:
    """Bars of the winning file for each dated key, plus every undated bar.

    ``bars`` needs the bronze columns and ``parsed_date``.  The result does not
    depend on the order or grouping in which deliveries arrived, and feeding a
    delivery twice changes nothing once copies are removed by (file_id, line_no).
    """
    winners = winning_files(bars).withColumn("_win", F.lit(True))
    joined = bars.join(winners, [*KEY, "file_id"], "left")
    return joined.where(F.col("parsed_date").isNull() | F.col("_win")).select(*CURRENT_COLUMNS)


def bars_as_of(bars: DataFrame, as_of) -> DataFrame:
    """Current bars counting only files landed at or before ``as_of``."""
    return current_bars(bars.where(F.col("landed_at") <= utc_timestamp(as_of)))


# Reference SQL (DuckDB dialect): current bars (bronze_upsert).
def _current_bars_sql(dated_bars_sql: str) -> str:
    return f"""
SELECT file_id, line_no, landed_at, Date, parsed_date, Open, High, Low, Close, AdjClose, Volume, Symbol, SecurityName
FROM (
  SELECT *, arg_max(file_id, (landed_at, file_id)) OVER (PARTITION BY SecurityName, Symbol, parsed_date) AS _winner
  FROM ({dated_bars_sql}))
WHERE parsed_date IS NULL OR file_id = _winner
"""


def _bronze_upsert_sql() -> str:
    from barforge.sources.landed import DATED_BARS_SQL

    return _current_bars_sql(DATED_BARS_SQL)


BRONZE_UPSERT_SQL = _bronze_upsert_sql()


def _bronze_as_of_sql(as_of: str) -> str:
    from barforge.sources.landed import DATED_BARS_SQL

    return _current_bars_sql(
        f"SELECT * FROM ({DATED_BARS_SQL}) WHERE landed_at <= TIMESTAMPTZ '{as_of}+00'"
    )


#: Current bars as of 2024-07-01 00:00 UTC (bronze_as_of with its default moment).
BRONZE_AS_OF_SQL = _bronze_as_of_sql("2024-07-01 00:00:00")

"""Calendar helpers: strict ISO date parsing and UTC day and month buckets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.functions.text import trim_space

#: yyyy-m-d, optionally a time (T or one space, then h:m, h:m:s or h:m:s.fraction)
#: and, after the time, Z or a numeric zone offset.
ISO_DATE_TIME = (
    r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
    r"(?:[T ]([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2})(?:\.[0-9]+)?)?"
    r"(Z|[+-][0-9]{2}:?[0-9]{2})?)?$"
)

_SECONDS_PER_DAY = 86400


def _digits_or_zero(part: Column) -> Column:
    # The extracted pieces are digits or empty, so the cast cannot fail.
    return F.when(part == "", F.lit(0)).otherwise(part.cast("int"))


def parse_date(text: Column) -> Column:
    """UTC calendar date of an ISO date or timestamp text, null when invalid.

    Text without a zone is read as UTC, so ``2021-01-04 00:00:00`` gives
    2021-01-04 while ``2021-01-04T23:30:00-05:00`` gives 2021-01-05.  Impossible
    dates (``2021-02-30``) or clock times, other layouts and junk give null.
    The pattern check gates the pieces; ``try_make_timestamp`` validates the
    calendar and the clock and applies the zone.
    """
    t = trim_space(text)
    # Plain yyyy-mm-dd text, by far the most common form, takes a cheap cast;
    # everything else goes through the full pattern.  As a function over an array, that
    # rare case stays out of the row loop, which would otherwise get too long for the
    # JVM to compile.
    plain = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return (
        F.when(plain, t.try_cast("date"))
        .when(t.rlike(ISO_DATE_TIME), F.get(F.transform(F.array(t), _date_of_pieces), 0))
        .otherwise(F.lit(None).cast("date"))
    )


def _date_of_pieces(t: Column) -> Column:
    """UTC date of text that matches the full pattern, null for an impossible date or time."""

    def piece(i: int) -> Column:
        return F.regexp_extract(t, ISO_DATE_TIME, i)

    zone = piece(7)
    instant = F.try_make_timestamp(
        piece(1).cast("int"),
        piece(2).cast("int"),
        piece(3).cast("int"),
        _digits_or_zero(piece(4)),
        _digits_or_zero(piece(5)),
        _digits_or_zero(piece(6)),
        F.when(zone == "", F.lit("UTC")).otherwise(zone),
    )
    return utc_date(instant)


def with_date_column(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target``, the parsed UTC date of text column ``source``."""
    return df.withColumn(target, parse_date(F.col(source)))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(_SECONDS_PER_DAY * 1_000_000)).cast("int")
    )


def utc_month_start(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_timestamp(value) -> Column:
    """A timestamp literal read as UTC whatever the session time zone: a
    ``datetime`` (naive ones are taken as UTC) or ISO text without a zone."""
    import datetime as _dt

    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    text = str(value).strip()
    if not (text.endswith("Z") or "+" in text[10:] or text[10:].count("-") > 0):
        text = text + "Z"
    return F.lit(text).cast("timestamp")

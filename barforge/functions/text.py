"""Column expressions that read numbers out of text without ever failing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A plain decimal number as vendor files write it: optional sign, digits,
#: optional point with fraction, optional exponent.  ASCII digits only.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

#: A decimal number as clients send it in requests: also allows a bare
#: leading or trailing point (".5", "5.").
LOOSE_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def trim_space(text: Column) -> Column:
    """Text without white space of any kind at either end."""
    return F.trim(text, F.lit(" \t\n\x0b\f\r"))


def plain_double(text: Column) -> Column:
    """The value of a vendor number field: its double when the text is a plain
    decimal, NaN for the literal ``NaN``, null for anything else or a missing field."""
    return (
        F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))
        .when(text == F.lit("NaN"), F.lit(float("nan")))
        .otherwise(F.lit(None).cast("double"))
    )


def decimal_or_null(text: Column, pattern: str = LOOSE_DECIMAL) -> Column:
    """Trimmed text read as a double when it is an ASCII decimal, else null."""
    trimmed = trim_space(text)
    return F.when(trimmed.rlike(pattern), trimmed.try_cast("double")).otherwise(
        F.lit(None).cast("double")
    )


def is_finite(value: Column) -> Column:
    """True for a number that is neither NaN nor infinite (null stays null)."""
    return ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))

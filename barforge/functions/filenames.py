"""Ticker and asset class from a landed file's name and folder."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barforge.schemas import CLASS_BY_FOLDER


def symbol_from_file_name(file_name: Column) -> Column:
    """The file name minus its last four characters, every other character kept
    exactly (case, punctuation, leading zeros, non-ASCII letters).  Names of four
    characters or fewer give an empty ticker."""
    keep = F.char_length(file_name) - F.lit(4)
    return F.when(keep > 0, F.left(file_name, keep)).otherwise(F.lit(""))


def security_name_from_folder(folder: Column) -> Column:
    """ETFS for the etfs folder, STOCKS for stocks; other folders upper-cased."""
    label = F.upper(folder)
    for name, value in CLASS_BY_FOLDER.items():
        label = F.when(folder == F.lit(name), F.lit(value)).otherwise(label)
    return label


def is_csv_name(file_name: Column) -> Column:
    """True when the name ends in .csv, compared without case."""
    return F.lower(file_name).endswith(".csv")

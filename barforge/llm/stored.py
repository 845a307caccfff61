"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.session import new_run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once below the shared work folder and read back.

    Later steps start from the files, so neither a second use nor a lost
    executor computes ``df`` again.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows of a few numbers each that may be broadcast.
BROADCAST_ROWS = 4_000_000


def join_side(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if it is counted to be small, else as it is.

    For narrow tables (an id or two) that are joined to whole texts, which would
    otherwise be shuffled.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df

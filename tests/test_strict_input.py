"""Input that only looks valid is told apart from valid input."""

import pytest
from pyspark.sql import functions as F

from barforge.functions.dates import parse_date
from barforge.functions.text import plain_double


def _one(spark, text, expression):
    return spark.createDataFrame([(text,)], "t string").select(expression(F.col("t")).alias("v")).first()["v"]


def test_white_space_around_dates_and_in_numbers(spark):
    assert str(_one(spark, "\t2021-01-04 ", parse_date)) == "2021-01-04"
    assert _one(spark, "5\r", plain_double) is None

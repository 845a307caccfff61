"""Readers for the landing tables: the file listing, the file lines and the
scoring-service request log.  Each read declares its schema so Parquet never
has to be sampled and column pruning reaches the scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barforge import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per delivered file: file_id, folder, file_name, landed_at."""
    return spark.read.schema(schemas.LANDED_FILES).parquet(path)


def read_price_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per physical line of a delivered file: file_id, line_no, line."""
    return spark.read.schema(schemas.PRICE_LINES).parquet(path)


def read_scoring_requests(spark: SparkSession, path: str) -> DataFrame:
    """One row per HTTP request the scoring service received."""
    return spark.read.schema(schemas.SCORING_REQUESTS).parquet(path)


class LandingTables:
    """The landing tables found in one folder (``<folder>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def landed_files(self) -> DataFrame:
        return read_landed_files(self.spark, self.path("landed_files"))

    def price_lines(self) -> DataFrame:
        return read_price_lines(self.spark, self.path("price_lines"))

    def scoring_requests(self) -> DataFrame:
        return read_scoring_requests(self.spark, self.path("scoring_requests"))

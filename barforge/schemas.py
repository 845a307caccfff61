"""Column names and schemas of the bar warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

#: The fixed header of a vendor file, in its seven positional columns.
CSV_HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"

#: Numeric bar columns in file order (fields 2 to 7 of a line).
PRICE_COLUMNS = ["Open", "High", "Low", "Close", "AdjClose", "Volume"]

#: Asset-class labels by landing folder.
CLASS_BY_FOLDER = {"etfs": "ETFS", "stocks": "STOCKS"}
ASSET_CLASSES = ["ETFS", "STOCKS"]

FEATURES = ["vol_moving_avg", "adj_close_rolling_med"]
LABEL = "Volume"

LANDED_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("folder", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

PRICE_LINES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

SCORING_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("route", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

#: Bronze rows: one parsed line of a landed file, tagged with its ticker and class.
BRONZE_COLUMNS = [
    "file_id",
    "line_no",
    "landed_at",
    "Date",
    *PRICE_COLUMNS,
    "Symbol",
    "SecurityName",
]

BRONZE = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("Date", T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in PRICE_COLUMNS],
        T.StructField("Symbol", T.StringType()),
        T.StructField("SecurityName", T.StringType()),
    ]
)

#: Current bronze adds the parsed calendar date after the raw date text.
CURRENT_COLUMNS = [
    "file_id",
    "line_no",
    "landed_at",
    "Date",
    "parsed_date",
    *PRICE_COLUMNS,
    "Symbol",
    "SecurityName",
]

CURRENT = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("Date", T.StringType()),
        T.StructField("parsed_date", T.DateType()),
        *[T.StructField(c, T.DoubleType()) for c in PRICE_COLUMNS],
        T.StructField("Symbol", T.StringType()),
        T.StructField("SecurityName", T.StringType()),
    ]
)

#: Silver and gold: the eleven feature-table columns, in order.
GOLD_COLUMNS = ["Date", *PRICE_COLUMNS, "Symbol", "SecurityName", *FEATURES]

GOLD = T.StructType(
    [
        T.StructField("Date", T.DateType()),
        *[T.StructField(c, T.DoubleType()) for c in PRICE_COLUMNS],
        T.StructField("Symbol", T.StringType()),
        T.StructField("SecurityName", T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in FEATURES],
    ]
)

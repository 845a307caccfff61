"""Line, date, file-name and request decoding on invented inputs."""

import datetime as dt
import math

from pyspark.sql import functions as F

from barforge.functions.dates import parse_date
from barforge.functions.filenames import symbol_from_file_name
from barforge.sources.landed import parse_lines


def _lines(spark, lines):
    rows = [(1, 1, "Date,Open,High,Low,Close,Adj Close,Volume")] + [
        (1, i + 2, line) for i, line in enumerate(lines)
    ]
    return spark.createDataFrame(rows, "file_id bigint, line_no int, line string")


def test_malformed_fields_become_null(spark):
    got = parse_lines(
        _lines(
            spark,
            [
                "2021-01-04,null,null,null,null,null,null",
                "2021-01-05,1,x,3,4,5,6",
                "2021-01-06,1,2",
                "2021-01-07,1,2,3,4,5,6,7,8,9",
                "2021-01-08,1,2,3,4,NaN,6",
                "2021-01-11,1,2,3,4,5,1.234E5\r",
                "\r",
                "2021-01-12,１,2,3,4,5,6",
            ],
        )
    ).orderBy("line_no").collect()
    assert len(got) == 7
    assert [got[0][c] for c in ("Open", "Volume")] == [None, None]
    assert got[1]["High"] is None and got[1]["Open"] == 1.0 and got[1]["Volume"] == 6.0
    assert [got[2][c] for c in ("Low", "Close", "AdjClose", "Volume")] == [None] * 4
    assert got[3]["Volume"] == 6.0
    assert math.isnan(got[4]["AdjClose"])
    assert got[5]["Volume"] == 123400.0
    # Full-width digits are not a plain number.
    assert got[6]["Open"] is None


def test_parse_date(spark):
    cases = {
        "2021-01-04": dt.date(2021, 1, 4),
        " 2021-1-4 ": dt.date(2021, 1, 4),
        "2021-01-04T23:30:00-05:00": dt.date(2021, 1, 5),
        "2021-01-04 00:00:00": dt.date(2021, 1, 4),
        "2021-01-04T00:00:00Z": dt.date(2021, 1, 4),
        "2021-01-04T00:30+01:00": dt.date(2021, 1, 3),
        "2021-01-04T10:00:00.123456": dt.date(2021, 1, 4),
        "2021-02-30": None,
        "2024-13-01": None,
        "13/01/2021": None,
        "20240105": None,
        "Date": None,
        "junk": None,
        "": None,
        "2021-01-04T25:00:00": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["d"] for r in df.select("t", parse_date(F.col("t")).alias("d")).collect()}
    assert got == cases


def test_symbols_keep_every_character(spark):
    names = ["X.B.csv", "Y$A.csv", "Z#.csv", "A B.csv", "P+Q.csv", "007.csv", "readme.txt", "ABCDE.CSV", ".csv", "ÄÖ.csv"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r["s"] for r in df.select(symbol_from_file_name(F.col("n")).alias("s")).collect()]
    assert got == ["X.B", "Y$A", "Z#", "A B", "P+Q", "007", "readme", "ABCDE", "", "ÄÖ"]


def test_line_parser_is_short_enough_for_the_jvm_to_compile(spark, tmp_path):
    """The JVM interprets methods of more than 8,000 bytes of code, which doubles the time of a parse."""
    from barforge.operators.audits import diagnose_lines

    spark.sql("SELECT 1L AS file_id, 2 AS line_no, '2021-01-04,1,1,1,1,1,1' AS line").write.parquet(f"{tmp_path}/lines")
    spark.sql("SELECT 1L AS file_id, 'A.csv' AS file_name, 'etfs' AS folder, TIMESTAMP'2021-01-05' AS landed_at").write.parquet(f"{tmp_path}/files")
    lines, files = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("lines", "files"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = diagnose_lines(lines, files)._jdf.queryExecution().executedPlan()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    stages = debug.codegenStringSeq(plan)
    assert stages.size()
    assert max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())) < 8000

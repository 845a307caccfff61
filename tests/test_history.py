"""Versions of bars, and the withdrawal of deliveries, by their laws (invented deliveries)."""

import datetime as dt
import random

import pytest
from oracle import normalise

from barforge import schemas
from barforge.operators.upsert import bars_as_of
from barforge.plans import etl
from barforge.sources.landed import tagged_bars

HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"


@pytest.fixture(scope="module")
def deliveries(spark):
    """Twelve files of four tickers, two of them landing at the same moment; dates repeat within and across files."""
    draw, files, lines = random.Random(3), [], []
    for i in range(1, 13):
        folder, name = draw.choice([("etfs", "A.csv"), ("stocks", "A.csv"), ("stocks", "B.csv")]) if i < 12 else ("etfs", "ONCE.csv")
        files.append((i, folder, name, dt.datetime(2024, 1, 5 if i in (5, 6) else i)))
        lines.append((i, 1, HEADER))
        days = [f"2021-0{draw.randint(1, 3)}-0{draw.randint(1, 4)}" for _ in range(6)] + ["junk"]
        lines += [(i, n, f"{day},1,2,0.5,1.5,{i + n},{100 * i + n}") for n, day in enumerate(days, start=2)]
    files[5] = (6, *files[4][1:])
    return spark.createDataFrame(files, schemas.LANDED_FILES), spark.createDataFrame(lines, schemas.PRICE_LINES)


def _rows(df):
    return normalise(map(tuple, df.select(sorted(df.columns)).collect()))


def test_withdrawal_equals_a_build_without_the_files(spark, deliveries, tmp_path):
    files, lines = deliveries
    wh = etl.Warehouse(str(tmp_path / "wh"))
    full = _rows(etl.run_etl(spark, lines, files, wh))
    assert _rows(etl.withdraw_files(spark, wh, files.where("file_id > 99"))) == full
    faulty = files.where("file_id in (5, 8, 9, 12)")
    rest = files.join(faulty, "file_id", "left_anti").select(*schemas.LANDED_FILES.names)
    expected = _rows(etl.run_etl(spark, lines, rest, etl.Warehouse(str(tmp_path / "rest"))))
    assert _rows(etl.withdraw_files(spark, wh, faulty)) == expected != full
    # A ticker without files left keeps no rows, and a delivery of withdrawn files changes nothing.
    assert "ONCE" not in {r["Symbol"] for r in etl.read_gold(spark, wh).union(etl.read_silver(spark, wh)).select("Symbol").collect()}
    etl.deliver_batch(spark, lines, files.where("file_id in (3, 8, 12)"), wh)
    assert _rows(etl.withdraw_files(spark, wh, faulty)) == _rows(etl.read_silver(spark, wh)) == expected
    assert not etl.read_bronze(spark, wh).where("file_id in (5, 8, 9, 12)").count()


def test_a_delivery_rewrites_only_its_months(spark, tmp_path):
    days = [f"2021-{m:02}-04" for m in range(1, 13)]
    files = [(1, "etfs", "A.csv", dt.datetime(2024, 1, 1)), (2, "stocks", "A.csv", dt.datetime(2024, 1, 1)), (3, "etfs", "B.csv", dt.datetime(2024, 1, 2))]
    lines = [(f, n, f"{day},1,2,0.5,1.5,1.4,100") for f in (1, 2) for n, day in enumerate(["Date", *days], start=1)]
    lines += [(3, 1, HEADER), (3, 2, "2021-12-06,1,2,0.5,1.5,1.4,100")]
    files, lines = spark.createDataFrame(files, schemas.LANDED_FILES), spark.createDataFrame(lines, schemas.PRICE_LINES)
    wh = etl.Warehouse(str(tmp_path / "wh"))
    etl.run_etl(spark, lines, files.where("file_id < 3"), wh)

    def stored():
        return {p for layer in ("current", "silver", "gold") for p in (tmp_path / "wh" / layer).rglob("part-*")}

    before = stored()
    etl.deliver_batch(spark, lines, files.where("file_id = 3"), wh)
    changed = before ^ stored()
    assert changed and {p.parent.name for p in changed} == {"year_month=202112"} and {p.parent.parent.name for p in changed} == {"SecurityName=ETFS"}

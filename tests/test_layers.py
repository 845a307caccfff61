"""Warehouse layers: partition round trips, write modes, source gate, class isolation."""

import datetime as dt

import pytest

from barforge import catalog, schemas
from barforge.plans import etl
from barforge.sources.landed import EmptySourceError
from oracle import normalise

HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"


def _tables(spark, names):
    """Invented deliveries: one file per (folder, name), two bars each."""
    files, lines = [], []
    for i, (folder, name) in enumerate(names, start=1):
        files.append((i, folder, name, dt.datetime(2024, 1, i)))
        lines.append((i, 1, HEADER))
        lines.append((i, 2, f"2021-01-0{i % 9 + 1},1,2,0.5,1.5,1.4,{100 * i}"))
        lines.append((i, 3, "junk,1,2,3,4,5,6"))
    return (
        spark.createDataFrame(files, schemas.LANDED_FILES),
        spark.createDataFrame(lines, schemas.PRICE_LINES),
    )


def test_bronze_round_trip_keeps_symbols(spark, tmp_path):
    names = [("etfs", "0001234.csv"), ("stocks", "Z#.csv"), ("stocks", "A B.csv"), ("stocks", "P+Q.csv"),
             ("stocks", "ÄÖ.csv"), ("etfs", "X.B.csv"), ("stocks", ".csv"), ("stocks", "Y$A.csv")]
    files, lines = _tables(spark, names)
    wh = etl.Warehouse(str(tmp_path / "wh"))
    back = etl.ingest_bronze(spark, lines, files, wh).collect()
    symbols = sorted({r["Symbol"] for r in back})
    assert symbols == sorted(["0001234", "Z#", "A B", "P+Q", "ÄÖ", "X.B", "", "Y$A"])
    assert len(back) == 2 * len(names)
    with pytest.raises(Exception):
        etl.ingest_bronze(spark, lines, files, wh, mode="error")
    again = etl.ingest_bronze(spark, lines, files, wh, mode="overwrite")
    assert normalise(map(tuple, again.collect())) == normalise(map(tuple, back))


def test_empty_class_stops_before_writing(spark, tmp_path):
    files, lines = _tables(spark, [("etfs", "AAA.csv")])
    wh = etl.Warehouse(str(tmp_path / "wh"))
    with pytest.raises(EmptySourceError):
        etl.run_etl(spark, lines, files, wh)
    from barforge.storage import path_exists

    assert not path_exists(spark, wh.bronze)


def test_rewriting_one_class_leaves_the_other(spark, sf001):
    wh = catalog.built_warehouse(spark, sf001)
    before = etl.read_silver(spark, wh)
    stocks = normalise(map(tuple, before.where("SecurityName = 'STOCKS'").collect()))
    etfs = normalise(map(tuple, before.where("SecurityName = 'ETFS'").collect()))
    etl.build_silver(spark, wh, classes=["ETFS"])
    after = etl.read_silver(spark, wh)
    assert normalise(map(tuple, after.where("SecurityName = 'STOCKS'").collect())) == stocks
    assert normalise(map(tuple, after.where("SecurityName = 'ETFS'").collect())) == etfs


def test_late_deliveries_reach_only_the_rewritten_class(spark, sf001):
    from barforge.operators import upsert

    def rows(df, label):
        return normalise(map(tuple, df.where(f"SecurityName = '{label}'").collect()))

    as_of = "2024-07-01 00:00:00"
    silver = catalog.silver_class_overwrite(spark, sf001, "STOCKS", as_of)
    earlier = etl._silver_rows(upsert.bars_as_of(catalog.stored_bars(spark, sf001), as_of))
    assert rows(silver, "STOCKS") == rows(catalog.stored_gold(spark, sf001), "STOCKS")
    assert rows(silver, "ETFS") == rows(earlier, "ETFS") != rows(catalog.stored_gold(spark, sf001), "ETFS")


def test_a_delivered_batch_leads_to_the_gold_of_a_full_run(spark, tmp_path):
    names = [("etfs", "AAA.csv"), ("stocks", "AAA.csv"), ("stocks", "BBB.csv"), ("stocks", "AAA.csv"), ("etfs", "C.csv")]
    files, lines = _tables(spark, names)
    full = etl.run_etl(spark, lines, files, etl.Warehouse(str(tmp_path / "full")))
    wh = etl.Warehouse(str(tmp_path / "batches"), gold_at=str(tmp_path / "gold"))
    etl.run_etl(spark, lines, files.where("file_id <= 3"), wh)
    with pytest.raises(FileExistsError):
        etl.publish_gold(spark, wh, mode="error")
    batch = files.where("file_id > 3")
    refreshed = etl.deliver_batch(spark, lines, batch, wh)
    expected = normalise(map(tuple, full.collect()))
    assert normalise(map(tuple, etl.read_gold(spark, wh).collect())) == expected
    # Every group that the batch touched comes back whole: AAA's and C's month and their undated bars.
    touched = full.where("(Symbol = 'AAA' and SecurityName = 'STOCKS') or Symbol = 'C'")
    assert normalise(map(tuple, refreshed.collect())) == normalise(map(tuple, touched.collect()))
    etl.deliver_batch(spark, lines, batch, wh)
    assert normalise(map(tuple, etl.read_gold(spark, wh).collect())) == expected
    # Folders follow classes and months, not tickers.
    assert {p.parent.name.split("=")[0] for p in (tmp_path / "gold").rglob("*.parquet")} == {"year_month"}


def test_incremental_refresh_matches_full_run(spark, sf001, tmp_path):
    refreshed = catalog.incremental_feature_refresh(spark, sf001)
    assert refreshed.count() > 0
    gold = catalog.stored_gold(spark, sf001)
    full = normalise(map(tuple, gold.collect()))
    # The refreshed rows are a sub-multiset of gold over all deliveries.
    from collections import Counter

    have = Counter(full)
    for row in normalise(map(tuple, refreshed.collect())):
        assert have[row] > 0
        have[row] -= 1


def test_rerun_after_a_half_finished_batch_adds_no_rows(spark, tmp_path):
    from barforge.sources.landed import tagged_bars, with_parsed_date

    files, lines = _tables(spark, [("etfs", "AAA.csv"), ("stocks", "BBB.csv")])
    wh = etl.Warehouse(str(tmp_path / "wh"))
    bars = with_parsed_date(tagged_bars(lines, files)).select(*schemas.CURRENT_COLUMNS)
    # Simulate a batch that stopped after appending its bars but before logging
    # its files: the start marks and the bronze rows exist, the log does not.
    marks = bars.select("file_id", "SecurityName", "Symbol", "landed_at").distinct()
    marks.write.parquet(wh.file_starts)
    etl._write_partitioned(bars, wh.bronze, "append")
    etl.merge_delivery(spark, wh, bars)
    etl.merge_delivery(spark, wh, bars)
    assert etl.read_bronze(spark, wh).count() == bars.count()
    assert etl.read_current(spark, wh).count() == bars.count()


def test_file_cap_leaves_out_the_last_by_name(spark):
    from barforge.sources.landed import limit_files

    rows = [(i, "stocks", f"T{i:02d}.csv", dt.datetime(2024, 1, 1)) for i in range(41)]
    rows.append((100, "etfs", "E.csv", dt.datetime(2024, 1, 1)))
    files = spark.createDataFrame(rows, schemas.LANDED_FILES)
    chosen = {r["file_name"]: r["rank"] for r in limit_files(files, 40).collect()}
    assert len(chosen) == 41 and "T40.csv" not in chosen and chosen["T00.csv"] == 1 and chosen["E.csv"] == 1
    every = {r["file_name"]: r["rank"] for r in limit_files(files, None).collect()}
    assert every["T40.csv"] == 41 and len(every) == 42


def test_reports_read_few_files_however_many_tickers_there_are(spark, tmp_path):
    names = [(folder, f"T{i}.csv") for folder in ("etfs", "stocks") for i in range(14)]
    files, lines = _tables(spark, names)
    files.coalesce(1).write.parquet(str(tmp_path / "landed_files.parquet"))
    lines.coalesce(1).write.parquet(str(tmp_path / "price_lines.parquet"))
    bars = catalog.stored_bars(spark, str(tmp_path))
    assert bars.count() == 2 * len(names)
    assert len(bars.inputFiles()) < len(names) / 2


def test_months_can_be_replaced_by_a_part_of_their_own_rows(spark, tmp_path):
    files, lines = _tables(spark, [("etfs", "AAA.csv"), ("stocks", "BBB.csv")])
    wh = etl.Warehouse(str(tmp_path / "wh"))
    etl.run_etl(spark, lines, files, wh)
    stored = etl.read_current(spark, wh)
    parts = etl.parts_of(stored)
    etl.write_parts(etl.read_parts(spark, wh.current, schemas.CURRENT, parts).where("Symbol = 'AAA'"), wh.current, parts)
    assert [r["Symbol"] for r in etl.read_current(spark, wh).collect()] == ["AAA", "AAA"]

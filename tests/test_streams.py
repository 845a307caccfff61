"""Streams end where batch jobs end, whatever the batch sizes and restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from barforge import catalog, schemas
from barforge.operators.audits import diagnose_lines
from barforge.plans import etl
from barforge.sources.tables import LandingTables
from barforge.streaming import requests as stream_requests
from oracle import normalise


def _rows(df):
    return normalise(tuple(r) for r in df.collect())


def _stage_listing(spark, files, folder, prefix, chunks):
    """Write part of the file listing into the stream folder as several
    Parquet files, oldest landings first."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    os.makedirs(folder, exist_ok=True)
    ordered = files.orderBy("landed_at", "file_id").toPandas()
    ordered["landed_at"] = ordered["landed_at"].dt.tz_localize("UTC")
    size = max(1, len(ordered) // chunks + 1)
    for i in range(0, len(ordered), size):
        schema = pa.schema(
            [("file_id", pa.int64()), ("folder", pa.string()), ("file_name", pa.string()),
             ("landed_at", pa.timestamp("us", tz="UTC"))]
        )
        table = pa.Table.from_pandas(ordered.iloc[i : i + size], schema=schema, preserve_index=False)
        pq.write_table(table, f"{folder}/{prefix}{i:05d}.parquet")


def test_scoring_stream_equals_batch(spark, sf001):
    streamed = catalog.score_request_stream(spark, sf001)
    batch = catalog.score_json_requests(spark, sf001)
    assert _rows(streamed) == _rows(batch)


def test_dedup_keeps_spaced_retries(spark, tmp_path):
    t0 = dt.datetime(2024, 3, 1, 12, 0, 0)
    minutes = [0, 3, 9, 10, 12, 25, 25]
    rows = [(7, t0 + dt.timedelta(minutes=m), None, "/", "GET", None, None) for m in minutes]
    rows.append((8, t0, None, "/", "GET", None, None))
    src = tmp_path / "requests"
    spark.createDataFrame(rows, schemas.SCORING_REQUESTS).coalesce(1).write.parquet(str(src))
    query = stream_requests.start_dedup_stream(spark, str(src), str(tmp_path / "out"), str(tmp_path / "cp"))
    query.awaitTermination()
    kept = stream_requests.kept_requests(spark, str(tmp_path / "out")).collect()
    got = sorted((r["request_id"], r["received_at"]) for r in kept)
    want = sorted([(7, t0), (7, t0 + dt.timedelta(minutes=10)), (7, t0 + dt.timedelta(minutes=25)), (8, t0)])
    assert got == want


def test_scoring_stream_resumes_without_loss_or_repeats(spark, sf001, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    requests = LandingTables(spark, sf001).scoring_requests().orderBy("received_at", "request_id").toPandas()
    for c in ("received_at", "sent_at"):
        requests[c] = requests[c].dt.tz_localize("UTC")
    schema = pa.schema(
        [("request_id", pa.int64()), ("received_at", pa.timestamp("us", tz="UTC")),
         ("sent_at", pa.timestamp("us", tz="UTC")), ("route", pa.string()), ("method", pa.string()),
         ("content_type", pa.string()), ("body", pa.string())]
    )
    src = tmp_path / "requests"
    src.mkdir()
    half = len(requests) // 2
    wh = catalog.trained_warehouse(spark, sf001)
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    for i, part in enumerate((requests.iloc[:half], requests.iloc[half:])):
        pq.write_table(pa.Table.from_pandas(part, schema=schema, preserve_index=False), str(src / f"r{i}.parquet"))
        # Each run processes what has arrived and stops; the next resumes from the checkpoint.
        stream_requests.start_scoring_stream(spark, str(src), wh.model, out, cp, max_files_per_trigger=1).awaitTermination()
    streamed = spark.read.parquet(out).select(
        "request_id", "received_at", "moving_average", "rolling_median", "prediction", "error"
    )
    assert _rows(streamed) == _rows(catalog.score_json_requests(spark, sf001))


def test_dedup_stream_matches_rule_on_the_log(spark, sf001):
    rows = LandingTables(spark, sf001).scoring_requests().select("request_id", "received_at").collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r["request_id"], []).append(r["received_at"])
    want = []
    for rid, times in by_id.items():
        last = None
        for ts in sorted(times):
            if last is None or ts >= last + dt.timedelta(minutes=10):
                want.append((rid, ts))
                last = ts
    got = [(r["request_id"], r["received_at"]) for r in catalog.request_stream_dedup(spark, sf001).collect()]
    assert sorted(got) == sorted(want)


def test_rate_stream_counts_unordered_requests(spark, sf001, tmp_path):
    source, log, checkpoint = (str(tmp_path / name) for name in ("requests", "log", "checkpoint"))
    requests = LandingTables(spark, sf001).scoring_requests()
    requests.repartition(4, F.xxhash64("request_id", "received_at")).write.parquet(source)
    stream_requests.start_rate_stream(spark, source, log, checkpoint, max_files_per_trigger=1).awaitTermination()
    assert _rows(stream_requests.window_counts(spark, log)) == _rows(stream_requests.count_windows(requests))


def test_delivered_batches_complete_the_quarantine(spark, sf001, tmp_path):
    t = LandingTables(spark, sf001)
    lines, files = t.price_lines(), t.landed_files()
    wh = etl.Warehouse(str(tmp_path / "wh"))
    for part in (0, 1, 1):
        etl.deliver_batch(spark, lines, files.where(F.col("file_id") % 2 == part), wh)
    whole = diagnose_lines(lines, files).where("reason IS NOT NULL").select("file_id", "line_no", "line", "reason")
    assert _rows(etl.read_quarantine(spark, wh)) == _rows(whole)


@pytest.mark.parametrize("hours", [None, 30])
def test_dedup_stream_takes_requests_in_any_order(spark, tmp_path, hours):
    # Invented retries: 40 ids, each received every few minutes over one day.
    start = dt.datetime(2024, 3, 1)
    times = [(i, start + dt.timedelta(minutes=(i * 37 + k * (3 + i % 9)) % 1440)) for i in range(40) for k in range(30)]
    source, out, checkpoint = (str(tmp_path / name) for name in ("requests", "out", "checkpoint"))
    rows = [(i, t, None, "/", "GET", None, None) for i, t in times]
    # The last file is from two days later, so that it closes all others.
    rows_later = [(i, t + dt.timedelta(days=2), None, "/", "GET", None, None) for i, t in times[:50]]
    delay = dt.timedelta(hours=hours) if hours else None
    for part in (rows[::3], rows[1::3], rows[2::3], rows_later):
        spark.createDataFrame(part, schemas.SCORING_REQUESTS).coalesce(1).write.mode("append").parquet(source)
        # Each run resumes from the checkpoint.
        stream_requests.start_dedup_stream(spark, source, out, checkpoint, max_delay=delay).awaitTermination()
    want, last = [], {}
    for i, t in sorted({(r[0], r[1]) for r in rows + rows_later}):
        if i not in last or t >= last[i] + dt.timedelta(minutes=10):
            want.append((i, t))
            last[i] = t
    got = [(r["request_id"], r["received_at"]) for r in stream_requests.kept_requests(spark, out).collect()]
    assert sorted(got) == want
    closed = spark.read.schema(schemas.SCORING_REQUESTS).parquet(f"{out}/kept").count()
    assert closed > 0 if hours else closed == 0

"""Approximate reports stay within their stated error against exact answers
computed in Python from the same rows (sf0.01)."""

import math

from pyspark.sql import functions as F

from barforge import catalog
from barforge.functions.dates import utc_date
from barforge.sources.landed import file_tags
from barforge.sources.tables import LandingTables


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    exact_rank = max(1, math.ceil(q * n))
    tolerance = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - exact_rank) <= tolerance for r in ranks)


def test_volume_quantiles_within_one_percent_of_rank(spark, sf001):
    rows = catalog.drop_incomplete(spark, sf001).select("SecurityName", "Volume").collect()
    by_class = {}
    for r in rows:
        by_class.setdefault(r["SecurityName"], []).append(r["Volume"])
    for row in catalog.approx_volume_quantiles(spark, sf001).collect():
        values = by_class[row["SecurityName"]]
        assert row["n"] == len(values)
        for name, q in (("p01", 0.01), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p99", 0.99)):
            assert _rank_ok(values, q, row[name]), (row["SecurityName"], name)


def test_latency_quantiles_within_one_percent_of_rank(spark, sf001):
    req = LandingTables(spark, sf001).scoring_requests().where(F.col("sent_at").isNotNull())
    rows = req.select(
        utc_date(F.col("received_at")).alias("day"),
        "route",
        ((F.unix_micros("received_at") - F.unix_micros("sent_at")) / 1e6).alias("lat"),
    ).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r["day"], r["route"]), []).append(r["lat"])
    for row in catalog.request_latency_quantiles(spark, sf001).collect():
        values = groups[(row["day"], row["route"])]
        assert row["n"] == len(values)
        for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert _rank_ok(values, q, row[name])


def test_distinct_tickers_within_five_percent(spark, sf001):
    files = LandingTables(spark, sf001).landed_files()
    tagged = files.join(file_tags(files).select("file_id", "Symbol"), "file_id")
    exact = {}
    for r in tagged.select(utc_date(F.col("landed_at")).alias("day"), "folder", "Symbol").collect():
        exact.setdefault((r["day"], r["folder"]), set()).add(r["Symbol"])
    for row in catalog.approx_distinct_tickers(spark, sf001).collect():
        n = len(exact[(row["day"], row["folder"])])
        if n <= 20:
            assert row["tickers"] == n
        else:
            assert abs(row["tickers"] - n) <= round(0.05 * n)

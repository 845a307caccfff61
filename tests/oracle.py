"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("landed_files", "price_lines", "scoring_requests")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}"))
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row: tuple):
    return tuple((x is None, repr(x)) for x in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=_key)


def assert_same(spark_df, folder: str, sql: str) -> None:
    got = normalise(tuple(r) for r in spark_df.collect())
    want = normalise(duck_rows(folder, sql))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"

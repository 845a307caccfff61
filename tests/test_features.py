"""Month-bounded features on small hand-built bars (invented rows)."""

import datetime as dt
import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from barforge import schemas
from barforge.operators.features import add_features
from barforge.operators.upsert import current_bars

D = dt.date
# (class, ticker, date, AdjClose, Volume, expected vol_moving_avg, expected median)
ROWS = [
    ("STOCKS", "AAA", D(2021, 1, 26), 10.0, 100.0, 100.0, 10.0),
    ("STOCKS", "AAA", D(2021, 1, 27), 20.0, 200.0, 150.0, 15.0),
    ("STOCKS", "AAA", D(2021, 1, 28), 90.0, 101.0, 133.7, 55.0),
    ("STOCKS", "AAA", D(2021, 1, 29), 30.0, 100.0, 125.3, 60.0),
    ("STOCKS", "AAA", D(2021, 2, 1), 40.0, 500.0, 500.0, 40.0),
    ("STOCKS", "AAA", D(2021, 2, 2), None, None, 500.0, 40.0),
    ("STOCKS", "AAA", D(2021, 2, 3), 50.0, 0.0, 250.0, 50.0),
    ("STOCKS", "AAA", D(2021, 2, 22), 70.0, 100.0, 200.0, 60.0),
    ("STOCKS", "AAA", D(2022, 1, 3), 5.0, 7.0, 7.0, 5.0),
    ("ETFS", "AAA", D(2021, 1, 27), 1000.0, 9000.0, 9000.0, 1000.0),
    ("STOCKS", "B.B", D(2021, 1, 4), None, None, None, None),
    ("STOCKS", "B.B", None, 3.0, 30.0, 30.0, 3.0),
    ("STOCKS", "DUP", D(2021, 1, 4), 1.0, 10.0, 20.0, 1.0),
    ("STOCKS", "DUP", D(2021, 1, 4), 3.0, 30.0, 20.0, 2.0),
]


def _bars(spark, rows):
    data = []
    for i, (cls, sym, day, adj, vol, *_rest) in enumerate(rows):
        data.append(
            (
                1, i + 2, dt.datetime(2024, 1, 1), str(day) if day else "junk", day,
                1.0, 1.0, 1.0, 1.0, adj, vol, sym, cls,
            )
        )
    return spark.createDataFrame(data, schemas.CURRENT)


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=0, abs_tol=1e-9)


def test_features_on_edge_cases(spark):
    got = add_features(_bars(spark, ROWS)).orderBy("line_no").collect()
    assert len(got) == len(ROWS)
    for row, (_, sym, day, _, _, want_avg, want_med) in zip(got, ROWS):
        assert _same(row["vol_moving_avg"], want_avg), (sym, day, row["vol_moving_avg"], want_avg)
        assert _same(row["adj_close_rolling_med"], want_med), (sym, day, row["adj_close_rolling_med"])


def test_nan_propagates(spark):
    rows = [
        ("STOCKS", "NAN", D(2021, 3, 1), float("nan"), float("nan"), None, None),
        ("STOCKS", "NAN", D(2021, 3, 2), 2.0, 4.0, None, None),
    ]
    got = add_features(_bars(spark, rows)).orderBy("line_no").collect()
    assert math.isnan(got[1]["vol_moving_avg"])
    assert math.isnan(got[1]["adj_close_rolling_med"])


def test_features_do_not_depend_on_partitioning(spark):
    bars = _bars(spark, ROWS)
    a = add_features(bars.repartition(1)).drop("year", "month").collect()
    b = add_features(bars.repartition(7, "line_no")).drop("year", "month").collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_latest_file_wins_and_undated_rows_stay(spark):
    data = [
        (1, 2, dt.datetime(2024, 1, 1), "2021-01-04", D(2021, 1, 4), 1.0, 1.0, 1.0, 1.0, 1.0, 10.0, "X", "ETFS"),
        (2, 2, dt.datetime(2024, 2, 1), "2021-01-04", D(2021, 1, 4), 1.0, 1.0, 1.0, 1.0, 2.0, 20.0, "X", "ETFS"),
        (2, 3, dt.datetime(2024, 2, 1), "2021-01-04", D(2021, 1, 4), 1.0, 1.0, 1.0, 1.0, 3.0, 30.0, "X", "ETFS"),
        (1, 3, dt.datetime(2024, 1, 1), "junk", None, 1.0, 1.0, 1.0, 1.0, 4.0, 40.0, "X", "ETFS"),
        (3, 2, dt.datetime(2024, 2, 1), "2021-01-04", D(2021, 1, 4), 1.0, 1.0, 1.0, 1.0, 5.0, 50.0, "X", "ETFS"),
    ]
    bars = spark.createDataFrame(data, schemas.CURRENT)
    kept = {(r["file_id"], r["line_no"]) for r in current_bars(bars).collect()}
    # File 3 ties file 2 on landing time and wins on the greater id; the
    # undated bar of file 1 is kept.
    assert kept == {(3, 2), (1, 3)}


def test_plan_shares_one_exchange_for_both_windows(spark):
    bars = _bars(spark, ROWS).where(F.col("parsed_date").isNotNull())
    from barforge.operators.features import _dated_features, with_calendar_parts

    plan = _dated_features(with_calendar_parts(bars))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_undated_bars_follow_value_order(spark):
    from barforge.operators.features import MEDIAN_ORDER, _undated_features, two_bar_median, with_calendar_parts

    rows = [("STOCKS", "U", None, float(v % 7), float(v), None, None) for v in range(40)]
    rows += [("ETFS", "U", None, None, 5.0, None, None), ("ETFS", "U", None, 2.0, None, None, None)]
    undated = with_calendar_parts(_bars(spark, rows))
    got = {r["line_no"]: (r["vol_moving_avg"], r["adj_close_rolling_med"]) for r in _undated_features(undated).collect()}
    ticker = Window.partitionBy("SecurityName", "Symbol")
    before = F.lag("AdjClose").over(ticker.orderBy(*MEDIAN_ORDER[1:]))
    plain = undated.select("line_no", F.avg("Volume").over(ticker), two_bar_median(F.col("AdjClose"), before))
    assert got == {r[0]: (r[1], r[2]) for r in plain.collect()}


def test_winning_file_is_a_partial_hash_aggregate(spark):
    bars = _bars(spark, ROWS)
    plan = current_bars(bars)._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
    assert "SortAggregate" not in plan

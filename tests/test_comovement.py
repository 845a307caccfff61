"""Peers by daily returns, against a plain comparison of every pair."""

import datetime as dt

import numpy as np
import pytest

from barforge.operators import comovement

SCHEMA = "SecurityName string, Symbol string, parsed_date date, line_no long, rebased_adj_close double, basis_file_id long"
START, END = dt.date(2023, 1, 1), dt.date(2023, 12, 31)


def _plain(rows, least_days, peers):
    series = {}
    for name, symbol, day, line, price, basis in rows:
        if day and price and np.isfinite(price) and price > 0:
            known = series.setdefault((name, symbol), {})
            known[day] = max(known.get(day, (-1,)), (line, price, basis))
    changes = {}
    for ticker, known in series.items():
        days = sorted(known)
        changes[ticker] = {
            (a, b): known[b][1] / known[a][1] - 1 for a, b in zip(days, days[1:]) if START <= b <= END and known[a][2] == known[b][2]
        }
    found = []
    for ticker, own in changes.items():
        best = []
        for peer, others in changes.items():
            shared = sorted(own.keys() & others.keys())
            x, y = [own[d] for d in shared], [others[d] for d in shared]
            if peer != ticker and len(shared) >= least_days and len(set(x)) > 1 and len(set(y)) > 1:
                best.append((-round(float(np.corrcoef(x, y)[0, 1]), 6), *peer, len(shared)))
        found += [(*ticker, rank, *b[1:], -b[0]) for rank, b in enumerate(sorted(best)[:peers], 1)]
    return sorted(found)


@pytest.mark.parametrize("block_tickers", [1024, 5])
def test_peers_equal_a_comparison_of_every_pair(spark, block_tickers):
    """Made-up series with gaps, changes of basis, constant prices, copies, repeated dates and bad prices."""
    random = np.random.default_rng(5)
    market, rows = random.normal(0, 0.01, 80).tolist(), []
    for ticker in range(24):
        price, own = 100.0, random.normal(0, 0.01, 80).tolist()
        for day in range(80):
            price *= 1 + market[day] + own[day] * (ticker % 4)
            date = dt.date(2022, 12, 20) + dt.timedelta(days=day)
            if random.random() < 0.05:
                continue
            shown = 7.0 if ticker == 3 else 1e6 * price if (ticker, day) == (8, 40) else price
            rows.append(("ETFS" if ticker % 3 else "STOCKS", f"T{ticker:02}", date, day, shown, int(ticker == 6 and day > 50)))
    rows += [("STOCKS", "COPY", *r[2:]) for r in rows if r[1] == "T05"] + [("ETFS", "COPY", *r[2:]) for r in rows if r[1] == "T05"]
    rows += [("ETFS", "T01", dt.date(2023, 1, 9), 500, 3.0, 0), ("ETFS", "T02", dt.date(2023, 1, 9), 501, float("nan"), 0)]
    rows += [("ETFS", "T04", None, 502, 3.0, 0), ("ETFS", "T04", dt.date(2023, 1, 10), 503, None, 0), ("ETFS", "FEW", END, 1, 3.0, 0)]
    returns = comovement.daily_returns(spark.createDataFrame(rows, SCHEMA), START, END)
    got = sorted(tuple(r) for r in comovement.top_peers(returns, 4, 30, block_tickers).collect())
    want = _plain(rows, 30, 4)
    assert [g[:6] for g in got] == [w[:6] for w in want] and len(want) > 80
    assert [g[6] for g in got] == pytest.approx([w[6] for w in want], abs=1.5e-6)


def test_no_bars_have_no_peers(spark):
    returns = comovement.daily_returns(spark.createDataFrame([], SCHEMA), START, END)
    assert comovement.top_peers(returns).collect() == []


def test_tiles_of_a_block_find_the_same_peers(spark):
    """Made-up returns; a large block, compared in small tiles, sends each ticker to fewer tasks."""
    random = np.random.default_rng(8)
    days, market = [(d << 32) + d - 1 for d in range(40)], random.normal(0, 1, 40)
    rows = [("ETFS", f"T{i:02}", days, (market + random.normal(0, 1 + i % 3, 40)).tolist()) for i in range(33)]
    rows += [("STOCKS", *r[1:]) for r in rows[::7]]
    returns = spark.createDataFrame(rows, "SecurityName string, Symbol string, days array<long>, returns array<double>")
    whole, *tiled = (sorted(comovement.top_peers(returns, 3, 30, b, t).collect()) for b, t in ((1000, 1000), (1000, 7), (20, 7)))
    assert len(whole) == 3 * len(rows)
    for found in tiled:
        assert [r[:6] for r in found] == [r[:6] for r in whole]
        assert [r[6] for r in found] == pytest.approx([r[6] for r in whole], abs=1.5e-6)

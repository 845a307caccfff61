"""Periodic runs against a search over all periods, on invented sequences."""

import random

import numpy as np

from barforge.llm.periodic_runs import find_runs, runs_of, strongest


def _all_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period)
    return sorted((*run, period) for run, period in found.items())


def test_runs_equal_a_search_over_all_periods():
    draw = random.Random(5)
    for _ in range(3000):
        words = [draw.randrange(draw.choice([1, 2, 3])) for _ in range(draw.randrange(50))]
        if words and draw.random() < 0.5:
            start, period = draw.randrange(len(words)), draw.randint(1, 5)
            words[start + period :] = [words[start + i % period] for i in range(len(words) - start - period)]
        assert runs_of(np.array(words, np.int64)) == _all_runs(words)


def test_texts_are_cut_to_the_first_period(spark):
    long = [f"w{i * i % 101}" for i in range(300)]
    rows = {
        1: ("one  a b a b\ta b a b c", [(1, 8, 2)], "one a b c"),
        2: ("x " * 5, [], "x x x x x"),
        3: (" x" * 6, [(0, 6, 1)], "x"),
        4: (None, [], ""),
        5: (" \n ", [], ""),
        6: (" ".join(long * 6), None, None),
        7: ("é a é a é a é a x x x x x x x", [(0, 8, 2), (8, 7, 1)], "é a x"),
        8: ("one  a b a b\ta b a b c", [(1, 8, 2)], "one a b c"),
    }
    docs = spark.createDataFrame([(i, text, 0, "r") for i, (text, _, _) in rows.items()], "doc_id long, text string, n_words int, runs string")
    got = {r["doc_id"]: r for r in find_runs(docs).withColumn("best", strongest()).collect()}
    assert len(got) == len(rows)
    for i, (text, runs, rest) in rows.items():
        words = (text or "").split()
        assert [tuple(r) for r in got[i]["runs"]] == (_all_runs(words) if runs is None else runs)
        assert rest is None or got[i]["collapsed"] == rest
        assert got[i]["n_words"] == len(words)
    # Four periods of two words lose to seven of one.
    assert tuple(got[7]["best"]) == (8, 7, 1) and got[2]["best"] is None
    assert find_runs(docs.limit(0)).count() == 0

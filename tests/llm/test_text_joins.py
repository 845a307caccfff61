"""Text joins against plain comparisons of all pairs."""

import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from barforge.llm import jaccard_join, passage_dedup
from barforge.llm.components import connected_components
from barforge.llm.stored import stored
from barforge.llm.suffix_order import suffix_order


@given(st.text("abc", max_size=40).map(str.encode))
def test_suffix_order_sorts_suffixes(text):
    assert suffix_order(text) == sorted(range(len(text)), key=lambda i: text[i:])


def _grams(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def _components(ids, links):
    lowest = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return lowest


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_jaccard_components_equal_all_pairs(spark, texts, monkeypatch, words, percent):
    # Small limits, so that pivots and blocks work on these few texts too.
    monkeypatch.setattr(jaccard_join, "SMALL_REGION", 2)
    monkeypatch.setattr(jaccard_join, "BLOCK", 3)
    base = texts[0][1].split()
    variants = [" ".join(w if i % 80 != k else f"v{k}" for i, w in enumerate(base)) for k in range(12)]
    rows = texts + [(1000 + k, v) for k, v in enumerate(variants)]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, node long, component_id long")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.jaccard_components(docs, words, percent / 100).collect()}
    sets = {i: _grams(t, words) for i, t in rows}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    lowest = _components(sets, links)
    assert got == {i: (len(s), lowest[i]) for i, s in sets.items()}


def test_repeats_equal_all_windows(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, id string")
    got = {r["doc_id"]: bytes(r["kept"]) for r in passage_dedup.remove_repeats(docs).collect()}
    seen, expected = set(), {}
    for i, text in texts:
        data = (text or "").encode()
        windows = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        expected[i] = bytes(b for k, b in enumerate(data) if k not in gone)
        seen.update(windows)
    assert got == expected


def test_whole_copies_share_no_places(spark, monkeypatch):
    rows = {}

    def count(df, label):
        df = stored(df, label)
        rows[label] = df.count()
        return df

    monkeypatch.setattr(passage_dedup, "stored", count)
    text = " ".join(f"word{i * i}" for i in range(2000))
    docs = spark.createDataFrame([(i, text) for i in range(5)], "doc_id long, text string")
    removed = {r["doc_id"]: r["n_removed"] for r in passage_dedup.remove_repeats(docs).collect()}
    assert removed == {i: len(text) if i else 0 for i in range(5)}
    assert rows["shared-keys"] == 0

    near = spark.createDataFrame([(i, f"{text} end {i}") for i in range(5)], "doc_id long, text string")
    removed = {r["doc_id"]: r["n_removed"] for r in passage_dedup.remove_repeats(near).collect()}
    assert removed == {i: len(text) + 5 if i else 0 for i in range(5)}
    assert rows["shared-keys"] > 500


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.jaccard_components(docs).isEmpty()
    assert passage_dedup.remove_repeats(docs).isEmpty()


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 50), (60, None)], "a long, b long")
    assert {r["component"] for r in connected_components(links, "a", "b").collect()} == {0}


def test_cells_are_shuffled_once(spark):
    from barforge.llm.jaccard_join import shared_cells

    texts = spark.createDataFrame([(1, [10, 11]), (2, [11, 12]), (2, [11, 12]), (3, [13])], "node long, cells array<long>")
    shared = shared_cells(texts)
    assert sorted((r["region"], r["node"]) for r in shared.collect()) == [(11, 1), (11, 2)]
    assert "ReusedExchange" in shared._jdf.queryExecution().executedPlan().toString()


def test_sketches_differ_in_no_more_bits_than_sets_do_in_ngrams():
    draws = np.random.default_rng(3)
    pool = np.unique(draws.integers(1, 1 << 52, 4000).astype(np.uint64))
    sets = [np.sort(draws.choice(pool, n, replace=False)) for n in (1, 40, 300, 300, 2500)]
    sets += [sets[2][5:], np.union1d(sets[3], pool[:9])]
    found = jaccard_join.sketches(np.concatenate(sets), np.array([len(s) for s in sets])).reshape(len(sets), -1)
    for a, x in zip(sets, found):
        for b, y in zip(sets, found):
            assert np.bitwise_count(x ^ y).sum() <= len(np.setxor1d(a, b))
    assert np.bitwise_count(found[2] ^ found[3]).sum() > 100


def test_sets_without_common_ngrams_link_with_none():
    sets = [np.array(s, np.uint64) for s in ([1, 2, 3], [7, 8], [1, 2, 3, 4], [9])]
    assert jaccard_join._links_within(sets, 0.7).tolist() == [0, 1, 0, 3]

"""Shards of nearly equal size that keep equal texts together."""

import zlib
from collections import defaultdict

import pytest

from barforge.llm import sharding


def _shards(spark, texts, shards):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.shard_by_size(docs, shards).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    sizes, slots, of_text = [0] * shards, defaultdict(list), defaultdict(set)
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        of_text[data].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return sizes, of_text


@pytest.mark.parametrize("range_rows", [20_000, 100])
def test_equal_texts_share_a_shard_if_they_fit(spark, monkeypatch, range_rows):
    """Made-up texts: one with a third of all bytes, pairs of long ones, groups of half a shard, and many short ones."""
    monkeypatch.setattr(sharding, "RANGE_ROWS", range_rows)
    hot, pairs, halves = ["hot " * 25] * 1500, [f"{i} " * 800 for i in range(10)] * 2, [f"group {i}" * 10 for i in range(6)] * 100
    short = [f"text {i % 1700} " * (i % 7 + 1) for i in range(3400)] + [None, "", "é"]
    sizes, of_text = _shards(spark, hot + pairs + halves + short, 8)
    assert max(sizes) - min(sizes) < 0.01 * sum(sizes) / 8
    assert [text for text, found in of_text.items() if len(found) > 1] == [hot[0].encode()]


def test_small_tables(spark):
    assert _shards(spark, [], 4)[0] == [0] * 4
    assert sum(_shards(spark, [None, None, "a"], 4)[0]) == 25

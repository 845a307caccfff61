"""The other operators by their laws, on small invented rows."""

import html
import math
import os
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barforge.llm import embedding_dedup, html_text, importance, licenses, mixing, packing, passage_dedup, quality_rules, sharding
from barforge.llm.queries import tokenizer_json


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, 7) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long")


def test_packing_round_trip(docs, texts):
    tokenizer = Tokenizer.from_str(tokenizer_json())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, tokenizer_json(), end_id=2, capacity=64).collect():
        pieces[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in texts:
        ids = [x for _, part in sorted(pieces[i]) for x in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] == 64 or (ends[-1] < 64 and ends[-1] & (ends[-1] - 1) == 0)


def test_special_tokens_in_texts_keep_their_ids(spark):
    docs = spark.createDataFrame([(1, "a <|startoftext|> b")], "doc_id long, text string")
    (row,) = packing.pack(docs, tokenizer_json(), end_id=2, capacity=4).collect()
    assert np.frombuffer(row["ids"], "<u4").tolist() == [320, 49406, 321, 2]


def test_window_is_filled_as_well_as_possible():
    chosen = packing.fill_window({7: 2, 5: 3, 4: 1}, 20)
    assert sum(chosen) == 19 or sum(chosen) == 20
    assert sum(packing.fill_window({6: 5}, 20)) == 18


def test_shards_are_even_and_slots_have_no_gaps(spark):
    docs = spark.createDataFrame([(i, "x" * (i % 50)) for i in range(2000)], "doc_id long, text string")
    rows = sharding.shard_by_size(docs, 8).collect()
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == 2000 and max(sizes.values()) - min(sizes.values()) < 150
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_mixing_keeps_every_text_and_respects_the_limit(docs):
    mixed = mixing.mix(docs, max_repeats=2.0)
    assert mixed.columns == [*docs.columns, "epoch", "block_order", "text_order"]
    assert {r[0] for r in mixed.select("doc_id").collect()} == {r[0] for r in docs.select("doc_id").collect()}
    assert mixed.agg(F.max("epoch")).first()[0] <= 2


def test_mixing_without_words_and_with_names_of_its_own(spark):
    schema = "doc_id long, text string, source string, epoch string, block_order string"
    for rows in ([], [(1, None, "a", "x", "y"), (2, " ", None, "x", "y")]):
        mixed = mixing.mix(spark.createDataFrame(rows, schema)).collect()
        assert [(r["doc_id"], r["epoch"]) for r in sorted(mixed)] == [(row[0], 0) for row in rows]


def test_passages_are_cut_beside_columns_of_the_same_names(spark):
    part = "a passage of more than fifty bytes that both of these texts hold"
    docs = spark.createDataFrame([(1, part, "x", 1), (2, f"so {part}", "x", 1)], "doc_id long, text string, kept string, n_bytes int")
    rows = {r["doc_id"]: r for r in passage_dedup.remove_repeats(docs, as_text=True).collect()}
    assert (rows[1]["kept"], rows[2]["kept"]) == (part, "so ") and rows[2]["n_bytes"] == len(part) + 3
    assert rows[2]["n_removed"] == len(part) and rows[2]["n_spans"] == 1
    assert passage_dedup.remove_repeats(docs.limit(0)).count() == 0


def test_temperature_meets_entropy():
    weights, exponent = mixing.temperature_weights({"a": 900, "b": 90, "c": 10}, entropy=0.8)
    assert 0 < exponent < 1
    assert math.isclose(-sum(w * math.log(w) for w in weights.values()), 0.8, abs_tol=1e-6)


def test_vectors_link_by_cosine(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(30, 24))
    vectors = np.concatenate([base, base[:10] * 2, base[:10] + rng.normal(size=(10, 24)) * 0.02]).tolist()
    rows = [(i, v, i % 10 % 2) for i, v in enumerate(vectors)]
    odd = [(100, None, 1), (101, [0.0] * 24, 1), (102, [None, *vectors[0][1:]], 1), (103, [float("nan")] * 24, 1), (104, vectors[0], None), (105, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_dedup.dedup_vectors(table).collect()}
    for i, v, label in rows:
        near = [j for j, w, other in rows if other == label and np.dot(v, w) >= 0.98 * np.linalg.norm(v) * np.linalg.norm(w)]
        assert got[i] == (len(near) - 1, min(near))
    assert all(got[i] == (0, i) for i, _, _ in odd)


def test_main_text(spark):
    article = "<article><h1>A &amp; B</h1><p>One <b>two</b>\n three<p>Four</article>"
    page = f"<html><head><title>t</title></head><body><nav>menu</nav><div class='ad'>buy</div>{article}<div id=comments><p>nice</div><footer>f</footer>"
    bare = "<body><div class='site-header'>x</div><div><h2>Head</h2>text<p>more</div><form>f</form><script>var t='</p>'</script>"
    rows = [(1, "http://a.example/x", page), (2, None, bare), (3, "http://a.example/y", None), (4, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()}
    assert got == {1: f"{html.unescape('A &amp; B')}\nOne two three\nFour", 2: "Head\ntext\nmore", 3: "", 4: ""}


@pytest.fixture(scope="module")
def host_texts(spark):
    """Invented pages of three hosts: with articles, without, and with an id of its own on every page."""
    notice = "<p>Tell your friends about us.</p>"
    rows = []
    for i in range(12):
        quote = "<blockquote>Only here.</blockquote>" if i == 3 else ""
        rows.append((i, "http://a.example/", f"<article><h1>Title {i}</h1><p>Text {i}</p>{notice}</article>"))
        rows.append((100 + i, "http://b.example/", f"<div><h2>Title {i}</h2><p>Text {i}</p>{quote}</div><div><p>Made with care.</p></div>"))
        rows.append((200 + i, "http://c.example/", f"<div id='post-{i}' class='post post-{i}'><p>Text {i}</p>{notice}</div>"))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()}


def test_template_text_within_articles_is_left_out(host_texts):
    assert all(host_texts[i] == f"Title {i}\nText {i}" for i in range(12))


def test_text_of_one_page_is_no_template_text(host_texts):
    assert host_texts[103].split("\n")[:3] == ["Title 3", "Text 3", "Only here."]


def test_ids_of_single_pages_do_not_hide_the_template(host_texts):
    assert all(host_texts[200 + i] == f"Text {i}" for i in range(12))


@pytest.mark.parametrize(
    "page",
    [
        "<div class='content-sidebar-wrap'><article>{}</article><div class=sidebar>x</div></div>",
        "<div class=no-sidebar><article>{}</article></div>",
        "<body><form><nav>menu</nav><article>{}</article></form>",
        "<article class='category-search comments-open'>{}<div class=share>x</div></article>",
        "<div class=no-sidebar><article>{}</article></div><div>" + "long text beside it " * 20 + "</div>",
        "<div class='page has-header header'><div>{}</div></div><div class=ad>x</div>",
    ],
)
def test_marks_around_the_article_do_not_drop_it(page):
    assert html_text.main_text(page.format("<h1>Title</h1><p>The text itself.</p>")) == "Title\nThe text itself."


def test_deep_pages_are_read_whole():
    deep = "<div>" * 5000 + "deep<nav>menu</nav>" + "</div>" * 5000
    assert html_text.main_text(f"<div><article><p>One</p>{deep}<p>Two</p></article></div><p>x</p>") == "One\ndeep\nTwo"


def test_licenses_inherit_from_nearest_directory(spark):
    rows = [
        (1, "a/LICENSE", "Released under the MIT License."),
        (2, "a/b/c/x.py", "code"),
        (3, "a/b/LICENSE.txt", "Licensed under the Apache License, Version 2.0."),
        (4, "a/y.py", "# All rights reserved.\ncode"),
        (5, "z/y.py", None),
        (6, None, "text"),
    ]
    files = spark.createDataFrame(rows, "doc_id long, path string, text string")
    got = {r["doc_id"]: (r["license"], r["origin"]) for r in licenses.scan_licenses(files).collect()}
    assert got[1] == ("MIT", "own") and got[2] == ("Apache-2.0", "inherited") and got[4] == ("Proprietary", "own")
    assert got[5] == got[6] == (None, None)


def test_license_wording_apart_from_the_templates(spark):
    """The names and files are made up; the licenses are worded as usual."""
    texts = dict(licenses.license_texts())
    mit = "Copyright (c) 2020 Jane Doe\n\n" + texts["MIT"]
    bsd = "Copyright 2019, The Example Authors. All rights reserved.\n\n" + texts["BSD-3-Clause"].partition("reserved.")[2].replace("REGENTS", "COPYRIGHT HOLDERS")
    gpl = """# example.py - adds numbers
# Copyright (C) 2011  Jane Doe
#
# This file is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.

def add(a, b):
    return a + b
"""
    cases = [
        ("MIT", "// SPDX-License-Identifier: MIT\ncode"),
        ("Apache-2.0 OR MIT", "/* SPDX-License-Identifier: Apache-2.0 OR MIT */\ncode"),
        ("BSD-3-Clause", "BSD 3-Clause License"),
        ("Proprietary", "Copyright (c) 2020, Jane Doe. All rights reserved."),
        ("GPL-1.0-or-later", "GNU GENERAL PUBLIC LICENSE"),
        ("GPL-3.0", gpl),
        ("MIT", mit),
        ("MIT", "A tool that adds numbers.\n\nUse it well.\n\n" + mit),
        ("MIT", "/*\n" + "\n".join(" * " + line for line in mit.split("\n")) + "\n */\nint main() { return 0; }\n" * 40),
        ("BSD-3-Clause", bsd),
        ("GPL-2.0", texts["GPL-2.0"].replace("\n", "\r\n")),
        ("AGPL-3.0", texts["AGPL-3.0"]),
        (None, "The driver has a licence. Copyright law is a wide field, and the public domain is wider."),
    ]
    files = spark.createDataFrame([(i, f"{i}/x", text) for i, (_, text) in enumerate(cases)], "doc_id long, path string, text string")
    got = {r["doc_id"]: r["license"] for r in licenses.scan_licenses(files).collect()}
    assert [got[i] for i in range(len(cases))] == [license for license, _ in cases]


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented texts: ordinary ones, and rejected ones that shout or hold a word that stands for abuse."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(900):
        words = [f"word{n}" for n in rng.integers(0, 300, 60)]
        kind = i % 3
        text = " ".join(words) if kind == 0 else " ".join(f"{w}$$$" for w in words) if kind == 1 else " ".join([*words, "abuseword"])
        rows.append((i, text, int(kind != 1), int(kind == 2), i < 600))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int, known boolean")


@pytest.mark.parametrize("judge", [quality_rules.judge_quality, importance.resample])
def test_held_out_accuracy(labelled, judge):
    labels = labelled.where("known").select("doc_id", "quality", "toxic")
    judged = judge(labelled, labels).join(labelled.select("doc_id", "quality", "toxic", "known"), "doc_id").where("not known")
    right = judged.where("kept = (quality = 1 and toxic = 0)").count()
    assert right >= 0.97 * judged.count()


def test_odd_texts_are_judged_without_labels(docs, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality_rules.judge_quality(docs, labels).count() == docs.count()
    kept = importance.resample(docs, labels).where("kept").join(docs, "doc_id")
    assert kept.where("trim(text) = ''").isEmpty()


def test_marks_and_quotes_that_mean_nothing():
    """Made-up pages whose ids, class words and attributes only look like marks or text."""
    page = "<main><article><h2 id='cookies'>Cookies</h2><p title=it's>One</p><p title='hidden gems'>Two</p>{}</article></main>"
    assert html_text.main_text(page.format("<section class='binary-search'><p>Three</p></section>")) == "Cookies\nOne\nTwo\nThree"
    assert html_text.main_text(page.format("<div class='site-search'>Find</div>")) == "Cookies\nOne\nTwo"
    text = "The text itself. " * 9
    assert html_text.main_text(f"<main><p>{text}</p><article><h3>Read this too</h3></article></main>") == text.strip()


@pytest.mark.parametrize("tag", ['<a title="x>t</a>', "<a title='x>", "<p ", "<script ", "<a =   "])
def test_broken_pages_take_linear_time(tag):
    start = time.process_time()
    html_text.main_text(tag * 100_000)
    assert time.process_time() - start < 10

import itertools
import math
import random
import time

import pytest
from pyspark.sql import functions as F

from panelrisk.llm import decontamination, licences, main_text, vector_search


def test_top_k_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 5)
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 40)
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(37)]) for i in range(150)]
    rows += [(150 + i, rows[0][1]) for i in range(20)]
    odd = [(300, None), (400, []), (500, [None] + [0.1] * 36), (600, [math.inf] * 37), (700, [math.nan] * 37), (None, [0.1] * 37), (800, [0.5, 0.5])]
    vectors = spark.createDataFrame(rows + rows[:3] + odd, "vec_id long, embedding array<float>")
    exact = {r.vec_id: [math.floor(1024 * x) for x in r.embedding] for r in vectors.limit(len(rows)).collect()}
    expected = []
    for q in exact:
        if q % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(exact[q], v)), i) for i, v in exact.items() if i != q)[:10]
            expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, vector_search.top_k(vectors, F.col("vec_id") % 10 == 0).collect())) == sorted(expected)
    assert vector_search.top_k(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_substituted_passages_are_found(spark):
    rng = random.Random(2)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    items = [words(30) for _ in range(20)]
    rows = [(1, None), (2, ""), (3, "too short")]
    expected = set()
    for i, item in enumerate(items):
        changed = list(item)
        for k in (7, 15, 22)[: i % 4]:
            changed[k] = "other"
        before = words(rng.randint(0, 50))
        rows.append((10 + i, " ".join(before + changed + words(9)).upper()))
        expected.add((10 + i, i, len(before), 30 - i % 4))
        rows.append((100 + i, " ".join(item[:12] + words(60))))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([(i, ", ".join(t)) for i, t in enumerate(items)] + [(0, ", ".join(items[0])), (90, None), (91, "")], "item_id long, text string")
    keys = docs.select("doc_id", F.xxhash64("text").alias("text_key"))
    found = decontamination.benchmark_overlaps(docs, bench).join(keys, "text_key")
    assert {(r.doc_id, r.item_id, r.start, r.same_words) for r in found.collect()} == expected
    assert decontamination.benchmark_overlaps(docs.limit(0), bench).count() == 0
    assert decontamination.benchmark_overlaps(docs, bench.limit(0)).count() == 0


def test_parts_of_items_and_shifted_items_are_found(spark):
    item = [f"w{k}" for k in range(200)]
    short, around = item[:20], ["before"] * 7
    texts = {
        "part": around + item[40:170] + around,
        "inserted": around + short[:10] + ["new"] + short[10:],
        "dropped": around + short[:10] + short[11:],
        "run": around + item[100:113] + around,
        "too little": around + item[100:112] + around,
    }
    docs = spark.createDataFrame([(name, " ".join(text)) for name, text in texts.items()], "name string, text string")
    bench = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short))], "item_id long, text string")
    found = decontamination.benchmark_overlaps(docs, bench).join(docs.withColumn("text_key", F.xxhash64("text")), "text_key")
    rows = {(r.name, r.item_id): (r.start, r.same_words) for r in found.collect()}
    assert rows == {("part", 1): (-33, 130), ("run", 1): (-93, 13)} | {("inserted", k): (7, 20) for k in (1, 2)} | {("dropped", k): (7, 19) for k in (1, 2)}


def test_seeds_hit_every_allowed_change():
    for n in range(decontamination.SPAN, 2 * decontamination.SPAN):
        for changed in itertools.combinations(range(n), n * (100 - decontamination.SHARE) // 100):
            kept = [i not in changed for i in range(n)]
            assert any(all(kept[i + j] for j, bit in enumerate(seed) if bit == "1") for seed in decontamination.SEEDS for i in range(n - len(seed) + 1)), changed


def test_least_meetings_equal_enumeration():
    least = decontamination.least_meetings(15)
    for n in range(decontamination.SPAN, 16):
        fewest = 1000
        for changed in itertools.combinations(range(n), n * (100 - decontamination.SHARE) // 100):
            kept = [i not in changed for i in range(n)]
            fewest = min(fewest, sum(all(kept[i + j] for j, bit in enumerate(seed) if bit == "1") for seed in decontamination.SEEDS for i in range(n - len(seed) + 1)))
        assert least[n] == fewest


def test_overlaps_equal_a_comparison_of_all_lines(spark):
    rng = random.Random(21)
    common = [f"c{k}" for k in range(12)]
    word = lambda: rng.choice(common) if rng.random() < 0.4 else f"w{rng.randrange(3000)}"
    items = [[word() for _ in range(rng.choice([8, 12, 16, 19, 20, 21, 30, 60]))] for _ in range(60)]
    texts = []
    for k in range(240):
        item = rng.choice(items)
        begin = rng.randrange(max(1, len(item) - 16))
        part = [w if rng.random() < rng.choice([0.6, 0.75, 0.9, 1]) else word() for w in item[begin : begin + rng.choice([12, 16, 18, 24, 80])]]
        texts.append([word() for _ in range(rng.randrange(12))] + part + [word() for _ in range(rng.randrange(12))])

    def repeats(text, item):
        for start in range(-len(item) + 1, len(text)):
            places = [i for i, w in enumerate(item) if 0 <= start + i < len(text) and text[start + i] == w]
            if 100 * len(places) >= 70 * len(item) or any(b - a < 18 for a, b in zip(places, places[12:])):
                return True
        return False

    expected = {(t, i) for t, text in enumerate(texts) for i, item in enumerate(items) if repeats(text, item)}
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string")
    found = decontamination.benchmark_overlaps(docs, bench).join(docs.withColumn("text_key", F.xxhash64("text")), "text_key")
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    assert len(expected) > 100 and expected <= got
    # Passages with shifted words count too, so a few more may be found, but only in texts made from the item.
    assert len(got - expected) <= 0.1 * len(expected)


def test_plain_english_seldom_reaches_the_comparison(spark):
    from pydoc_data.topics import topics

    pages = sorted(" ".join(page.split()) for page in topics.values() if len(page) > 1500)
    items = [" ".join(page.split()[60:120]) for page in pages[::2]]
    texts = spark.createDataFrame(list(enumerate(pages[1::2])), "text_key long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_key long, text string")
    compared = decontamination.likely_passages(texts, bench).select("text_key", "item_key").distinct().count()
    found = decontamination.benchmark_overlaps(texts.select("text"), bench.withColumnRenamed("item_key", "item_id")).count()
    assert compared - found < 0.01 * len(items) * texts.count()


def test_regular_changes_and_short_items_are_found(spark):
    item = [f"w{k}" for k in range(40)]
    texts = [" ".join("new" if k % 4 == 3 else word for k, word in enumerate(item)), "so what is the answer then", "what is an answer", "tail of a text: w38 w39"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item)), (2, "What is the answer?"), (3, "the answer then")], "item_id long, text string")
    found = decontamination.benchmark_overlaps(docs, bench).join(docs.withColumn("text_key", F.xxhash64("text")), "text_key")
    assert {(r.doc_id, r.item_id, r.start, r.same_words) for r in found.collect()} == {(0, 1, 0, 30), (1, 2, 1, 4), (1, 3, 3, 3)}


def test_licence_rules(spark):
    mit = licences.SENTENCES
    full = f"Tool\n\n{mit['mit-title']}\n\nCopyright (c) 2020 A. Person\n\n" + (mit["mit-grant"] + "\n\n" + mit["mit-keep"]).replace(" of ", "\n# of ")
    bsd = "\n".join([mit["bsd-grant"], "1. " + mit["bsd-source"], "2. " + mit["bsd-binary"]])
    texts = [None, "", full, "words.\nReleased under the MIT License.\nLicensed under CC BY-NC 4.0.", bsd, "A licensed plumber.", "x. " * 50_000 + "\n" + mit["apache-notice"]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, licences string")
    found = [r.licences for r in licences.find_licences(docs).orderBy("doc_id").collect()]
    assert found == [[], [], ["MIT"], ["MIT", "CC-BY-NC-4.0"], ["BSD-2-Clause"], [], ["Apache-2.0"]]


def test_common_licences():
    known = licences.SENTENCES
    bsd = [known["bsd-grant"], "1. " + known["bsd-source"], "2. " + known["bsd-binary"], "3. " + known["bsd-names"].format("Example Inc.", "its contributors")]
    free = "is free software; you can redistribute it and/or\n * modify it under the terms of the GNU"
    foundation = "as published by the Free Software Foundation; either\n * version"
    texts = {
        "\n".join(bsd): ["BSD-3-Clause"],
        f"/* This library {free} Lesser General Public\n * License {foundation} 2.1 of the License, or (at your option) any later version.": ["LGPL-2.1-or-later"],
        f"Example Tool {free} Affero General Public License {foundation} 3 of the License, or (at your option) any later version.": ["AGPL-3.0-or-later"],
        f"This program {free} General Public License {foundation} 2 of the License, or (at your option) any later version.": ["GPL-2.0-or-later"],
        f"This program {free} General Public License version 2 as published by the Free Software Foundation.": ["GPL-2.0-only"],
        "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n": ["GPL-3.0-only"],
        "// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy": ["MPL-2.0"],
        "This program and the accompanying materials are made available under the\nterms of the Eclipse Public License 2.0 which is available at": ["EPL-2.0"],
        known["unlicense"]: ["Unlicense"],
        known["zlib-grant"]: ["Zlib"],
        "To the extent possible under law, A. Person has waived all copyright and related or neighboring rights to Tool.": ["CC0-1.0"],
        "This project is licensed under the GNU General Public License v3 or later.": ["GPL-3.0-or-later"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": ["CC-BY-SA-3.0"],
        "# SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT\nimport os": ["GPL-2.0-only", "MIT"],
        "This is free of charge. Software is free software, they say.": [],
    }
    assert {text: licences.licences_of(licences.sentence_ids(text)) for text in texts} == texts


def test_articles_of_new_pages():
    field = main_text.model()
    right = blocks = 0
    for page, article in main_text.labelled_pages(seed=99, n=200):
        found = set(main_text.main_text(page, field).split("\n"))
        for block in main_text.blocks(page):
            blocks += 1
            right += (block.text in found) == (block.text in article)
    assert right / blocks > 0.97


def test_outer_names_count_within_many_wrappers():
    classes = [" ".join(f"{a}{b}" for b in "abcdefghij") for a in ("flex", "grid", "text", "space")]
    wrapped = lambda text: "".join(f'<div class="{c}">' for c in classes) + f"<p>{text}</p>" + "</div>" * len(classes)
    story, reply = "The river rose again last night and reached the old bridge.", "I saw the same thing happen there a few years ago."
    page = f'<article>{wrapped(story)}{wrapped(story)}</article><section class="comments"><div class="comment">{wrapped(reply)}{wrapped(reply)}</div></section>'
    assert main_text.main_text(page, main_text.model()) == f"{story}\n{story}"


STORY = ["The river rose again last night and reached the old bridge.", "Nobody was hurt, but two roads stay closed until Friday.", "The town expects more rain at the weekend."]
REPLY = "I saw the same thing happen there a few years ago, and nobody did anything."
PARAGRAPHS = "".join(f"<p>{line}</p>" for line in STORY)
MENU = '<ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/about">About us</a></li></ul>'


@pytest.mark.parametrize(
    "page",
    [
        f"<html><body>{PARAGRAPHS}</body></html>",
        f'<body class="single has-sidebar menu-open"><div class="menu">{MENU}</div><div class="content">{PARAGRAPHS}</div></body>',
        f'<div class="sidebar-right"><nav>{MENU}</nav><div class="entry-content">{PARAGRAPHS}</div><div class="sidebar"><p>Other stories from this region and beyond.</p></div></div>',
        f'<div class="seite"><div class="navigationsleiste">{MENU}</div><div class="inhalt">{PARAGRAPHS}</div><div class="seitenleiste"><p>Mehr aus der Region gibt es hier.</p></div></div>',
        f'<div class="k3j x9"><div class="q7">{MENU}</div><div class="zz1">{PARAGRAPHS}</div></div>',
        f'<article>{PARAGRAPHS}<div class="replies"><p>{REPLY}</p><p>{REPLY}</p></div></article>',
        f'<main><div class="post">{PARAGRAPHS}</div><ol class="commentlist"><li><p>{REPLY}</p></li><li><p>{REPLY}</p></li></ol></main>',
    ],
    ids=["bare", "body names", "wrapper names", "german", "meaningless", "replies", "commentlist"],
)
def test_layouts_written_by_hand(page):
    assert main_text.main_text(page, main_text.model()).split("\n") == STORY


def test_unclosed_elements_take_linear_time():
    page = "<div class='a b'>word " * 100_000
    begin = time.process_time()
    found = main_text.blocks(page)
    assert len(found) == 100_000 and len(main_text.page_features(found)) == 100_000
    assert time.process_time() - begin < 20


def test_page_markup(spark):
    page = "<nav><a href=x>Menu</a></nav><article><h1>A &amp; B</h1><p>One\n  <b>two</b> t&eacute;<p>Next &lt;tag&gt; line.<script>var a='</p>';</script></article><footer>&copy; us</footer>"
    rows = spark.createDataFrame([(1, page, 1), (2, None, 1), (3, "", 1), (4, "<" * 50_000, 1), (5, "<div " * 20_000, 1)], "page_id long, html string, text int")
    found = [r.text for r in main_text.extract_main_text(rows).orderBy("page_id").collect()]
    assert found[:3] == ["A & B\nOne two té\nNext <tag> line.", "", ""] and len(found) == 5

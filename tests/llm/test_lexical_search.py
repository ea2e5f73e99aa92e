import math
import random
import re
from collections import Counter

import pytest

from panelrisk.llm import lexical_search
from panelrisk.llm.lexical_search import best_documents


def scores_by_definition(docs, items, k):
    """Every document scored for every item."""
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holders = Counter(term for _, c in counted for term in c)
    rows = []
    for item_id in {i for i, _ in items}:
        wanted, scores = {term for i, text in items if i == item_id for term in terms(text)}, []
        for doc_id, c in counted:
            score = 0
            for term in wanted & c.keys():
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holders[term] + 1)))
                score += weight * (1000000000 * c[term] // (1000 * c[term] + 20 * (50 + 50 * c.total() * n // total)))
            if score > 0:
                scores.append((-score, math.inf if doc_id is None else doc_id))
        rows += [(item_id, rank, None if d == math.inf else d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("places, block", [(2048, 1 << 20), (8, 300)])
def test_ranking_equals_scoring_every_pair(spark, monkeypatch, places, block):
    monkeypatch.setattr(lexical_search, "PLACES", places)
    monkeypatch.setattr(lexical_search, "BLOCK_CHARACTERS", block)
    monkeypatch.setattr(lexical_search, "CHUNK_DOCUMENTS", 37)
    rng = random.Random(3)
    vocabulary = ["Été", "x-ray", "the", "THE", "42", "naïve,", " ", "a_b"] + [f"w{k}" for k in range(60)]
    text = lambda n: " ".join(vocabulary[min(int(rng.expovariate(0.08)), 67)] for _ in range(n))
    docs = [(i, text(rng.choice([1, 5, 20, 400]))) for i in range(400)]
    docs += docs[:30] + [(1000 + i, docs[3][1]) for i in range(20)] + [(None, docs[5][1]), (7, None), (8, ""), (9, ".,!"), (10, "w1 " * 20_000)]
    items = [(i, text(rng.choice([2, 10, 40]))) for i in range(25)]
    items += [(1, "w59 the"), items[4], (100, None), (101, "- -"), (102, "nowhere"), (None, "w3 w4")]
    rows = spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, score int").repartition(5)
    found = best_documents(rows, spark.createDataFrame([(*row, "x") for row in items], "item_id long, text string, query string"), 10)
    assert sorted(map(tuple, found.collect()), key=str) == scores_by_definition(docs, items, 10)


def test_empty_tables(spark):
    rows = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert best_documents(rows.limit(0), items).count() == 0
    assert best_documents(rows, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
    assert best_documents(rows, items.limit(0)).count() == 0

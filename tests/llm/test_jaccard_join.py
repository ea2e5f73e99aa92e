import random
import re

import numpy as np
import pyarrow as pa

from panelrisk.llm import jaccard_join
from panelrisk.llm.shingles import shingle_sets


def brute_force(rows):
    """Component of every row, from all pairs of shingle sets."""

    def shingles(text):
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())

    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            least[find(i)] = min(doc, least.get(find(i), doc))
    return sorted((str(d), len(s), str(least.get(find(i)))) for i, ((d, _), s) in enumerate(zip(rows, sets)))


def corpus(seed, n):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = [rng.choice(vocabulary) for _ in range(60)]
    texts = []
    for _ in range(n):
        kind = rng.random()
        if texts and kind < 0.45:
            words = rng.choice(texts).split()
            for _ in range(rng.randint(0, max(1, len(words) // 30))):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
        elif kind < 0.7:
            texts.append(" ".join(passage + [rng.choice(vocabulary) for _ in range(rng.randint(5, 40))]))
        else:
            texts.append(" ".join(rng.choice(vocabulary) for _ in range(rng.choice([1, 3, 4, 5, 8, 40, 150, 400]))))
    return texts


def components(spark, rows):
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, n_shingles int")
    return sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in jaccard_join.near_duplicate_classes(docs).collect())


def test_components_equal_all_pairs(spark):
    rows = list(enumerate(corpus(1, 400)))
    assert components(spark, rows) == brute_force(rows)


def test_small_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 7)
    rows = list(enumerate(corpus(2, 250)))
    assert components(spark, rows) == brute_force(rows)


def test_odd_rows(spark):
    long = " ".join(f"x{i}" for i in range(30_000))
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "a b"), (5, "A\tB"), (6, "a b c d e"), (7, long), (8, long + " end"), (8, long + " end"), (None, "A b"), (9, "é ñ 漢字 ok go"), (9, "other words")]
    assert components(spark, rows) == brute_force(rows)


def test_empty_table(spark):
    assert components(spark, []) == []


def test_shingles_do_not_depend_on_neighbours():
    texts = ["one two three four five six", None, "", "One two\vthree four five six", "x y"]
    together = [s.tolist() for s in shingle_sets(pa.array(texts))]
    assert together == [next(shingle_sets(pa.array([t], pa.string()))).tolist() for t in texts]
    assert together[0] == together[3] and list(map(len, together)) == [2, 0, 0, 2, 1]


def test_long_texts_with_shared_passages(spark):
    rng = random.Random(7)
    word = lambda: f"w{rng.randrange(100_000)}"
    passage = [word() for _ in range(300)]
    rows = []
    for n in (700, 1100, 2040, 2060, 4000, 8300):
        for _ in range(3):
            words = [word() for _ in range(n)]
            rows.append(words[: n // 2] + passage + words[n // 2 :])
            near = list(rows[-1])
            for _ in range(n // 70):
                near[rng.randrange(len(near))] = word()
            rows.append(near[: len(near) - rng.randrange(n // 20)])
    rows = [(i, " ".join(words)) for i, words in enumerate(rows)]
    found = components(spark, rows)
    assert found == brute_force(rows) and len({r[2] for r in found}) == 18


def test_sets_that_share_many_columns_make_one_pair():
    counters = jaccard_join._summary(np.arange(40, dtype=np.uint64))
    columns = [{"shingle": s, "times": 2} for s in range(30)]
    rows = [{"block": k // 5, "part": 0, "within": True, "set_key": k, "component": k, "n_shingles": 40, "counters": counters, "columns": columns[k % 5 :]} for k in range(10)]
    found = [r for batch in jaccard_join._blocks_multiplied(iter(pa.RecordBatch.from_pylist(rows[i : i + 3]) for i in range(0, 10, 3))) for r in batch.to_pylist()]
    pairs = {(a, b): 2 * (30 - b % 5) for a in range(10) for b in range(a + 1, 10) if a // 5 == b // 5}
    assert len(found) == 20 and {(r["a"], r["b"]): r["columns"] for r in found} == pairs

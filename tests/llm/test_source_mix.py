import re
from collections import defaultdict

import pytest

from panelrisk.llm.source_mix import mix_sources


def fair_targets(sizes):
    """Targets by sharing excess again and again until no source is above its cap."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    capped, total = set(), sum(sizes.values())
    while True:
        left = total - sum(3 * sizes[s] for s in capped)
        free = sum(weight[s] for s in names if s not in capped)
        target = {s: 3 * sizes[s] if s in capped else left * weight[s] / free for s in names}
        above = {s for s in names if s not in capped and target[s] > 3 * sizes[s]}
        if not above:
            return target
        capped |= above


def mixed(spark, rows):
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, source string, size string")
    return mix_sources(docs.withColumnRenamed("size", "taken")).collect()


def test_sources_meet_their_targets(spark):
    counts = {"a": 4, "b": 900, "Ä": 40, "": 7, "c": 300, None: 25, "z": 1}
    rows, k = [], 0
    for source, n in counts.items():
        for i in range(n):
            rows.append((k, "word " * ((k * 7) % 90), source))
            k += 1
    out = mixed(spark, rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in out:
        assert r.size == len(re.findall(r"[^ \t-\r]+", r.text)) and r.taken <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    targets = fair_targets(sizes)
    for r in out:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert r.epochs * r.size <= r.taken <= (r.epochs + 1) * r.size
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 1
    assert sorted(map(str, out)) == sorted(map(str, mixed(spark, rows[::-1])))


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", None), (3, "x y\vz", "a"), (3, "x y\vz", "a"), (None, "one", "a"), (4, "w " * 50_000, "b")]
    out = mixed(spark, rows)
    assert len(out) == 6 and sum(r.size for r in out) == 50_007
    assert all(r.taken == 0 for r in out if not r.size)
    assert mixed(spark, []) == [] and [r.taken for r in mixed(spark, [(1, None, None)])] == [0]


def test_better_documents_come_first(spark):
    prose = [(i, "plain words make up this short line " * 3, "a") for i in range(400)]
    symbols = [(1000 + i, "- " * 21, "a") for i in range(400)]
    out = mixed(spark, prose + symbols + [(5000 + i, "other source text " * 400, "b") for i in range(10)])
    part = {kind: sum(r.taken - r.epochs * r.size for r in out if r.source == "a" and r.text.startswith(kind)) for kind in ("plain", "-")}
    assert part["plain"] > 1.5 * part["-"]

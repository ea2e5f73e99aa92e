import random

from panelrisk.llm.components import connected_components


def components(spark, edges):
    found = {}
    for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect():
        assert r.node not in found
        found[r.node] = r.component
    assert all(found[c] == c for c in found.values())
    return sorted(sorted(n for n in found if found[n] == c) for c in set(found.values()))


def test_chains_stars_and_repeats(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(999, i) for i in range(200, 230)] + [(i, 999) for i in range(200, 205)]
    shuffled = random.Random(3).sample(range(2000, 2900), 900)
    assert components(spark, chain + star + [(5, 5), (7, 8), (7, 8)] + list(zip(shuffled, shuffled[1:]))) == [
        [7, 8],
        list(range(100, 161)),
        [*range(200, 230), 999],
        list(range(2000, 2900)),
    ]


def test_no_edges(spark):
    assert components(spark, []) == []
    assert components(spark, [(1, 1)]) == []

import hashlib
import random

from panelrisk.llm.periodic_runs import find_periodic_runs, summarise_runs


def runs_by_definition(words):
    """Every maximal stretch whose words one period apart are equal, by trying each period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(24, 3 * period):
                found.setdefault((start, end), period)  # smaller periods come first
            start = max(start + 1, end - period + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def invented_texts():
    rng = random.Random(5)
    texts = [None, "", " \n", "a", "a " * 23, "a " * 24, " ".join("abcdefghi" * 3), " ".join("abcdefghi" * 3)[:-2], "x " * 5000]
    for _ in range(250):
        parts = []
        for _ in range(rng.randint(1, 4)):
            loop = [rng.choice("abc") for _ in range(rng.randint(1, 40))]
            parts += loop * rng.randint(1, 9) + loop[: rng.randrange(len(loop))] + [rng.choice("abcd") for _ in range(rng.randint(0, 6))]
        texts.append(rng.choice([" ", "\n", "\t \x0b"]).join(parts))
    return texts + texts[:12]


def test_runs_equal_their_definition(spark):
    texts = invented_texts()
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, periodic string")
    found = {r.doc_id: r.periodic for r in find_periodic_runs(rows).collect()}
    several = 0
    for i, text in enumerate(texts):
        words = (text or "").split()
        expected = runs_by_definition(words)
        several += len(expected) > 1
        assert [tuple(run) for run in found[i].runs] == expected, text
        dropped = {k for start, length, period in expected for k in range(start + period, start + length)}
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert several > 50


def test_summary_names_the_run_with_most_periods(spark):
    # 24 words of period 1, then 48 words of period 2, then nothing that repeats.
    text = "a " * 24 + "b c " * 24 + "end"
    rows = spark.createDataFrame([(1, text), (2, "once"), (2, None), (None, "a " * 30)], "doc_id long, text string")
    one, *others = sorted(summarise_runs(rows).collect(), key=lambda r: (r.doc_id or 9, r.n_runs))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert one == (1, 2, 0, 24, 1, 24000, digest("0,24,1\n24,48,2\n"), digest("a b c end"))
    assert [r[:6] for r in others] == [(2, 0, None, None, None, None)] * 2 + [(None, 1, 0, 30, 1, 30000)]
    assert others[1].runs_sha256 == digest("") and {others[0].collapsed_sha256, others[1].collapsed_sha256} == {digest("once"), digest("")}
    assert summarise_runs(rows.limit(0)).count() == 0

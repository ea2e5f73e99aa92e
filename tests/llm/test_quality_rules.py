import random
import re

import numpy as np

from panelrisk.llm.quality_rules import STATISTICS, judge, labelled_statistics, learn_rules, text_counts


def counts_by_definition(text):
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    repeated = {k + j for k, window in enumerate(windows) if windows.count(window) > 1 for j in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_their_definition(spark):
    rng = random.Random(4)
    texts = [None, "", " \n ", "a b c", "a a a", "a a a a", "a b c a b c", "x\n\nx\n x\nx", "Ünï   # 😀 || <b>", "\x1cword\x1c \x85"]
    texts += ["".join(rng.choice(["ab", "c", "d", " ", " ", "\n", "\t", "#"]) for _ in range(rng.randint(1, 200))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, counts string")
    for row in text_counts(docs).collect():
        assert row.counts[:5] == counts_by_definition(row.text), row.text


def invented_corpus():
    """Made-up prose, and three kinds of made-up junk marked bad: symbols after words, shouting, and lists of long words."""
    rng = random.Random(6)
    word = lambda least, most: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(least, most)))
    docs, labels = [], []
    for i in range(900):
        words, kind = [word(1, 9) for _ in range(rng.randint(60, 200))], i % 9
        if kind == 0:
            words = [w + rng.choice(["$$", "%", "##"]) if rng.random() < 0.6 else w for w in words]
        elif kind == 1:
            words = [w.upper() for w in words]
        elif kind == 2:
            words = [word(12, 30) for w in words]
        elif i % 2:
            words[5] = "R&D"
        docs.append((i, " ".join(words)))
        labels.append((i, int(kind > 2)))
    return docs, labels


def test_rules_separate_new_documents(spark):
    docs, labels = invented_corpus()
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, verdict string")
    marks = spark.createDataFrame([*labels[:600], labels[0], (None, 1), (3, None)], "doc_id long, quality int")
    rules = learn_rules(*labelled_statistics(table, marks), list(STATISTICS))
    assert len(rules) > 1  # one threshold does not cover all three kinds
    judged = {row.doc_id: row.verdict for row in judge(table, rules).where("doc_id >= 600").collect()}
    assert np.mean([judged[i].kept == bool(good) for i, good in labels[600:]]) > 0.98
    assert all((v.rule is None) == v.kept for v in judged.values())


def test_rare_and_missing_labels(spark):
    docs, labels = invented_corpus()
    table = spark.createDataFrame(docs, "doc_id long, text string")
    # One document in 60 is bad, and good ones are drawn: the rule for the rare kind must still be found.
    rare = spark.createDataFrame([row for row in labels if row[0] % 9 > 2 or row[0] % 54 == 0], "doc_id long, quality int")
    x, bad, weight = labelled_statistics(table, rare, most=200)
    assert bad.sum() == 17 and 120 < (~bad).sum() < 280 and abs(weight.sum() - 617) < 120
    assert [rule[0].statistic for rule in learn_rules(x, bad, weight, list(STATISTICS))] == ["symbols_per_word"]
    assert learn_rules(*labelled_statistics(table, rare.limit(0)), list(STATISTICS)) == []


def test_base_rule_and_odd_texts(spark):
    distinct = " ".join(f"w{k}" for k in range(50))
    texts = [None, "", "too short", distinct, distinct + " a b c" * 20, distinct + " a b c" * 10, "a b c " * 100_000]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {row.doc_id: row.verdict for row in judge(rows.union(rows), []).collect()}
    assert [found[i].base_failed for i in range(7)] == [True, True, True, False, True, False, True]
    assert all(v.kept != v.base_failed for v in found.values()) and found[6].n_repeat_words == 300_000
    assert judge(rows.limit(0), []).columns == ["doc_id", "text", "verdict"]

"""Held-out accuracy on small invented corpora, and odd rows."""

import random

import numpy as np

from panelrisk.llm import crf, language, site_quality, toxicity

ODD = [(1, None), (2, ""), (3, "7 + 7"), (None, "ok"), (4, "long " * 60_000), (4, "long " * 60_000)]


def prose(rng, letters, n):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(n))


def odd_documents(spark):
    return spark.createDataFrame([(*r, "s", None, "clash") for r in ODD], "doc_id long, text string, source string, lang string, score string")


def test_toxic_words_are_learnt(spark):
    rng = random.Random(1)
    rows = []
    for i in range(500):
        toxic = i % 5 == 0
        words = prose(rng, "aeioulnrst", rng.randint(20, 200)).split()
        if toxic:  # insults made up for the test
            words[rng.randrange(len(words))] = rng.choice(["gromphead", "vukface"])
        rows.append((i, " ".join(words), int(toxic)))
    known, new = (spark.createDataFrame(part, "doc_id long, text string, toxic int") for part in (rows[:350], rows[350:]))
    found = toxicity.score_toxicity(new, known).collect()
    assert np.mean([r.toxic == r.predicted for r in found]) > 0.97
    odd = toxicity.score_toxicity(odd_documents(spark), known).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 and r.predicted == 0 for r in odd)
    assert {r.predicted for r in toxicity.score_toxicity(new, known.limit(0)).collect()} == {0}


def test_quality_follows_text_and_site(spark):
    rng = random.Random(2)
    good = lambda: prose(rng, "aeioulnrst", 40).capitalize() + "."
    bad = lambda: "!! ".join(prose(rng, "AEIOULNRST", 30).split())
    known = spark.createDataFrame([(good(), 1) for _ in range(200)] + [(bad(), 0) for _ in range(60)], "text string, quality int")
    rows = [(i, good(), "a", "x", 1) for i in range(150)] + [(i, bad(), "b", None, 0) for i in range(50)] + [(900, good(), None, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, prior int")
    found = site_quality.score_quality(docs.withColumnRenamed("prior", "expected"), known).collect()
    assert len(found) == len(rows) and all(r.accepted == bool(r.expected) for r in found)
    odd = site_quality.score_quality(odd_documents(spark), known).collect()
    assert len(odd) == len(ODD) and [r.quality_score for r in odd if not r.text] == [0.0, 0.0]
    assert site_quality.score_quality(docs.limit(0), known.limit(0)).count() == 0


def test_languages_of_held_out_texts(spark):
    rng = random.Random(3)
    letters = {"aa": "aeioukpt", "bb": "öäüschrn", "cc": "бвгдежио"}
    rows = [(lang, prose(rng, letters[lang], rng.randint(3, 150))) for lang in letters for _ in range(60)]
    known, new = (spark.createDataFrame(part, "lang string, text string") for part in (rows[::2], rows[1::2]))
    found = language.label_languages(new, known).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    odd = language.label_languages(odd_documents(spark), known).collect()
    assert [r.lang_pred == "und" for r in odd] == [True, True, True, False, False, False] and odd[0].score == 0
    assert {r.lang_pred for r in language.label_languages(new, known.limit(0)).collect()} == {"und"}


def test_copies_do_not_crowd_out_other_texts(spark, monkeypatch):
    learnt = []
    monkeypatch.setattr(language, "spliced", lambda sample, languages: learnt.append(sample) or (None, None))
    monkeypatch.setattr(crf, "fit", lambda *_: None)
    texts = spark.range(300).selectExpr("explode(array('aa', 'bb')) AS lang", "concat(lang, ' text ', id) AS text")
    copies = spark.range(100_000).selectExpr("'aa' AS lang", "'aa text 0' AS text")
    assert language.fit(texts.union(copies))[0] == ["aa", "bb"]
    assert learnt[0].groupby("lang")["text"].agg(["size", "nunique"]).values.tolist() == [[300, 300], [300, 300]]


def test_forward_backward_and_viterbi_equal_enumeration():
    import itertools

    rng = np.random.default_rng(4)
    scores, transitions = rng.normal(size=(5, 3)), rng.normal(size=(3, 3))
    paths = list(itertools.product(range(3), repeat=5))
    value = np.array([sum(scores[t, k] for t, k in enumerate(p)) + sum(transitions[a, b] for a, b in itertools.pairwise(p)) for p in paths])
    chance = np.exp(value) / np.exp(value).sum()
    expected = np.array([[sum(c for c, p in zip(chance, paths) if p[t] == k) for k in range(3)] for t in range(5)])
    padded = np.concatenate([scores, np.zeros((2, 3))])[None]
    found, _ = crf.forward_backward(padded, np.arange(7)[None] < 5, transitions)
    assert np.allclose(found[0, :5], expected)
    assert crf.viterbi(scores, transitions).tolist() == list(paths[value.argmax()])


def test_letters_of_all_scripts_and_long_runs_count(spark):
    rng = random.Random(9)
    letters = {"aa": "一丁七万丈三上下不与丐丑", "bb": "さざしじすずせぜそぞただ"}
    unbroken = lambda lang, n: "".join(rng.choice(letters[lang]) for _ in range(n))
    known = spark.createDataFrame([(lang, unbroken(lang, 80)) for lang in letters for _ in range(30)], "lang string, text string")
    texts = [unbroken("aa", 40) + unbroken("bb", 400), unbroken("bb", 40) + unbroken("aa", 400), "½ ²", "Ⅷ 12", "_́"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, told string")
    found = language.label_languages(docs, known).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["bb", "aa", "und", "und", "und"] and found[0].told == "x"
    assert language._WORD.findall("हिन्दी में") == ["हिन्दी", "में"]

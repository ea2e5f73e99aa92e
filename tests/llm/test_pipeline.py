"""Each stage of the corpus pipeline on a small made-up corpus with odd rows and columns named like the stages' own."""

import random

import pytest

import corpus_pipeline as pipeline

CLASHES = ("found", "site_host", "told", "text_key", "mix_key", "group", "size", "item_id", "n", "total")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up prose, junk, copies, a benchmark passage and personal data, written as the pipeline's tables."""
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8)))
    prose = lambda n: " ".join(word() for _ in range(n)).capitalize() + "."
    texts = {i: prose(rng.randint(40, 120)) for i in range(120)}
    junk = {i: " ".join(word() + "$$$ ###" for _ in range(60)) for i in range(200, 230)}
    passage = prose(60)
    near = texts[7].split()
    near[3] = "changed"
    odd = {300: texts[5], 301: " ".join(near), 302: prose(30) + " " + passage, 303: prose(30) + " Write to jane.doe@example.org now.", 304: None, 305: ""}
    rows = [(i, t, "en" if i % 3 else None, ("web", "books", None)[i % 3], len(t or ""), *(k for k, _ in enumerate(CLASHES))) for i, t in (texts | junk | odd).items()]
    target = str(tmp_path_factory.mktemp("corpus"))
    schema = "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"{c} int" for c in CLASHES)
    spark.createDataFrame(rows, schema).write.parquet(f"{target}/documents.parquet")
    marks = [(i, int(i < 200), 0) for i in [*texts, *junk]]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{target}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{target}/benchmark.parquet")
    return target


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids(rows):
    return {row.doc_id for row in rows.select("doc_id").collect()}


def dropped(spark, docs, folder, stage):
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    assert kept.exceptAll(docs).count() == 0
    return ids(docs) - ids(kept)


def test_quality_drops_junk_only(spark, docs, folder):
    assert dropped(spark, docs, folder, pipeline.keep_good) == {*range(200, 230), 304, 305}


def test_one_of_each_group_stays(spark, docs, folder):
    assert dropped(spark, docs, folder, pipeline.drop_near_duplicates) == {300, 301}


def test_benchmark_passages_go(spark, docs, folder):
    assert dropped(spark, docs, folder, pipeline.drop_contaminated) == {302}


def test_personal_data_is_replaced(spark, docs, folder):
    after = pipeline.redact(spark, docs, folder)
    assert after.columns == docs.columns and after.count() == docs.count()
    texts = {row.doc_id: row.text for row in after.collect()}
    assert "Write to <email> now." in texts[303] and texts[304] is None
    assert texts[1] == docs.where("doc_id = 1").first().text


def test_mix_takes_words_and_keeps_columns(spark, docs, folder):
    mixed = pipeline.mix(spark, docs, folder).collect()
    assert mixed and all(row.taken > 0 and row.mix_key == CLASHES.index("mix_key") and row.found == 0 for row in mixed)
    assert {row.doc_id for row in mixed}.isdisjoint({304, 305})


def test_all_stages_in_turn(spark, folder):
    left = ids(pipeline.run(spark, folder))
    assert left and left.isdisjoint({*range(200, 230), 300, 301, 302, 304, 305})

"""Preparing a training corpus: from raw documents to a mix of clean sources.

Each stage takes (spark, docs, tables folder) and returns the documents that go on.  ``run`` writes
every stage's result as Parquet before the next one reads it, so a lost executor never repeats more
than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.llm.decontamination import benchmark_overlaps
from panelrisk.llm.jaccard_join import near_duplicate_classes
from panelrisk.llm.personal_data import redact_personal_data
from panelrisk.llm.samples import labelled_documents
from panelrisk.llm.site_quality import score_quality
from panelrisk.llm.source_mix import mix_sources
from panelrisk.llm.tables import read, sized
from panelrisk.session import cut_lineage, shared_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labelled = labelled_documents(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return score_quality(docs, labelled).where("accepted").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id."""
    members = near_duplicate_classes(docs).withColumn("group", F.coalesce("class_key", F.xxhash64("doc_id", "text_key")))
    members = cut_lineage(members.select("group", "doc_id", "text_key"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first")
    groups = cut_lineage(members.groupBy("group").agg(first, F.count("*").alias("n")).where("n > 1"))
    grouped = cut_lineage(members.join(sized(groups.select("group")), "group", "left_semi").select("doc_id", "text_key").distinct())
    kept = groups.select("first.doc_id", "first.text_key")

    def same_row(rows: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(rows["doc_id"]) & (F.xxhash64(docs["text"]) == rows["text_key"])

    grouped, kept = sized(grouped), sized(kept)
    alone = docs.join(grouped, same_row(grouped), "left_anti")
    # Rows that repeat the kept one would pass with it.
    return alone.union(docs.join(kept, same_row(kept), "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    found = cut_lineage(benchmark_overlaps(docs, read(spark, folder, "benchmark")).select("text_key").distinct())
    found = sized(found)
    return docs.join(found, F.xxhash64(docs["text"]) == found["text_key"], "left_anti")


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return redact_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Choose how many words of each document the final mix takes, and drop documents that it leaves out."""
    return mix_sources(docs).where("taken > 0")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the mix."""
    docs, target = read(spark, folder, "documents"), shared_path(spark, f"corpus-{uuid.uuid4().hex}")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{k}")
        docs = spark.read.parquet(f"{target}/{k}")
    return docs

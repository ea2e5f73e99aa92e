"""Document quality by hierarchical empirical Bayes.

A classifier on the make-up of the text gives each document its own evidence.  Documents of one host,
and of one section (path) of a host, tend to be alike, so their mean quality serves as the prior: a
section's mean is shrunk toward its host's, and the host's toward the corpus mean.  How strongly is
estimated from how much hosts and sections differ beyond chance.  Sparse sites thus fall back on the
corpus, and only grouped sums are needed for it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.llm.samples import fit_logistic, labelled_documents, training_sample
from panelrisk.llm.tables import read, set_aside, sized
from panelrisk.session import cut_lineage

#: Documents are accepted from this probability of being good.
ACCEPTED = 0.3

_KINDS = np.full(256, 7)
_KINDS[128:] = 0
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n\t\r", b".,;:?'\"()-", b"!")):
    _KINDS[list(_bytes)] = _kind


def composition(texts: pd.Series) -> np.ndarray:
    """For each text, the shares of eight kinds of characters, their square roots and the logarithm of the length."""
    counts = np.zeros((len(texts), 8))
    for i, text in enumerate(texts):
        if text:
            by_byte = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
            counts[i] = np.bincount(_KINDS, by_byte, 8)
    total = counts.sum(axis=1, keepdims=True)
    shares = counts / np.maximum(total, 1)
    return np.hstack([shares * 4, np.sqrt(shares), np.log1p(total) / 10])


def fit_evidence(labelled: DataFrame) -> tuple[np.ndarray, float]:
    """Learn from (text, quality) which make-up good documents have; without both labels nothing is learnt."""
    sample = training_sample(labelled.where(F.col("quality").isin(0, 1)).select("text", "quality"))
    if sample["quality"].nunique() < 2:
        return np.zeros(17), 3.0
    return fit_logistic(composition(sample["text"]), sample["quality"].to_numpy(float), 0.05)


def _strength(groups: DataFrame) -> float:
    """How many documents the ``prior`` of groups (n, total, prior) counts for, from how much the groups differ beyond chance."""
    spread = groups.agg(
        F.sum(F.col("n") * F.pow(F.col("total") / F.col("n") - F.col("prior"), 2)).alias("seen"),
        F.sum(F.col("prior") * (1 - F.col("prior"))).alias("chance"),
        F.sum("n").alias("n"),
        F.count("*").alias("groups"),
    ).first()
    # Variance between groups beyond chance, against the variance within.
    between = max((spread["seen"] or 0) - (spread["chance"] or 0), 0) / (spread["n"] or 1)
    within = (spread["chance"] or 0) / max(spread["groups"], 1)
    return min(max(within / between if between > 0 else 1e6, 1.0), 1e6)


def score_quality(docs: DataFrame, labelled: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """Add ``quality_score`` (0 to 1) and ``accepted`` to every row of ``docs``; existing columns of these names are replaced.

    ``host`` and ``path`` name the columns that hold a document's site and the site's section.  A document is
    judged by its own text and by the other documents of its section and host.  Null hosts and paths form
    groups of their own.  Null and empty texts score 0 and are not accepted.
    """
    weights, intercept = fit_evidence(labelled)

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        return pd.Series(np.clip(composition(texts) @ weights + intercept, -12, 12))

    docs, kept = set_aside(docs.drop("quality_score", "accepted"), ["text", host, path])
    judged = docs.withColumn("evidence_", evidence("text"))
    own = 1 / (1 + F.exp(-F.col("evidence_")))
    sections = judged.groupBy(F.col(host).alias("site_host"), F.col(path).alias("site_path")).agg(F.count("*").alias("n"), F.sum(own).alias("total"))
    sections = cut_lineage(sections)
    whole = sections.agg(F.coalesce(F.sum("total") / F.sum("n"), F.lit(0.5))).first()[0]
    corpus = min(max(whole, 1e-3), 1 - 1e-3)
    hosts = cut_lineage(sections.groupBy(F.col("site_host").alias("of_host")).agg(F.sum("n").alias("host_n"), F.sum("total").alias("host_total")))
    host_strength = _strength(hosts.select(F.col("host_n").alias("n"), F.col("host_total").alias("total"), F.lit(corpus).alias("prior")))
    # Every mean is shrunk toward the one above it; ``left_out`` documents with the sum ``less`` do not count.
    host_mean = lambda left_out=0, less=0: (F.col("host_total") - less + host_strength * corpus) / (F.col("host_n") - left_out + host_strength)
    sections = cut_lineage(sections.join(hosts, F.col("site_host").eqNullSafe(F.col("of_host"))).drop("of_host"))
    strength = _strength(sections.select("n", "total", host_mean().alias("prior")))

    placed = judged.join(sized(sections), F.col(host).eqNullSafe(F.col("site_host")) & F.col(path).eqNullSafe(F.col("site_path")), "left")
    others = (F.col("total") - own + strength * host_mean(1, own)) / (F.col("n") - 1 + strength)
    others = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), others))
    shift = F.log(others / (1 - others)) - float(np.log(corpus / (1 - corpus)))
    score = F.when(F.length("text") > 0, 1 / (1 + F.exp(-F.col("evidence_") - shift))).otherwise(0.0)
    return placed.select(*kept, score.alias("quality_score")).withColumn("accepted", F.col("quality_score") >= ACCEPTED)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every row of ``documents``."""
    docs = read(spark, folder, "documents")
    return score_quality(docs, labelled_documents(docs, read(spark, folder, "labels"))).select("doc_id", "quality_score", "accepted")

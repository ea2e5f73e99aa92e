"""Toxicity by a linear classifier on character n-grams, scaled by naive Bayes log-count ratios.

A feature's value is the logarithm of how much more often toxic documents hold the n-gram than others
do.  A logistic regression on these values then decides how far to trust each one.  N-grams are
hashed byte sequences of the lower-cased text; a document holds one or not, however often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.llm.samples import held_out, labelled_documents, training_sample
from panelrisk.llm.tables import read

#: Lengths of the n-grams in bytes.
LENGTHS = (4, 5)
#: Buckets that n-grams are hashed to.
BUCKETS = 1 << 18
#: Documents are called toxic from this score.
TOXIC = 0.3


def ngrams(text: str) -> np.ndarray:
    """The distinct hashed n-grams of a text, which a space is put before and after."""
    data = np.frombuffer(f" {text} ".lower().encode(), np.uint8).astype(np.uint32)
    found = []
    for length in LENGTHS:
        h = np.full(max(0, len(data) - length + 1), length, np.uint32)
        for k in range(length):
            h = (h ^ data[k : k + len(h)]) * np.uint32(0x01000193)
            h ^= h >> np.uint32(15)
        found.append(h % np.uint32(BUCKETS))
    held = np.zeros(BUCKETS, bool)
    held[np.concatenate(found)] = True
    return np.flatnonzero(held)


def fit(texts: Iterator[str], toxic: np.ndarray, passes: int = 60, penalty: float = 0.02) -> tuple[np.ndarray, float]:
    """Weights of all buckets and an intercept, so that weights sum to the log-odds of a text being toxic."""
    rows = [ngrams(t) for t in texts]
    if not 0 < toxic.sum() < len(toxic):
        return np.zeros(BUCKETS, np.float32), -5.0
    flat, size = np.concatenate(rows), np.array([len(r) for r in rows])
    row = np.repeat(np.arange(len(rows)), size)
    held_toxic = np.bincount(flat, toxic[row], BUCKETS) + 0.5
    held_clean = np.bincount(flat, 1 - toxic[row], BUCKETS) + 0.5
    ratio = np.log(held_toxic / (toxic.sum() + 1)) - np.log(held_clean / (len(toxic) - toxic.sum() + 1))
    # Ratios that chance explains are noise in long texts; keep those beyond two standard errors.
    ratio *= np.abs(ratio) > 2 * np.sqrt(1 / held_toxic + 1 / held_clean)
    used = np.flatnonzero(ratio[flat])
    flat, row, value = flat[used], row[used], ratio[flat[used]]
    w, b = np.zeros(BUCKETS), float(np.log(toxic.mean() / (1 - toxic.mean())))
    square, square_b = np.full(BUCKETS, 1e-6), 1e-6
    for _ in range(passes):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, w[flat] * value, len(rows)) + b, -30, 30)))
        error = (p - toxic) / len(rows)
        slope = np.bincount(flat, error[row] * value, BUCKETS) + penalty / len(rows) * w
        square += slope**2
        square_b += error.sum() ** 2
        w -= 0.1 * slope / np.sqrt(square)
        b -= 0.1 * error.sum() / np.sqrt(square_b)
    return (w * ratio).astype(np.float32), b


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (0 or 1) to every row of ``docs``; existing columns of these names are replaced.

    ``labelled`` holds text and toxic (0 or 1).  Null and empty texts get the score of a text without
    any telling n-gram.
    """
    sample = training_sample(labelled.where(F.col("toxic").isin(0, 1)).select("text", "toxic"))
    weights, intercept = fit(sample["text"], sample["toxic"].to_numpy(float))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        odds = np.array([weights[ngrams(t or "")].sum(dtype=float) + intercept for t in texts], float)
        return pd.Series(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    return docs.select(*kept, score("text").alias("score")).withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learnt from the labelled ones that are not held out."""
    docs = read(spark, folder, "documents")
    known = labelled_documents(docs.where(~held_out(F.col("doc_id"))), read(spark, folder, "labels"))
    return score_toxicity(docs, known).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")

"""Bounded training samples and small models fitted on the driver."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.tables import sized
from panelrisk.session import cut_lineage

#: Labelled documents that a classifier learns from, about; and of each combination of labels at least, as far as there are so many.
TRAINING_ROWS, RARE_ROWS = 4000, 300


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents kept for evaluation, chosen by a checksum of the id; a null id counts as held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(True))


def thinned(marks: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """About ``most`` rows of ``marks`` (doc_id, quality, toxic), the same ones in every run: those whose id hashes low.

    Rare combinations of labels keep more of their rows, so that they can still be learnt.
    """
    classes = marks.groupBy("quality", "toxic").agg(F.count("*").alias("n")).collect()
    total, share = sum(row.n for row in classes), F.lit(1.0)
    for row in classes:
        same = F.col("quality").eqNullSafe(F.lit(row.quality)) & F.col("toxic").eqNullSafe(F.lit(row.toxic))
        share = F.when(same, max(most / total, RARE_ROWS / row.n)).otherwise(share)
    return marks.where(F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53) <= share)


def labelled_documents(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """About ``most`` documents that have a row in ``labels``: doc_id, text, quality and toxic.

    The labels are thinned before documents are looked up, so no text is shuffled.  Repeated labels count once.
    """
    marks = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return docs.select("doc_id", "text").join(sized(cut_lineage(thinned(cut_lineage(marks), most))), "doc_id")


def training_sample(rows: DataFrame, most: int = 2 * TRAINING_ROWS) -> pd.DataFrame:
    """The rows with text, on the driver; ``rows`` is already thinned, and ``most`` bounds it if ids repeat."""
    return rows.where(F.length("text") > 0).limit(most).toPandas().sort_values(rows.columns, ignore_index=True)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression by Newton steps; few columns only."""
    design = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(design.shape[1])
    ridge = np.diag([penalty] * x.shape[1] + [1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + ridge, design.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w[:-1], float(w[-1])

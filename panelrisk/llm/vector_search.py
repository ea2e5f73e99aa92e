"""Exact top-k search by inner product, with columnar branch-and-bound.

Vectors are turned into integer components.  Queries and candidates are dealt into blocks of bounded
size, and every query block meets every candidate block once.  Within a pair of blocks, candidates
lie in vertical layout (one row a dimension).  Scores accumulate a few dimensions at a time; what the
remaining dimensions can still add is bounded by the product of the remaining lengths, and candidates
that can't reach a query's k best any more are dropped from the following dimensions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrisk.llm.tables import read
from panelrisk.session import cut_lineage

#: Results for each query.
BEST = 10
#: Queries and candidates in a block.
QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 8192
#: Dimensions added at a time.
STEP = 16
#: Components are floor(SCALE * x).
SCALE = 1024


def _remaining_lengths(columns: np.ndarray) -> np.ndarray:
    """Euclidean length of each vector's components from each step on, one row a step and a last row of zeros."""
    squares = np.add.reduceat(columns.astype(float) ** 2, np.arange(0, len(columns), STEP), axis=0)
    return np.sqrt(np.vstack([np.cumsum(squares[::-1], axis=0)[::-1], np.zeros(columns.shape[1])]))


def best_in_block(query: np.ndarray, own: np.ndarray, columns: np.ndarray, lengths: np.ndarray, query_lengths: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the candidates that may be among the ``k`` best, all exact."""
    alive = np.flatnonzero(~own)
    scores = np.zeros(len(alive), np.int64)
    for step, first in enumerate(range(0, len(query), STEP)):
        part = columns[first : first + STEP]
        part = part if len(alive) == part.shape[1] else part[:, alive]
        scores = scores + query[first : first + STEP] @ part
        if len(alive) > k:
            room = lengths[step + 1][alive] * query_lengths[step + 1] * (1 + 1e-9) + 1e-6
            least = np.partition(scores - room, len(alive) - k)[len(alive) - k]
            stay = scores + room >= least
            alive, scores = alive[stay], scores[stay]
    return alive, scores


def _search(k: int):
    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(candidates):
            columns = np.ascontiguousarray(np.stack(candidates["codes"].to_numpy()).T)
            ids, lengths = candidates["vec_id"].to_numpy(), _remaining_lengths(columns)
            for query_id, query in zip(queries["vec_id"], queries["codes"]):
                alive, scores = best_in_block(query, ids == query_id, columns, lengths, _remaining_lengths(query[:, None])[:, 0], k)
                first = np.lexsort((ids[alive], -scores))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[alive][first], "score": scores[first]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    return search


def top_k(vectors: DataFrame, is_query, k: int = BEST) -> DataFrame:
    """Return (query_id, rank, vec_id, score): the ``k`` best others for each vector where ``is_query`` holds.

    ``vectors`` holds vec_id and embedding.  Ties go to the smaller vec_id.  Rows with a null id, a
    null or empty vector, or null or non-finite components take no part.  Vectors only meet vectors
    of the same number of dimensions.  Exactly repeated rows count once, and no row with the query's
    own id is a result.
    """
    value = lambda x: x.cast("double")
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(value(x)) == float("inf")))
    whole = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~odd)
    codes = F.transform("embedding", lambda x: F.floor(SCALE * value(x)).cast("long"))
    whole = cut_lineage(whole.select(F.col("vec_id").cast("long"), codes.alias("codes"), is_query.alias("is_query")).distinct())
    queries = whole.where("is_query")
    n_query, n_candidate = (max(1, -(-rows.count() // size)) for rows, size in ((queries, QUERY_BLOCK), (whole, CANDIDATE_BLOCK)))

    def dealt(rows: DataFrame, own: str, n: int, other: str, n_other: int) -> DataFrame:
        copies = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long")))
        return rows.select("vec_id", "codes", F.size("codes").alias("dimensions"), F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(own), copies.alias(other))

    keys = ("dimensions", "query_block", "candidate_block")
    left = dealt(queries, "query_block", n_query, "candidate_block", n_candidate).groupBy(*keys)
    right = dealt(whole, "candidate_block", n_candidate, "query_block", n_query).groupBy(*keys)
    found = left.cogroup(right).applyInPandas(_search(k), "query_id long, vec_id long, score long").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth row of ``embeddings``."""
    return top_k(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)

"""Exact ranked search by words: the documents that fit each query text best, by a BM25-like score.

Scoring every document against every query would cost their product.  Instead, each document's
impacts (the share of the score that one of its words brings) are folded into a short row of numbers,
the sketch: words hash to places, and a place keeps the greatest impact.  A query's summed weights at
its words' places, times a sketch, can't be less than the document's score.  One matrix product gives
these bounds for a block of documents and all queries.  Documents are then scored exactly from
the greatest bound down, until a bound falls below the score of the last place on the query's list.

Every task keeps its own lists; they are merged in two steps, so that no task sees more than a part of
them.  Queries are handled in blocks of bounded size, each with two passes over the documents: one counts
words, one ranks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrisk.llm.tables import read
from panelrisk.session import cut_lineage

#: Characters of query text, and queries, handled in one pass over the documents.
BLOCK_CHARACTERS, BLOCK_QUERIES = 1 << 20, 1000
#: Places in a document's sketch.
PLACES = 2048
#: Documents, and bytes of text, sketched at a time; a longer text is sketched on its own.
CHUNK_DOCUMENTS, CHUNK_BYTES = 1024, 1 << 23
#: Parts in which the tasks' lists are merged first.
MERGE_PARTS = 64
#: Stands for a missing doc_id while ranking; it comes last among equal scores.
NO_ID = (1 << 63) - 1

#: For each byte, the byte that terms are cut from: ASCII letters in lower case, ASCII digits and all parts of other characters stay.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """Terms of a text in order: runs of ASCII letters (lower-cased), digits and characters beyond ASCII."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[list[bytes]]]]:
    """Ids and terms of a bounded number of documents at a time."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
            text = text.as_py()
            if ids and (len(ids) == CHUNK_DOCUMENTS or size + len(text or "") > CHUNK_BYTES):
                yield ids, texts
                ids, texts, size = [], [], 0
            ids.append(doc_id.as_py())
            texts.append(terms(text))
            size += len(text or "")
    if ids:
        yield ids, texts


def _counts(vocabulary: dict[bytes, int]):
    """Documents holding each term of ``vocabulary``; term -1 counts documents with terms, term -2 all terms."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary) + 2, np.int64)
        for _, texts in _chunks(batches):
            for words in texts:
                held = [vocabulary[word] for word in vocabulary.keys() & words]
                totals[held] += 1
                totals[-1] += bool(words)
                totals[-2] += len(words)
        number = np.append(np.arange(len(vocabulary)), [-2, -1])
        yield pa.RecordBatch.from_arrays([pa.array(number[totals > 0]), pa.array(totals[totals > 0])], names=["term", "n"])

    return counted


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` greatest scores; of equal ones the smaller ids."""
    return np.lexsort((ids, -scores))[:k]


def _ranked(vocabulary: dict[bytes, int], weights: np.ndarray, queries: list[np.ndarray], n_documents: int, n_terms: int, k: int):
    """A function from documents to each query's ``k`` best ones among them: (query, doc_id, score)."""
    places = np.arange(len(weights)) * 2654435761 % (1 << 32) % PLACES

    def impacts(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the wanted terms in each text: the text's number, the term and its impact, by text and term."""
        sizes = np.array([len(words) for words in texts])
        known = np.fromiter((vocabulary.get(word, -1) for words in texts for word in words), np.int64, sizes.sum())
        doc = np.repeat(np.arange(len(texts)), sizes)[known >= 0]
        both, tf = np.unique(doc * len(weights) + known[known >= 0], return_counts=True)
        doc, term = np.divmod(both, len(weights))
        length = 50 + 50 * sizes * n_documents // n_terms
        return doc, term, 1_000_000_000 * tf // (1000 * tf + 20 * length[doc])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        lookups, weight = np.zeros((PLACES, len(queries))), np.zeros(len(weights), np.int64)
        for q, held in enumerate(queries):
            np.add.at(lookups[:, q], places[held], weights[held])
        for ids, texts in _chunks(batches):
            ids = np.array([NO_ID if i is None else i for i in ids])
            doc, term, impact = impacts(texts)
            if not len(doc):
                continue
            sketch = np.zeros((len(ids), PLACES))
            order = np.lexsort((places[term], doc))
            cell = (doc * PLACES + places[term])[order]
            first = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
            sketch.reshape(-1)[cell[first]] = np.maximum.reduceat(impact[order], first)
            bounds = sketch @ lookups
            begins = np.searchsorted(doc, np.arange(len(ids) + 1))
            for q, held in enumerate(queries):
                scores, best = found[q]
                weight[held] = weights[held]
                least = scores[-1] if len(scores) == k else 1
                open_ = np.flatnonzero(bounds[:, q] >= least)
                open_ = open_[np.argsort(-bounds[open_, q], kind="stable")]
                while len(open_) and bounds[open_[0], q] >= least:
                    now, open_ = np.sort(open_[:k]), open_[k:]
                    size = begins[now + 1] - begins[now]
                    at = np.repeat(begins[now] - np.cumsum(size) + size, size) + np.arange(size.sum())
                    exact = np.add.reduceat(weight[term[at]] * impact[at], np.cumsum(size) - size)
                    scores, best = np.append(scores, exact[exact > 0]), np.append(best, ids[now][exact > 0])
                    top = _best(scores, best, k)
                    scores, best = scores[top], best[top]
                    least = scores[-1] if len(scores) == k else 1
                weight[held] = 0
                found[q] = scores, best
        query = np.repeat(np.arange(len(queries)), [len(scores) for scores, _ in found])
        scores, best = (np.concatenate([np.zeros(0, np.int64), *column]) for column in zip(*found)) if found else (query, query)
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(best), pa.array(scores)], names=["query", "doc_id", "score"])

    return rank


def _ranked_block(docs: DataFrame, texts: list[list[str | None]], k: int) -> DataFrame:
    """The ``k`` best documents (query, rank, doc_id, score) for each list of texts, numbered from 0."""
    held = [sorted({term for text in query for term in terms(text)}) for query in texts]
    vocabulary = {term: number for number, term in enumerate(sorted({term for query in held for term in query}))}
    counts = docs.mapInArrow(_counts(vocabulary), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    counts = {row.term: row.n for row in counts.collect()}
    n_documents, n_terms = counts.get(-1, 0), counts.get(-2, 0)
    weight = lambda term: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * counts.get(term, 0) + 1)))
    weights = np.array([weight(term) for term in range(len(vocabulary))], np.int64)
    queries = [np.array([vocabulary[term] for term in query], np.int64) for query in held]
    found = docs.mapInArrow(_ranked(vocabulary, weights, queries, n_documents, n_terms, k), "query long, doc_id long, score long")
    best = [F.desc("score"), F.asc("doc_id")]
    part = Window.partitionBy("query", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_PARTS))).orderBy(*best)
    merged = found.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k)
    return merged.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*best))).where(F.col("rank") <= k)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """Return (item_id, rank, doc_id, score): for each item of ``items`` (item_id, text) the ``k`` documents of ``docs`` (doc_id, text) that score highest.

    A document's score sums, over the item's distinct terms, the term's weight (greater for terms that few
    documents hold) times a share that rises with the term's occurrences and falls with the document's
    length.  All values are integers, so results do not depend on the order of rows.  Only scores above 0 count; equal
    scores rank by doc_id, missing ids last.  Texts of one item_id are searched as one item.  Items without terms, and
    null or empty documents, find nothing.  Repeated documents rank one by one.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = cut_lineage(items.groupBy("item_id").agg(F.sort_array(F.collect_set("text")).alias("texts"), F.sum(F.length("text")).alias("size")))
    characters, queries = items.agg(F.sum("size"), F.count("*")).first()
    blocks = math.ceil(max((characters or 0) / BLOCK_CHARACTERS, queries / BLOCK_QUERIES))
    ranked = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "texts").collect()
        names = docs.sparkSession.createDataFrame([(n, row.item_id) for n, row in enumerate(rows)], f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
        found = _ranked_block(docs, [row.texts for row in rows], k)
        ranked.append(found.join(F.broadcast(names), "query").select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))
    if not ranked:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).where("false")
    result = ranked[0]
    for more in ranked[1:]:
        result = result.union(more)
    return result


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents closest to each item of ``benchmark``, to see what a corpus teaches about it."""
    return best_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))

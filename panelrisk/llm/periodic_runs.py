"""Stretches of text that repeat themselves: the same words over and over with a fixed period.

Generated pages, stuck loops and padded lists hold such runs.  They are found with a dictionary of
basic factors: every stretch of 1, 2, 4, 8, ... words gets a number, the same for equal stretches.
Inside a run of period q, a stretch of q words or more comes again exactly q words later and not
before.  So next occurrences at most one stretch length away, at consecutive places and the same
distance apart, are a run, and each period shows at a single stretch length.  A stretch that occurs once
in its text cannot repeat at twice the length and is not looked at again, which leaves little of ordinary text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least this many words and at least this many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Stretch length that shows all periods up to itself; two of them fit into the shortest run.
FIRST_LENGTH = 8
#: Bytes of text searched at a time; a longer text is searched on its own.
CHUNK_BYTES = 1 << 21

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _numbered(keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of ascending places with keys, those whose key comes again: the places by key, a number per key, and whether the next one has the same key."""
    if not len(keys):
        return places, keys, keys.astype(bool)
    order = np.argsort(keys, kind="stable")
    keys, places = keys[order], places[order]
    again = np.append(keys[1:] == keys[:-1], False)
    shared = again.copy()
    shared[1:] |= again[:-1]
    number = np.cumsum(np.append(True, ~again[:-1]))
    return places[shared], number[shared], again[shared]


def runs_of(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and period.

    ``words`` numbers the words of several texts, one after another, and ``ends`` holds for each word where its text ends.
    """
    found, length = [np.zeros((3, 0), np.int64)], 1
    places, number, again = _numbered(ends * (words.max(initial=0) + 1) + words, np.arange(len(words)))
    while len(places):
        if length >= FIRST_LENGTH:
            gap = np.diff(places, append=0)
            near = again & (gap <= length) & ((gap > length // 2) | (length == FIRST_LENGTH))
            order = np.argsort(places[near])
            at, period = places[near][order], gap[near][order]
            if len(at):
                first = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(period) != 0)))
                last = np.append(first[1:], len(at)) - 1
                found.append(np.stack([at[first], at[last] - at[first] + length + period[first], period[first]]))
        numbers = np.full(len(words), -1)
        numbers[places] = number
        places = np.sort(places)
        places = places[places + 2 * length <= ends[places]]
        places = places[numbers[places + length] >= 0]
        places, number, again = _numbered(numbers[places] * (len(words) + 1) + numbers[places + length], places)
        length *= 2
    start, size, period = np.concatenate(found, axis=1)
    whole = size >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    return np.stack([start, size, period], axis=1)[whole][np.lexsort((period[whole], start[whole]))]


def _chunks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of each text, for a bounded amount of text at a time."""
    chunk, size = [], 0
    for text in texts:
        data = (text.as_py() or "").encode()
        if chunk and size + len(data) > CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
        chunk.append(data.split())  # splits at space and the control characters 9 to 13
        size += len(data)
    if chunk:
        yield chunk


def _searched(texts: pa.Array) -> pa.Array:
    lists, collapsed = [], []
    for chunk in _chunks(texts):
        known: defaultdict[bytes, int] = defaultdict()
        known.default_factory = known.__len__
        sizes = np.array([len(words) for words in chunk])
        bounds = np.append(0, np.cumsum(sizes))
        numbers = np.fromiter((known[word] for words in chunk for word in words), np.int64, bounds[-1])
        runs = runs_of(numbers, np.repeat(bounds[1:], sizes))
        split = np.searchsorted(runs[:, 0], bounds)
        for words, begin, a, b in zip(chunk, bounds, split, split[1:]):
            own = (runs[a:b] - [begin, 0, 0]).tolist()
            if own:
                change = np.zeros(len(words) + 1, np.int64)
                for start, length, period in own:
                    change[start + period] += 1
                    change[start + length] -= 1
                words = [word for word, inside in zip(words, np.cumsum(change).tolist()) if not inside]
            lists.append([dict(zip(("start", "length", "period"), run)) for run in own])
            collapsed.append(b" ".join(words))
    return pa.StructArray.from_arrays([pa.array(lists, pa.list_(RUN)), pa.array(collapsed, pa.binary()).cast(pa.string())], names=["runs", "collapsed"])


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """Add the column ``periodic`` to every row of ``docs`` (text, ...); an existing one is replaced.

    Its ``runs`` list (start, length, period) in words, by start, then period: every stretch of at least 24 words and
    three periods in which words one period apart are equal, the period being the smallest such and the stretch as long as possible.
    Its ``collapsed`` is the text with each run cut to its first period and one space between words.
    Words are runs of characters other than space and the control characters 9 to 13.  Null, empty
    and blank texts have no runs and an empty collapsed text.
    """

    @F.arrow_udf("runs array<struct<start long, length long, period long>>, collapsed string")
    def searched(texts: pa.Array) -> pa.Array:
        return _searched(texts)

    return docs.withColumn("periodic", searched("text"))


def summarise_runs(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): how many runs it has, the one with most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first counts, then that of the smallest period.  Documents without runs have nulls there.
    """
    found = find_periodic_runs(docs.select("doc_id", "text")).select("doc_id", "periodic.*")
    longer = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    most = F.aggregate("runs", F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), lambda best, run: F.when(longer(best, run), run).otherwise(best))
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.*",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

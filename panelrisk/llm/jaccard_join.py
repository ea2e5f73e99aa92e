"""Near-duplicate classes: documents whose word 5-shingle sets have a Jaccard similarity of 0.8 or more.

The overlap of two documents is an entry of the product of the document-by-shingle incidence matrix
with its transpose.  The product is formed only where it can matter, in four steps:

1. Documents with equal sets collapse into one class, so copies cost nothing further.
2. Two sets can only reach the threshold if they share one of their first ``n - ceil(0.8 n) + 1``
   shingles in a common order.  Shingles that many documents hold come last in that order.  Only
   these leading entries of the matrix are shuffled.
3. In each shingle's column every class is first matched with the column's smallest class.  Sizes
   and a short summary of each set prove most dissimilar pairs dissimilar; the rest are verified on
   whole sets.  Links found are merged into components.
4. Columns that still hold several components are multiplied in blocks of bounded size.  A block takes
   the columns with the same smallest class together, so that similar documents, which share most of
   their columns, make one pair and not one for each column.  Pairs within one component are skipped, and
   pairs that summaries prove dissimilar are discarded on the spot, so a passage shared by many documents
   brings no rows.  Overlap counts are accumulated per pair, pairs below the bound that their sizes imply
   are discarded, and the rest are verified on whole sets.

No pair that reaches the threshold is lost: every filter is a proven bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.llm.components import connected_components, renamed
from panelrisk.llm.shingles import mix, shingle_sets
from panelrisk.llm.tables import read, sized
from panelrisk.session import cut_lineage

#: A shingle is frequent if at least one in this many documents holds it.  The table of frequent
#: shingles has at most this many times the mean set size entries, whatever the corpus size.
RARITY = 1024
#: Documents, and shingles, that a task gathers before it reports how often shingles occur.
COUNTED_DOCUMENTS, COUNTED_SHINGLES = 4096, 4_000_000
#: Classes of one column, and columns of so many classes, multiplied in one block.
BLOCK, BLOCK_COLUMNS = 1024, 64
#: Products that a task adds up at once.
PRODUCTS = 1 << 22
#: Counters in the summary of a small set, each modulo 16 and two to a byte.  A large set has one for every eight
#: shingles or more, so that sets with little in common differ clearly whatever their size.
COUNTERS = 128

SUMMARY_COLUMNS = ["doc_id", "text_key", "n_shingles", "set_key", "counters", "shingle", "holders"]


def _set_key(shingles: np.ndarray) -> int:
    """A 64-bit hash of a whole set, as a signed number."""
    total = mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))
    return int(mix(total).view(np.int64)[0])


def _packed(counts: np.ndarray) -> np.ndarray:
    half = counts.shape[-1] // 2
    return counts[..., :half] | counts[..., half:] << 4


def _summary(shingles: np.ndarray) -> bytes:
    """How many shingles fall to each counter.  Two sets differ in at least as many shingles as their counters do."""
    size = max(COUNTERS, 1 << (len(shingles) // 8).bit_length())
    counted = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size).astype(np.uint8) & 15
    return _packed(counted).tobytes()


class Summaries:
    """Summaries of sets, as matrices of equal width; each is also kept at half its width, to meet the next smaller ones."""

    def __init__(self, summaries: list[bytes]):
        self.width = np.array([len(summary) for summary in summaries])
        self.at: dict[int, np.ndarray] = {}
        self.rows: dict[int, np.ndarray] = {}
        for width in np.unique(self.width):
            own = np.flatnonzero(self.width == width)
            matrix = np.frombuffer(b"".join(summaries[k] for k in own), np.uint8).reshape(-1, width)
            self._keep(int(width), own, matrix)
            self._keep(int(width) // 2, own, _packed((matrix & 15) + (matrix >> 4) & 15))

    def _keep(self, width: int, own: np.ndarray, matrix: np.ndarray) -> None:
        before = self.rows.get(width, matrix[:0])
        self.at.setdefault(width, np.zeros(len(self.width), np.int64))[own] = len(before) + np.arange(len(own))
        self.rows[width] = np.concatenate([before, matrix])

    def least_difference(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For pairs of sets of similar size, the least number of shingles that only one of the two holds."""
        total, shared = np.zeros(len(a), np.int64), np.minimum(self.width[a], self.width[b])
        for width in np.unique(shared):
            pairs = np.flatnonzero(shared == width)
            x, y = (self.rows[width][self.at[width][side[pairs]]] for side in (a, b))
            for low in (0, 4):
                apart = ((x >> low) - (y >> low)) & 15
                total[pairs] += np.minimum(apart, 16 - apart).sum(axis=1, dtype=np.int64)
        return total


def _frequent_here(sets: list[np.ndarray]) -> pa.RecordBatch:
    shingles, n = np.unique(np.concatenate(sets), return_counts=True)
    kept = n >= 3
    nothing = lambda kind: pa.nulls(int(kept.sum()), kind)
    return pa.RecordBatch.from_arrays(
        [*(nothing(pa.int64()) for _ in range(4)), nothing(pa.binary()), pa.array(shingles[kept].view(np.int64)), pa.array(n[kept])],
        names=SUMMARY_COLUMNS,
    )


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document, and rows for shingles that many documents of the task hold."""
    seen: set[int] = set()
    sets: list[np.ndarray] = []
    held = 0
    for batch in batches:
        sizes, keys, counters = [], [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            keys.append(_set_key(shingles) if len(shingles) else None)
            counters.append(_summary(shingles))
            if len(shingles) and keys[-1] not in seen:
                seen.add(keys[-1])
                sets.append(shingles)
                held += len(shingles)
            if len(sets) >= COUNTED_DOCUMENTS or held >= COUNTED_SHINGLES:
                yield _frequent_here(sets)
                sets, held = [], 0
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("text_key"),
                pa.array(sizes, pa.int64()),
                pa.array(keys, pa.int64()),
                pa.array(counters, pa.binary()),
                *(pa.nulls(len(sizes), pa.int64()) for _ in range(2)),
            ],
            names=SUMMARY_COLUMNS,
        )
    if sets:
        yield _frequent_here(sets)


def _leading_shingles(frequent: np.ndarray, holders: np.ndarray):
    """A function from documents to (shingle, set_key), for the leading shingles of each set."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            shingles_out, keys_out = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for shingles in shingle_sets(batch.column("text")):
                # Sets of up to three shingles can only reach the threshold by being equal.
                if len(shingles) < 4 or (key := _set_key(shingles)) in seen:
                    continue
                seen.add(key)
                lead = len(shingles) - (4 * len(shingles) + 4) // 5 + 1
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
                    common = frequent[at] == shingles
                    rare = shingles[~common]
                    if len(rare) < lead:
                        rest = shingles[common][np.argsort(holders[at[common]], kind="stable")]
                        rare = np.concatenate([rare, rest])
                    shingles = rare
                shingles_out.append(shingles[:lead])
                keys_out.append(np.full(lead, key, np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(shingles_out).view(np.int64)), pa.array(np.concatenate(keys_out))], names=["shingle", "set_key"]
            )

    return entries


def _shared_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted (shingle, set_key), the distinct entries of shingles in several sets, with the first set."""
    last_shingle = last_key = centre = None
    told = False
    for batch in batches:
        shingles, keys = (batch.column(k).to_numpy() for k in (0, 1))
        if not len(shingles):
            continue
        new = np.r_[True, shingles[1:] != shingles[:-1]]
        new[0] = shingles[0] != last_shingle
        fresh = new | np.r_[True, keys[1:] != keys[:-1]]
        if not new[0]:
            fresh[0] = keys[0] != last_key
        starts = np.flatnonzero(new)
        run = np.cumsum(new) - 1  # -1: the run that began in an earlier batch
        centres = np.append(keys[starts], centre if centre is not None else 0)[run]
        others = fresh & ~new
        out = [np.flatnonzero(others)]
        several = np.unique(run[others])
        heads = starts[several[several >= 0]]
        rows = [(shingles[out[0]], keys[out[0]], centres[out[0]]), (shingles[heads], keys[heads], keys[heads])]
        if len(several) and several[0] == -1 and not told:
            rows.append((shingles[:1], np.array([centre]), np.array([centre])))
        told = len(several) > 0 and several[-1] == run[-1] or (told and run[-1] == -1)
        last_shingle, last_key, centre = shingles[-1], keys[-1], centres[-1]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*rows)], names=["shingle", "set_key", "centre"])


def _overlaps(block: np.ndarray, row: np.ndarray, column: np.ndarray, times: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of rows of one block that share columns, each once, with the number of columns.

    ``block`` is sorted; the entries (``row``, ``column``) stand in the order of their rows and count ``times``.
    """
    order = np.lexsort((row, column, block[row]))
    ends = np.r_[np.flatnonzero((np.diff(column[order]) != 0) | (np.diff(block[row[order]]) != 0)) + 1, len(order)]
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    later = ends[np.searchsorted(ends, place, "right")] - place - 1  # rows further down that hold the entry's column
    after = np.searchsorted(block, block, "right") - np.arange(len(block)) - 1
    entries = np.searchsorted(row, np.arange(len(block) + 1))
    work = np.cumsum(after + np.diff(np.r_[0, np.cumsum(later)][entries]))
    first = 0
    while first < len(block):
        last = max(first + 1, int(np.searchsorted(work, (work[first - 1] if first else 0) + PRODUCTS, "right")))
        here = slice(entries[first], entries[last])
        n = later[here]
        partner = row[order[np.repeat(place[here] + 1 - np.cumsum(n) + n, n) + np.arange(n.sum())]]
        owner = np.repeat(row[here], n)
        base = np.r_[0, np.cumsum(after[first:last])]
        shared = np.bincount(base[owner - first] + partner - owner - 1, np.repeat(times[here], n), base[-1])
        found = np.flatnonzero(shared)
        a = np.searchsorted(base, found, "right") - 1
        yield a + first, found - base[a] + a + first + 1, shared[found].astype(np.int64)
        first = last


def _blocks_multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of different components, from rows sorted by block, that sizes and summaries can't rule out."""
    held = None
    names = ["a", "b", "n_a", "n_b", "columns"]

    def pairs(t: pa.Table) -> Iterator[pa.RecordBatch]:
        block, part, whole, key, component, n = (t.column(k).to_numpy() for k in ("block", "part", "within", "set_key", "component", "n_shingles"))
        summaries = Summaries(t.column("counters").to_pylist())
        lists = t.column("columns").combine_chunks()
        row = np.repeat(np.arange(len(t)), lists.value_lengths().to_numpy())
        column, times = (part.to_numpy() for part in lists.flatten().flatten())
        for x, y, shared in _overlaps(block, row, column, times):
            ok = (component[x] != component[y]) & (whole[x] | (part[x] != part[y]))
            ok &= 5 * np.minimum(n[x], n[y]) >= 4 * np.maximum(n[x], n[y])
            x, y, shared = x[ok], y[ok], shared[ok]
            ok = 9 * summaries.least_difference(x, y) <= n[x] + n[y]
            x, y, shared = x[ok], y[ok], shared[ok]
            x, y = np.where(key[x] < key[y], x, y), np.where(key[x] < key[y], y, x)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (key[x], key[y], n[x], n[y], shared)], names=names)

    for batch in batches:
        t = pa.Table.from_batches([batch])
        held = t if held is None else pa.concat_tables([held, t])
        if not len(held):
            continue
        block = held.column("block").to_numpy()
        done = int(np.searchsorted(block, block[-1]))
        if done:
            yield from pairs(held.slice(0, done))
            held = held.slice(done)
    if held is not None and len(held):
        yield from pairs(held)


def _plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of pairs (a, b) with sizes and summaries, those that these can't rule out."""
    for batch in batches:
        n_a, n_b = (batch.column(c).to_numpy() for c in ("n_a", "n_b"))
        batch = batch.filter(pa.array(5 * np.minimum(n_a, n_b) >= 4 * np.maximum(n_a, n_b)))
        n = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
        both, here = Summaries(batch.column("of_a").to_pylist() + batch.column("of_b").to_pylist()), np.arange(len(n))
        yield batch.select(["a", "b"]).filter(pa.array(9 * both.least_difference(here, here + len(n)) <= n))


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for batch in batches:
        keys, sets = [], []
        for key, shingles in zip(batch.column("set_key").to_pylist(), shingle_sets(batch.column("text"))):
            if key not in seen:
                seen.add(key)
                keys.append(key)
                sets.append(shingles)
        ends = np.cumsum([0, *map(len, sets)])
        flat = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))], names=["set_key", "shingles"]
        )


def _linked(docs: DataFrame, classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of classes whose whole sets reach the threshold."""
    pairs = cut_lineage(pairs)
    wanted = pairs.select(F.col("a").alias("set_key")).union(pairs.select(F.col("b").alias("set_key"))).distinct()
    wanted = cut_lineage(classes.join(wanted, "set_key").select("set_key", "text_key"))
    texts = docs.select("text", F.xxhash64("text").alias("text_key")).join(sized(wanted), "text_key").select("set_key", "text")
    sets = cut_lineage(texts.mapInArrow(_whole_sets, "set_key long, shingles array<long>").dropDuplicates(["set_key"]))
    both = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(100 * shared >= 80 * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def _has_room() -> Column:
    """Whether sets of n_a and n_b shingles with ``shared`` leading ones in common can still reach the threshold."""
    room = F.greatest(F.floor(0.8 * F.col("n_a")), F.floor(0.8 * F.col("n_b")))
    return (5 * F.least("n_a", "n_b") >= 4 * F.greatest("n_a", "n_b")) & (9 * (F.col("shared") + room) >= 4 * (F.col("n_a") + F.col("n_b")))


def _between_components(columns: DataFrame, classes: DataFrame, components: DataFrame) -> DataFrame:
    """Candidate pairs of classes that share a column but no component yet, found block by block."""
    entries = renamed(columns.select("shingle", "set_key", "centre", F.col("set_key").alias("component")), "component", components)
    # Shingles of one passage mostly have the same holders: such columns are multiplied once and counted as often as they occur.
    holders = F.struct(F.count("*").alias("n"), *(F.bit_xor(F.xxhash64("set_key", F.lit(k))).alias(f"digest_{k}") for k in range(2))).alias("holders")
    mixed = entries.groupBy("shingle", "centre").agg(holders, F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    mixed = mixed.groupBy("holders", "centre").agg(F.min("shingle").alias("shingle"), F.count("*").alias("times"))
    mixed = cut_lineage(mixed.select("shingle", "centre", "times", "holders.n", F.ceil(F.col("holders.n") / BLOCK).cast("int").alias("parts")))
    # A class that comes first in many columns gets several blocks, so that none outgrows a task.
    slices = mixed.groupBy("centre", "parts").agg(F.ceil(F.sum("n") / F.col("parts") / (BLOCK * BLOCK_COLUMNS)).alias("slices"))
    mixed = mixed.join(slices, ["centre", "parts"]).select("shingle", "times", "parts", F.pmod(F.xxhash64("shingle"), "slices").alias("slice"))
    part = F.pmod(F.hash("set_key"), "parts")
    blocks = (
        entries.join(mixed, "shingle")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("block", F.xxhash64("centre", "parts", "slice", F.least("part", "other"), F.greatest("part", "other")))
        .groupBy("block", "part", (F.col("part") == F.col("other")).alias("within"), "set_key", "component")
        .agg(F.collect_list(F.struct("shingle", "times")).alias("columns"))
        .join(classes.select("set_key", "n_shingles", "counters"), "set_key")
    )
    found = blocks.repartition("block").sortWithinPartitions("block").mapInArrow(_blocks_multiplied, "a long, b long, n_a long, n_b long, columns long")
    return found.groupBy("a", "b", "n_a", "n_b").agg(F.sum("columns").alias("shared")).where(_has_room()).select("a", "b")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, class_key, text_key.

    Two documents link when their shingle sets have a Jaccard similarity of at least 0.8;
    ``component_id`` is the smallest doc_id that links reach, the document's own included.
    ``class_key`` names the component (null for a document without words) and ``text_key`` is the
    text's hash.  Texts that are null, empty or only white space have no shingles and link with
    nothing.  Repeated rows give repeated results; rows without a doc_id take part in links and
    never name a component that has other members with ids.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    summaries = cut_lineage(
        keyed.mapInArrow(_summaries, "doc_id long, text_key long, n_shingles long, set_key long, counters binary, shingle long, holders long")
    )
    rows = summaries.where("n_shingles is not null").select("doc_id", "text_key", "n_shingles", "set_key", "counters")
    classes = cut_lineage(
        rows.where("set_key is not null").groupBy("set_key").agg(*(F.min(c).alias(c) for c in ("text_key", "n_shingles", "counters")))
    )
    often = summaries.where("shingle is not null").groupBy("shingle").agg(F.sum("holders").alias("n"))
    frequent = often.where(F.col("n") >= max(8, classes.count() // RARITY)).toPandas().astype({"shingle": "int64"})
    shingles = frequent["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)

    leading = docs.select("text").mapInArrow(_leading_shingles(shingles[order], frequent["n"].to_numpy()[order]), "shingle long, set_key long")
    columns = cut_lineage(
        leading.repartition("shingle").sortWithinPartitions("shingle", "set_key").mapInArrow(_shared_columns, "shingle long, set_key long, centre long")
    )
    centred = columns.where("set_key <> centre").groupBy(F.col("set_key").alias("a"), F.col("centre").alias("b")).agg(F.count("*").alias("shared"))
    about = classes.select("set_key", "n_shingles", "counters")
    centred = centred.join(about.toDF("a", "n_a", "of_a"), "a").join(about.toDF("b", "n_b", "of_b"), "b")
    # Summaries judge small sets well.  Large ones must share half the leading shingles that the bound asks
    # for: a pair meets here only where one of the two comes first.  What this misses is found between components.
    small = F.col("n_a") + F.col("n_b") <= 8 * COUNTERS
    near = centred.withColumn("shared", 2 * F.col("shared")).where(small | _has_room())
    links = _linked(docs, classes, near.mapInArrow(_plausible, "a long, b long"))
    components = sized(connected_components(links))
    rest = _linked(docs, classes, _between_components(columns, classes, components))
    merged = sized(connected_components(renamed(renamed(rest, "a", components), "b", components)))

    placed = renamed(renamed(rows.withColumn("class_key", F.col("set_key")), "class_key", components), "class_key", merged)
    least = placed.where("class_key is not null").groupBy("class_key").agg(F.min("doc_id").alias("least_id"), F.count("*").alias("n")).where("n > 1")
    return placed.join(sized(cut_lineage(least.select("class_key", "least_id"))), "class_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("least_id", "doc_id").alias("component_id"), "class_key", "text_key"
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every row of ``documents``."""
    return near_duplicate_classes(read(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")

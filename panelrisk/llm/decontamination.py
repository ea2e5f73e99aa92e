"""Finding benchmark passages in documents by spaced-seed hashing.

A seed is a fixed mask over a run of words: the words under its ones are hashed, the others are
ignored.  A passage with some words substituted still has runs whose changed words all fall on
ignored places, so document and benchmark meet in a hash.  Each meeting fixes how the two texts line
up.  Common phrases meet as well, but only once or twice on a line, while a repeated passage meets
several times however its changed words lie.  Where there are enough meetings, the benchmark item is
compared word by word along that line and those next to it.

Documents are hashed at every word and the benchmark at every word, so no offset is missed.  The
benchmark's hashes are broadcast while a count shows that they are few; beyond that the hashes are
shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrisk.llm.tables import read, sized
from panelrisk.session import cut_lineage

#: Words that count (1) and that are ignored (0).  However the changed words lie, one of the masks hits
#: every run of 8 to 15 words of which 70% are kept.  Longer runs consist of such, one of which keeps 70%.
SEEDS = ("1111", "110101", "10011001", "11100001")
#: Words that a document must repeat in place, in hundredths of the item's words or of a passage's.
SHARE = 70
#: Repeated words from which a part of an item counts as a passage of it.
PASSAGE = 13
#: Words inserted or dropped at one place that do not end a passage.
SHIFT = 4
#: Items of fewer words are searched for as a whole, without changed words.
SPAN = max(map(len, SEEDS))
#: Benchmark hashes up to which they are broadcast.
BROADCAST_SEEDS = 2_000_000
#: Benchmark items, with their texts, up to which they are broadcast.
BROADCAST_ITEMS = 100_000


def words(text: Column) -> Column:
    """Lower-cased words, split at everything but letters and digits; none for null."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often ``use`` refers to it inside lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def seed_hashes(tokens: Column, seeds: Sequence[str] = SEEDS) -> Column:
    """The hashes of all seeds at the first word, then of all seeds at the second, and so on; null where a seed does not fit."""

    def at(codes: Column, i: Column) -> Column:
        hashes = (F.xxhash64(F.lit(int(seed, 2)), *(F.get(codes, i + j) for j, bit in enumerate(seed) if bit == "1")) for seed in seeds)
        return F.array(*(F.when(F.get(codes, i + len(seed) - 1).isNotNull(), code) for seed, code in zip(seeds, hashes)))

    return once(F.transform(tokens, lambda word: F.xxhash64(word)), lambda codes: F.flatten(F.transform(codes, lambda _, i: at(codes, i))))


def least_meetings(longest: int, share: int = SHARE) -> list[int]:
    """For 0 to ``longest`` words of which ``share`` hundredths are kept, how many seeds are met at least, wherever the changed words lie.

    From word to word, the least number is carried on for each state (which of the last words are kept)
    and number of kept words.  Seeds begin and end with a kept word.
    """
    states, masks = 1 << SPAN, [int(seed, 2) for seed in SEEDS]
    least = np.full((longest + 1, states), np.inf)
    least[0, 0], found = 0, [0]
    for n in range(1, longest + 1):
        longer = np.full_like(least, np.inf)
        for state in range(states):
            changed, kept = state << 1 & states - 1, (state << 1 | 1) & states - 1
            met = sum(kept & mask == mask for mask in masks)
            longer[:, changed] = np.minimum(longer[:, changed], least[:, state])
            longer[1:, kept] = np.minimum(longer[1:, kept], least[:-1, state] + met)
        least = longer
        found.append(int(least[-(-share * n // 100) :].min()))
    return found


def meetings_needed(n_words: Column, share: int = SHARE) -> Column:
    """Meetings on one line without which an item of ``n_words`` can't be reported.

    Longer items consist of stretches, one of which keeps its share, as a repeated passage does.
    """
    stretch = 100 * PASSAGE // share
    least = least_meetings(2 * stretch - 1, share)
    needed = [*least[:stretch], min(least[stretch:])]
    return F.get(F.array(*map(F.lit, needed)), F.least(n_words, F.lit(stretch)))


def _seeds(texts: DataFrame, key: str, seeds: Sequence[str] = SEEDS) -> DataFrame:
    """One row (``key``, at, seed) for each place and seed of ``texts`` (text, ...)."""
    hashes = texts.select(key, F.posexplode(seed_hashes(words(F.col("text")), seeds)).alias("at", "seed"))
    return hashes.where("seed IS NOT NULL").withColumn("at", F.floor(F.col("at") / len(seeds)))


def likely_passages(texts: DataFrame, items: DataFrame, share: int = SHARE) -> DataFrame:
    """Return (text_key, item_key, start, starts) where a text meets an item often enough to repeat it.

    ``texts`` holds text_key and text, ``items`` item_key and text.  ``starts`` are the neighbouring lines
    of one passage, ``start`` is the line of its first meeting.
    """
    n_words = F.size(words(F.col("text")))
    short = {n: "1" * n for (n,) in items.select(n_words).where((n_words > 0) & (n_words < SPAN)).distinct().collect()}
    known = _seeds(items.where(n_words >= SPAN), "item_key")
    for n, whole in short.items():
        known = known.union(_seeds(items.where(n_words == n), "item_key", [whole]))
    needed = items.select("item_key", F.when(n_words < SPAN, 1).otherwise(meetings_needed(n_words, share)).alias("needed"))
    known = cut_lineage(known.join(needed, "item_key").select("seed", "item_key", F.col("at").alias("item_at"), "needed"))
    meetings = _seeds(texts, "text_key", list(dict.fromkeys([*SEEDS, *short.values()]))).join(sized(known, BROADCAST_SEEDS), "seed")
    lines = meetings.groupBy("text_key", "item_key", (F.col("at") - F.col("item_at")).alias("start")).agg(
        F.min("item_at").alias("first"), F.count("*").alias("met"), F.min("needed").alias("needed")
    )

    # Lines of an item that lie next to each other are one passage with words inserted or dropped.
    along = Window.partitionBy("text_key", "item_key").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(along) > SHIFT, F.lit(False)).cast("int")
    numbered = lines.withColumn("apart", apart).withColumn("passage", F.sum("apart").over(along))
    passages = numbered.groupBy("text_key", "item_key", "passage").agg(
        F.min_by("start", F.struct("first", "start")).alias("start"), F.collect_list("start").alias("starts"), F.max(F.col("met") >= F.col("needed")).alias("enough")
    )
    return passages.where(F.col("enough") | (F.size("starts") > 1)).select("text_key", "item_key", "start", "starts")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, share: int = SHARE) -> DataFrame:
    """Return (text_key, item_id, start, same_words, item_words) for benchmark items found in ``docs``.

    ``docs`` needs the column text, ``benchmark`` item_id and text.  An item is found where a document
    repeats at least ``share`` hundredths of its words in place, or ``PASSAGE`` words of it so close
    together that they are ``share`` hundredths of their stretch.  Words inserted or dropped shift the
    rest of the item by up to ``SHIFT`` words each time.  ``start`` is the document's word at which the
    item begins (below 0 if its first words are cut off).  ``text_key`` is xxhash64 of the text, so
    copies of a document share one row.  Items of fewer than ``SPAN`` words must be repeated as a whole.
    Null and empty texts match nothing.  Repeated benchmark rows count once.
    """
    items = cut_lineage(benchmark.select(F.xxhash64("item_id", "text").alias("item_key"), "item_id", "text").distinct())
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text")
    passages = cut_lineage(likely_passages(texts, items.select("item_key", "text"), share))

    met = texts.join(sized(cut_lineage(passages.select("text_key").distinct())), "text_key").dropDuplicates(["text_key"])
    passages = passages.join(sized(items.withColumnRenamed("text", "item"), BROADCAST_ITEMS), "item_key")

    def in_place(tokens: Column) -> Column:
        repeated = lambda word, i: F.exists("starts", lambda start: F.get(tokens, (start + i).cast("int")).eqNullSafe(word))
        same = F.transform(words(F.col("item")), lambda word, i: F.when(repeated(word, i), i))
        return F.struct(F.filter(same, lambda i: i.isNotNull()).alias("places"), F.size(same).alias("item_words"))

    compared = met.join(passages, "text_key").withColumn("overlap", once(words(F.col("text")), in_place))
    found = compared.select("text_key", "item_id", "start", F.size("overlap.places").alias("same_words"), "overlap.item_words", "overlap.places")
    dense = F.exists(F.transform("places", lambda place, k: F.get("places", k + PASSAGE - 1) - place < 100 * PASSAGE // share), lambda x: F.coalesce(x, F.lit(False)))
    return found.where((100 * F.col("same_words") >= share * F.col("item_words")) | dense).drop("places")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` that repeats a benchmark item, with the item and where it begins."""
    docs = read(spark, folder, "documents")
    found = cut_lineage(benchmark_overlaps(docs, read(spark, folder, "benchmark")))
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"))
    return keyed.join(sized(found), "text_key").select("doc_id", "item_id", "start", "same_words", "item_words")

"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a word target.  A target above the source's size is met by complete epochs (all
documents once, twice, ...) first; what is left is filled with a weighted sample.  For the sample,
each document draws an exponential key divided by its quality weight (Efraimidis and Spirakis), so
better documents tend to come first.  Documents are taken in key order until the running sum of
their words reaches the budget; the document on the border is taken up to the border.

The running sum of a source is split over key ranges: sums per range come first, then each range
adds up its own rows.  A source that holds a third of the corpus is therefore never sorted in one
task.  Keys are hashes of the document, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrisk.llm.tables import read, set_aside, sized
from panelrisk.session import cut_lineage

#: Weights given to the sources in order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: A source is repeated at most this many times.
MOST_EPOCHS = 3
#: Columns that a mix adds; columns of these names in the input are replaced.
ADDED = ("size", "source_size", "target", "epochs", "taken")


def word_count(text: Column) -> Column:
    """Number of words between white space (space and the control characters 9 to 13); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_quality(text: Column, size: Column) -> Column:
    """A weight from 0.25 to 1: the share of words of ordinary length in natural text, by mean word length.

    Natural prose averages four to nine characters a word, space included; lists of symbols, keys or
    one-letter fragments fall outside and are drawn less often.
    """
    mean = F.length(text) / F.greatest(size, F.lit(1))
    off = F.greatest(F.lit(4.0) - mean, mean - 9.0, F.lit(0.0))
    return F.coalesce(F.greatest(F.lit(0.25), 1.0 - off / 4.0), F.lit(0.25))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Return ``sizes`` (source, source_size, ...; one row a source) with a word ``target`` for each source.

    Sources in code-point order, null last, weigh ``weights``, repeating, and share the sum of all
    sizes by weight.  No target exceeds ``most_epochs`` times its source's size; what a capped
    source can't take is shared again by weight among the others.  So every target is
    min(cap, level * weight) for one common level.  In the order in which sources reach their caps,
    that is the level at the first source which stays below its own.
    """
    seat = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    everything = Window.partitionBy()
    order = Window.orderBy("fills_at", "seat")
    capped_before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("seat", seat)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("seat") % len(weights) + 1).cast("int")))
        .withColumn("cap", (most_epochs * F.col("source_size")).cast("double"))
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
        .withColumn("level", (F.sum(F.col("source_size").cast("double")).over(everything) - capped_before) / weight_left)
        .withColumn("common", F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "seat", "level"))).over(everything))
        .withColumn("target", F.coalesce(F.least(F.col("cap"), F.col("common.level") * F.col("weight")), F.col("cap")))
        .drop("seat", "weight", "cap", "fills_at", "level", "common")
    )


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Return every row of ``docs`` (doc_id, text, source, ...) with the words that the mix takes from it.

    Adds ``size`` (words; 0 for a null or empty text), ``source_size``, ``target`` (words wanted from
    the source), ``epochs`` (complete passes over the source) and ``taken`` (words taken, repeats
    counted).  A source's taken words equal its target, rounded.  Rows without a source form a source
    of their own.  Repeated rows are sampled as separate documents.  Other columns are kept.
    """
    docs, kept = set_aside(docs.drop(*ADDED), ["doc_id", "text", "source"])
    drawn = docs.withColumn("size", word_count(F.col("text"))).withColumn("mix_quality", text_quality(F.col("text"), F.col("size")))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 12) + 0.5) / float(1 << 52)
    drawn = drawn.withColumn("mix_key", -F.log(uniform) / F.col("mix_quality"))

    sizes = drawn.groupBy("source").agg(F.sum("size").alias("source_size"), F.sqrt(F.count("*")).alias("mix_ranges"), F.avg("mix_quality").alias("mix_mean"))
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    plan = source_targets(sizes, weights, most_epochs).withColumn("epochs", epochs)
    plan = sized(cut_lineage(plan.withColumn("mix_budget", F.round("target").cast("long") - F.col("epochs") * F.col("source_size"))))

    # Keys of documents of average quality spread evenly over the ranges.
    key_range = F.floor((1 - F.exp(-F.col("mix_key") * F.col("mix_mean"))) * F.ceil("mix_ranges"))
    planned = drawn.join(plan.withColumnRenamed("source", "mix_source"), F.col("source").eqNullSafe(F.col("mix_source"))).withColumn("mix_range", key_range)
    by_range = planned.groupBy("mix_source", "mix_range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("mix_source").orderBy("mix_range").rowsBetween(Window.unboundedPreceding, -1)
    begins = by_range.select(F.col("mix_source").alias("of_source"), F.col("mix_range").alias("of_range"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("mix_begin"))
    placed = planned.join(sized(cut_lineage(begins)), F.col("mix_source").eqNullSafe(F.col("of_source")) & (F.col("mix_range") == F.col("of_range")))

    within = Window.partitionBy("mix_source", "mix_range").orderBy("mix_key", "size", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.col("mix_begin") + F.sum("size").over(within) - F.col("size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("mix_budget") - before))
    mixed = placed.withColumn("taken", F.col("epochs") * F.col("size") + part)
    return mixed.select(*kept, *ADDED)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources of ``documents`` takes from each document."""
    return mix_sources(read(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "epochs")

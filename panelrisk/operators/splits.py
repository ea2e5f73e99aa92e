"""Hold-outs, exact-size random splits, k-fold assignment and exact-quota bootstraps.

Randomness comes from an MD5 hash of (seed, keys), never from ``rand()``,
so a split or a draw depends only on the seed and the data, not on the
partitioning, and any SQL engine with MD5 can reproduce it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.functions.columns import seeded_hash

RANK_BUCKET_BITS = 16


def holdout_entities(windows: DataFrame, n: int = 10, entity: str = "athlete_id") -> DataFrame:
    """Adds ``split``: the ``n`` greatest entity ids are 'test', the rest 'train'.

    The top ``n`` comes from a distributed top-k and is broadcast: its
    size is ``n`` rows whatever the data size.
    """
    top = windows.select(entity).distinct().orderBy(F.col(entity).desc()).limit(n).withColumn("_held", F.lit(True))
    return windows.join(F.broadcast(top), entity, "left").select(
        *windows.columns, F.when(F.col("_held"), F.lit("test")).otherwise(F.lit("train")).alias("split")
    )


def class_counts(windows: DataFrame, by: Sequence[str] = ("split",), label: str = "injury", entity: str = "athlete_id") -> DataFrame:
    """Windows and distinct entities per group and label."""
    return windows.groupBy(*by, F.col(label).alias("label")).agg(
        F.count(F.lit(1)).alias("n_windows"), F.count_distinct(entity).alias("n_athletes")
    )


def eligible_entities(windows: DataFrame, label: str = "label", entity: str = "athlete_id") -> DataFrame:
    """Entities with windows of both labels, with their counts of each."""
    return (
        windows.groupBy(entity)
        .agg(F.count_if(F.col(label) == 1).alias("n_pos"), F.count_if(F.col(label) == 0).alias("n_neg"))
        .where((F.col("n_pos") > 0) & (F.col("n_neg") > 0))
    )


def hash_rank(df: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    """Adds ``rank`` (0..N-1) and ``n_total``: a uniformly random global order for ``seed``.

    Rows are ordered by a 60-bit hash of (seed, keys).  The top 16 bits of
    the hash cut the rows into 65,536 buckets of near-equal size (a few
    million rows each even at 10^11 rows); per-bucket counts (at most
    65,536 small rows) give each bucket's offset, and ranks are numbered
    inside each bucket.  No task ever sees more than its bucket.
    """
    h = seeded_hash(seed, *keys)
    rows = df.select("*", h.alias("_h")).withColumn("_b", F.shiftright("_h", 60 - RANK_BUCKET_BITS))
    counts = rows.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_b",
        F.coalesce(F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_n").over(Window.partitionBy(F.lit(1))).alias("n_total"),
    )
    inside = Window.partitionBy("_b").orderBy("_h", *keys)
    ranked = rows.join(F.broadcast(offsets), "_b").withColumn("rank", F.col("_off") + F.row_number().over(inside) - 1)
    return ranked.drop("_h", "_b", "_off")


def split_sizes(n: Column, test: float = 0.15, val: float = 0.15) -> tuple[Column, Column]:
    """Test and validation sizes: ``ceil(test*N)``, then ``ceil(val/(1-test) * rest)``, in double precision."""
    n_test = F.ceil(F.lit(test) * n.cast("double"))
    n_val = F.ceil(F.lit(val / (1.0 - test)) * (n - n_test).cast("double"))
    return n_test, n_val


def random_split(df: DataFrame, keys: Sequence[str], seed: int = 42, test: float = 0.15, val: float = 0.15) -> DataFrame:
    """Adds ``split`` ('train', 'validation', 'test') with exact sizes, row by row."""
    ranked = hash_rank(df, keys, seed)
    n_test, n_val = split_sizes(F.col("n_total"), test, val)
    split = (
        F.when(F.col("rank") < n_test, F.lit("test"))
        .when(F.col("rank") < n_test + n_val, F.lit("validation"))
        .otherwise(F.lit("train"))
    )
    return ranked.withColumn("split", split).drop("rank", "n_total")


def random_split_of_distinct(df: DataFrame, keys: Sequence[str], seed: int = 42, test: float = 0.15, val: float = 0.15) -> DataFrame:
    """``random_split`` of rows whose keys are distinct: the same splits, but only the keys are shuffled.

    The first key of the validation and of the training split tell all others apart, so rows stay where they are.
    """
    place = F.struct(seeded_hash(seed, *keys).alias("_h"), *keys)
    ranked = hash_rank(df.select(*keys), keys, seed)
    n_test, n_val = split_sizes(F.col("n_total"), test, val)
    starts = ranked.where(F.col("rank").isin(n_test, n_test + n_val)).agg(
        F.min(F.when(F.col("rank") == n_test, place)).alias("_validation"), F.min(F.when(F.col("rank") == n_test + n_val, place)).alias("_train")
    )
    before = [F.coalesce(place < F.col(start), F.lit(True)) for start in ("_validation", "_train")]
    split = F.when(before[0], F.lit("test")).when(before[1], F.lit("validation")).otherwise(F.lit("train"))
    return df.crossJoin(F.broadcast(starts)).select(*df.columns, split.alias("split"))


def kfold_assign(df: DataFrame, keys: Sequence[str], k: int = 5, seed: int = 42) -> DataFrame:
    """Adds ``fold`` in 0..k-1: shuffled, the first ``N mod k`` folds one row larger."""
    ranked = hash_rank(df, keys, seed)
    return ranked.withColumn("fold", (F.col("rank") % k).cast("int")).drop("rank", "n_total")


def grouped_random_split(
    df: DataFrame, group: str = "athlete_id", seed: int = 42, test: float = 0.15, val: float = 0.15
) -> DataFrame:
    """Adds ``split`` drawn per group (exact group counts), so no group crosses splits."""
    groups = random_split(df.select(group).distinct(), [group], seed, test, val)
    return df.join(groups, group)


def balanced_bootstrap(
    windows: DataFrame,
    per_class: int = 2048,
    bags: Sequence[int] = (-1, 1, 2, 3, 4, 5, 6, 7, 8, 9),
    seed: int = 42,
    entity: str = "athlete_id",
    order: str = "anchor",
) -> DataFrame:
    """Exact per-entity, per-class quotas drawn with replacement, for every bag at once.

    ``E`` entities have both labels; each draws ``q = max(floor(per_class / E), 1)``
    rows per label and bag.  Draw ``d`` of stratum (bag, entity, label)
    picks the window numbered ``hash(seed, bag, entity, label, d) mod n``
    among the stratum's ``n`` windows: one equi-join for all bags.
    Output: ``bag, athlete_id, label, draw`` and the drawn window's columns.
    """
    return balanced_bootstraps(windows, [seed], per_class, bags, entity, order).drop("seed")


def balanced_bootstraps(
    windows: DataFrame, seeds: Sequence[int], per_class: int, bags: Sequence[int], entity: str = "athlete_id", order: str = "anchor"
) -> DataFrame:
    """``balanced_bootstrap`` for each of ``seeds``, which a column ``seed`` names.

    Windows are numbered, shuffled and joined once, however many seeds there are.
    """
    elig = eligible_entities(windows, entity=entity)
    n_elig = elig.agg(F.count(F.lit(1)).alias("n_eligible"))
    quota = F.greatest(F.floor(F.lit(per_class) / F.col("n_eligible")), F.lit(1)).cast("int")
    strata = (
        elig.crossJoin(F.broadcast(n_elig))
        .select(
            entity,
            quota.alias("q"),
            F.explode(F.array(F.struct(F.lit(1).alias("label"), F.col("n_pos").alias("n")), F.struct(F.lit(0).alias("label"), F.col("n_neg").alias("n")))).alias("s"),
        )
        .select(entity, "q", "s.label", "s.n")
        .select("*", F.explode(F.array(*[F.lit(b) for b in bags])).alias("bag"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("q") - 1)).alias("draw"))
    )
    drawn = [F.struct(F.lit(s).alias("seed"), F.pmod(seeded_hash(s, "bag", entity, "label", "draw"), F.col("n")).alias("_idx")) for s in seeds]
    draws = strata.select("bag", entity, "label", F.col("draw").cast("int").alias("draw"), F.inline(F.array(*drawn)))
    numbered = windows.join(elig.select(entity), entity, "left_semi").withColumn(
        "_idx", F.row_number().over(Window.partitionBy(entity, "label").orderBy(order)) - 1
    )
    return draws.join(numbered, [entity, "label", "_idx"]).drop("_idx")

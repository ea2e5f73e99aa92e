"""Running counts in the order of a score, over groups of any size.

No group is sorted in one task.  Few rows are counted by one window a group; more are first cut into
ranges of (group, score), as many as the number of rows asks for.  Each range then counts its own
rows, and adds what the ranges before it hold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.session import stored_table

#: Rows that one task sorts.
RANGE_ROWS = 1_000_000


def score_points(scored: DataFrame, by: Sequence[str], score: str = "p") -> DataFrame:
    """One row per group and distinct score with its positive and negative rows, ``n_pos`` and ``n_neg``; stored."""
    labels = [F.count_if(F.col("label") == value).alias(name) for name, value in (("n_pos", 1), ("n_neg", 0))]
    return stored_table(scored.groupBy(*by, score).agg(*labels), "score-points")


def counts_below(points: DataFrame, by: Sequence[str], score: str, counts: Sequence[str], range_rows: int = RANGE_ROWS) -> DataFrame:
    """Adds ``<count>_below`` for each of ``counts``: its sum over the rows of the same group with a smaller score.

    ``points`` has one row per group and score, neither null, and is a stored table, as it is read more than once.
    """

    def before(part: Sequence[str], order: str, names: Sequence[str]) -> list:
        earlier = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return [F.coalesce(F.sum(name).over(earlier), F.lit(0)) for name in names]

    names, ranges = [f"{c}_below" for c in counts], -(-points.count() // range_rows)
    if ranges <= 1:
        return points.select("*", *(c.alias(name) for c, name in zip(before(by, score, counts), names)))
    cut = points.repartitionByRange(ranges, *by, score).withColumn("range_", F.spark_partition_id())
    # Stored, so that both uses below see the same ranges.
    cut = stored_table(cut, "score-ranges")
    held = cut.groupBy(*by, "range_").agg(*(F.sum(c).alias(c) for c in counts))
    offsets = held.select(*by, "range_", *(c.alias(f"{name}_") for c, name in zip(before(by, "range_", counts), names)))
    inside = before([*by, "range_"], score, counts)
    ranked = cut.select("*", *(c.alias(name) for c, name in zip(inside, names))).join(offsets, [*by, "range_"])
    return ranked.select(*points.columns, *((F.col(name) + F.col(f"{name}_")).alias(name) for name in names))


def consecutive_ids(rows: DataFrame, entity: str, name: str) -> DataFrame:
    """Each ``entity`` of ``rows`` with the number of smaller ones as ``name``: ids from 0 without gaps, in the same order."""
    ids = stored_table(rows.select(entity).distinct().withColumn("n", F.lit(1)), "ids")
    return counts_below(ids, [], entity, ["n"]).select(entity, F.col("n_below").alias(name))

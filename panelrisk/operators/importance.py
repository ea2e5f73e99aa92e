"""Feature importances of the bag models: normalised split gains, summed and ranked."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.spec import DEFAULT_SPEC, PanelSpec


def feature_importance(gains: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per (experiment, bag) and feature ``0..W*M-1``: gain over the bag's total gain, 0 without a split.

    Every bag gets all features: a narrow ``explode`` of the feature range
    per bag, left-joined to the gains on (experiment, bag, feature).
    """
    n = spec.n_features
    rows = gains.dropDuplicates(["exp_id", "bag", "feature_index"])
    bags = rows.groupBy("exp_id", "bag").agg(F.sum("gain").alias("total"))
    grid = bags.select("exp_id", "bag", "total", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("feature_index"))
    names = F.array(*[F.lit(m) for m in spec.metrics])
    m = len(spec.metrics)
    return grid.join(rows.select("exp_id", "bag", "feature_index", "gain"), ["exp_id", "bag", "feature_index"], "left").select(
        "exp_id",
        "bag",
        "feature_index",
        (F.col("feature_index") / m).cast("int").alias("offset"),
        F.element_at(names, (F.col("feature_index") % m) + 1).alias("metric"),
        F.coalesce(F.col("gain") / F.col("total"), F.lit(0.0)).alias("importance"),
    )


def sum_importances(importance: DataFrame) -> DataFrame:
    """Per feature and bag: importance summed over experiments and the number of experiments with that bag."""
    return importance.groupBy("feature_index", "bag").agg(
        F.sum("importance").alias("importance_sum"), F.count_distinct("exp_id").alias("n_experiments")
    )


def importance_ranking(importance: DataFrame) -> DataFrame:
    """Per feature: total importance over all experiments and bags, and its rank (ties share a rank).

    The ranking window covers one row per feature (70 rows), so a single
    partition is fine there.
    """
    totals = importance.groupBy("feature_index").agg(F.sum("importance").alias("total"))
    order = Window.orderBy(F.col("total").desc())
    return totals.select("feature_index", "total", F.rank().over(order).cast("int").alias("rank"))

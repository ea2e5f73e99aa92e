"""Bagged, calibrated boosted-tree classifiers.

Each bag is a balanced bootstrap and is fitted in one task, all bags side by side.  A bag has a
bounded number of rows, whatever the data size.  Calibration of all bags is one grouped Newton fit.
Scoring applies every bag model in a single narrow pass, with no shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.operators import boosting
from panelrisk.operators.boosting import BagModel
from panelrisk.operators.metrics import fit_platt


@dataclass(frozen=True)
class EnsembleSettings:
    """Bagging and boosting settings; 256 or 512 trees in each of nine bags by default.

    A bag larger than ``most_rows`` (many eligible athletes) is fitted on about that many of its rows.
    """

    n_bags: int = 9
    per_class: int = 2048
    step_size: float = 0.01
    depths: tuple[int, ...] = (2, 3)
    trees: tuple[int, ...] = (256, 512)
    max_bins: int = 32
    most_rows: int = 65_536
    seed: int = 42

    def key(self) -> str:
        return hashlib.md5(repr(self).encode()).hexdigest()[:12]


def _pick(seed: int, exp: int, bag: int, what: str, options: Sequence[int]) -> int:
    digest = hashlib.md5(f"{seed}:{exp}:{bag}:{what}".encode()).hexdigest()
    return options[int(digest[:8], 16) % len(options)]


def bag_params(exp: int, bag: int, settings: EnsembleSettings) -> tuple[int, int]:
    """Depth and tree count of one bag model, drawn reproducibly from the settings' choices."""
    return _pick(settings.seed, exp, bag, "depth", settings.depths), _pick(settings.seed, exp, bag, "trees", settings.trees)


MODEL_SCHEMA = "bag int, depth int, trees int, columns array<int>, cuts array<double>, leaves array<double>, gains array<double>"


def model_from_row(row) -> BagModel:
    flat = (np.array(row[name]).reshape(row["trees"], -1) for name in ("columns", "cuts", "leaves"))
    return BagModel(row["depth"], row["trees"], *flat, np.array(row["gains"]))


def fit_bagged_trees(bag_rows: DataFrame, exp: int, settings: EnsembleSettings = EnsembleSettings()) -> dict[int, BagModel]:
    """One logistic boosted-tree model per bag (bags 1..n), each fitted in its own task.

    ``bag_rows`` holds ``bag, athlete_id, anchor, features, label`` for every bag of one experiment.
    """
    rows = bag_rows.where(F.col("bag") >= 1).select("bag", "athlete_id", "anchor", "features", "label")
    share = F.create_map(*(F.lit(x) for r in rows.groupBy("bag").count().collect() for x in (r["bag"], min(1.0, settings.most_rows / r["count"]))), F.lit(-1), F.lit(1.0))
    draw = F.shiftrightunsigned(F.xxhash64("bag", "athlete_id", "anchor"), 11) / float(1 << 53)

    def fit(bag: pd.DataFrame) -> pd.DataFrame:
        number = int(bag["bag"].iloc[0])
        # One order whatever the shuffle, so that reruns agree to the last digit.
        bag = bag.sort_values(["athlete_id", "anchor"])
        depth, trees = bag_params(exp, number, settings)
        m = boosting.fit(np.stack(bag["features"].to_numpy()), bag["label"].to_numpy(float), depth, trees, settings.step_size, settings.max_bins)
        return pd.DataFrame([(number, depth, trees, m.columns.ravel(), m.cuts.ravel(), m.leaves.ravel(), m.gains)], columns=[c.split()[0] for c in MODEL_SCHEMA.split(", ")])

    # Without its own partitions, adaptive execution would fit all of these small bags in one task.
    fitted = rows.where(draw <= F.element_at(share, F.col("bag"))).repartition(4 * settings.n_bags, "bag").groupBy("bag").applyInPandas(fit, MODEL_SCHEMA)
    return {row["bag"]: model_from_row(row) for row in fitted.collect()}


def bag_probabilities(models: dict[int, BagModel], features: str = "features"):
    """Column of uncalibrated probabilities, an array in the order of the bags."""
    ordered = [boosting.merged(models[bag]) for bag in sorted(models)]

    @F.pandas_udf("array<double>")
    def scored(windows: pd.Series) -> pd.Series:
        if not len(windows):
            return pd.Series([], dtype=object)
        x = np.stack(windows.to_numpy())
        return pd.Series(list(np.column_stack([boosting.predict(m, x) for m in ordered])))

    return scored(features)


def calibrate(models: dict[int, BagModel], calibration: DataFrame, exp: int) -> DataFrame:
    """Platt coefficients of every bag model on the calibration sample: ``exp_id, bag, slope, intercept``."""
    bags = F.array(*map(F.lit, sorted(models)))
    scored = calibration.select(F.col("label").cast("int").alias("label"), bag_probabilities(models).alias("all")).persist()
    try:
        each = scored.select("label", F.inline(F.arrays_zip(bags.alias("bag"), F.col("all").alias("p")))).toDF("label", "bag", "p")
        return fit_platt(each.select(F.lit(exp).cast("long").alias("exp_id"), "bag", "p", "label"), ["exp_id", "bag"])
    finally:
        scored.unpersist()


def score_with_bags(windows: DataFrame, models: dict[int, BagModel], coefs: DataFrame, exp: int) -> DataFrame:
    """Adds one calibrated probability column ``p_<bag>`` per bag and their mean ``p``.

    Every model is applied in the same pass over ``windows`` (narrow, no shuffle); the coefficient
    table is a handful of rows, collected once.
    """
    rows = {r["bag"]: (r["slope"], r["intercept"]) for r in coefs.where(F.col("exp_id") == exp).collect()}
    df = windows.withColumn("_all", bag_probabilities(models))
    for k, bag in enumerate(sorted(models)):
        slope, intercept = rows[bag]
        df = df.withColumn(f"p_{bag}", 1.0 / (1.0 + F.exp(-(F.lit(slope) * F.col("_all")[k] + F.lit(intercept)))))
    mean = sum((F.col(f"p_{bag}") for bag in models), F.lit(0.0)) / len(models)
    return df.drop("_all").withColumn("p", mean).withColumn("n_bags", F.lit(len(models)))


def feature_gains(models: dict[int, BagModel], exp: int, spark: SparkSession) -> DataFrame:
    """Normalised total-gain importance per bag model and feature: ``exp_id, bag, feature_index, gain``.

    A model has as many importances as features, a fixed small number.
    """
    rows = [(exp, bag, k, float(gain / m.gains.sum())) for bag, m in models.items() for k, gain in enumerate(m.gains) if gain > 0]
    return spark.createDataFrame(rows, "exp_id long, bag int, feature_index int, gain double")


def experiment_path(folder: str, exp: int) -> str:
    return f"{folder.rstrip('/')}/models/experiment-{exp}"


def save_models(models: dict[int, BagModel], coefs: DataFrame, exp: int, folder: str) -> DataFrame:
    """Write the bag models of an experiment with their coefficients, one row a bag, to a folder of their own."""
    path = experiment_path(folder, exp)
    rows = [(bag, m.depth, m.trees, *(x.ravel().tolist() for x in m[2:]), path) for bag, m in models.items()]
    table = coefs.sparkSession.createDataFrame(rows, MODEL_SCHEMA + ", model_path string")
    table.join(coefs, "bag").coalesce(1).write.mode("overwrite").parquet(path)
    return coefs.sparkSession.read.parquet(path)


def load_models(spark: SparkSession, folder: str, exp: int) -> tuple[dict[int, BagModel], DataFrame] | None:
    """The saved bag models and coefficients of one experiment, or None if it was never saved."""
    try:
        table = spark.read.parquet(experiment_path(folder, exp))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return {row["bag"]: model_from_row(row) for row in table.collect()}, table.select("exp_id", "bag", "slope", "intercept")

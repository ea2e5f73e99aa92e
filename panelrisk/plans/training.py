"""Queries that prepare training data: normalised windows, hold-out athletes, splits and bootstraps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.operators import scaling as S
from panelrisk.operators import splits as SP
from panelrisk.plans import windows as W
from panelrisk.session import folder_key, output_root, stored_table

SEED = 42
HOLDOUT = 10


def prepared(spark: SparkSession, base: str) -> DataFrame:
    """Normalised windows with the hold-out split and the 70-long feature array."""
    win = W.normalised_table(spark, base)
    held = SP.holdout_entities(win, HOLDOUT)
    return held.select("athlete_id", "anchor", F.col("injury").alias("label"), "split", F.col("metrics").alias("features"))


def write_prepared(df: DataFrame, path: str) -> DataFrame:
    """Store the prepared table partitioned by split and return it as stored."""
    df.write.mode("overwrite").partitionBy("split").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def prepare_training_data(spark: SparkSession, base: str) -> DataFrame:
    """Prepared windows; with a shared folder configured they are also stored, partitioned by split."""
    df = prepared(spark, base)
    folder = output_root(spark)
    if folder is None:
        return df
    return write_prepared(df, f"{folder.rstrip('/')}/prepared/{folder_key(base)}")


def scaler_path(spark: SparkSession, base: str) -> str:
    """Where the bounds fitted on training athletes are stored."""
    return f"{output_root(spark).rstrip('/')}/scalers/{folder_key(W.data_key(spark, base))}"


def leak_free_training_data(spark: SparkSession, base: str) -> DataFrame:
    """Prepared windows whose scaling has only seen training athletes.

    Every athlete is scaled against their own healthy days as before; the bounds that map all metrics
    to 0 to 1 come from training athletes alone and are stored for later uploads
    (``scaling.scaled_windows``).  Without training athletes there is no result.
    """
    z = stored_table(S.zscore_by_entity(W.core_panel(spark, base)), "zscores")
    athletes, bounds = S.fit_bounds(z, HOLDOUT)
    bounds.coalesce(1).write.mode("overwrite").parquet(scaler_path(spark, base))
    stored = spark.read.schema(bounds.schema).parquet(scaler_path(spark, base))
    windows = S.scaled_windows(z, stored).join(athletes, "athlete_id")
    return windows.select("athlete_id", "anchor", F.col("injury").alias("label"), "split", F.col("metrics").alias("features"))


def holdout_entities(spark: SparkSession, base: str) -> DataFrame:
    win = W.resolved(spark, base).select("athlete_id", "anchor", "injury")
    return SP.holdout_entities(win, HOLDOUT)


def class_counts(spark: SparkSession, base: str) -> DataFrame:
    return SP.class_counts(holdout_entities(spark, base), ["split"], "injury")


def train_windows(spark: SparkSession, base: str) -> DataFrame:
    return prepared(spark, base).where(F.col("split") == "train")


def eligible_entities(spark: SparkSession, base: str) -> DataFrame:
    return SP.eligible_entities(train_windows(spark, base))


def balanced_bootstrap(spark: SparkSession, base: str) -> DataFrame:
    draws = SP.balanced_bootstrap(train_windows(spark, base).select("athlete_id", "anchor", "label"), 2048, seed=SEED)
    return draws.select("bag", "athlete_id", "label", "draw", "anchor")


def random_split(spark: SparkSession, base: str) -> DataFrame:
    win = W.normalised_table(spark, base).select("athlete_id", "anchor")
    return SP.random_split(win, ["athlete_id", "anchor"], SEED)


def kfold_assign(spark: SparkSession, base: str) -> DataFrame:
    win = W.normalised_table(spark, base).select("athlete_id", "anchor")
    return SP.kfold_assign(win, ["athlete_id", "anchor"], 5, SEED)


def grouped_random_split(spark: SparkSession, base: str) -> DataFrame:
    win = W.normalised_table(spark, base).select("athlete_id", "anchor")
    return SP.grouped_random_split(win, "athlete_id", SEED).select("athlete_id", "anchor", "split")

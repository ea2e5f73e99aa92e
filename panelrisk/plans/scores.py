"""Queries over the bagged classifiers' per-window scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.operators import metrics as M
from panelrisk.sources.tables import read_table

GROUP = ["exp_id", "split"]


def scores(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "window_scores")


def ensemble(spark: SparkSession, base: str) -> DataFrame:
    return M.ensemble_mean(scores(spark, base))


def ensemble_mean(spark: SparkSession, base: str) -> DataFrame:
    return ensemble(spark, base)


def confusion_matrix(spark: SparkSession, base: str, threshold: float = 0.5) -> DataFrame:
    return M.confusion_counts(ensemble(spark, base), GROUP, threshold)


def classification_metrics(spark: SparkSession, base: str, threshold: float = 0.5) -> DataFrame:
    return M.classification_metrics(ensemble(spark, base), GROUP, threshold)


def f_beta(spark: SparkSession, base: str) -> DataFrame:
    return M.f_beta_table(ensemble(spark, base), GROUP, (0.5, 1.0, 2.0))


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return M.roc_auc(ensemble(spark, base), GROUP)


def bag_roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return M.roc_auc(M.clean_scores(scores(spark, base)), [*GROUP, "bag"])


def roc_auc_approx(spark: SparkSession, base: str) -> DataFrame:
    return M.roc_auc_approx(ensemble(spark, base), GROUP)


def auc_uncertainty(spark: SparkSession, base: str) -> DataFrame:
    """How far each ensemble AUC can be trusted, judged by leaving out one athlete at a time."""
    return M.auc_uncertainty(ensemble(spark, base), GROUP)


def alarm_threshold(spark: SparkSession, base: str) -> DataFrame:
    """Each experiment's best alarm threshold on validation windows, and its counts on held-out athletes."""
    return M.alarm_threshold(ensemble(spark, base), ["exp_id"])


def threshold_sweep(spark: SparkSession, base: str) -> DataFrame:
    return M.threshold_sweep(ensemble(spark, base), GROUP, steps=20)


def calibration_bins(spark: SparkSession, base: str) -> DataFrame:
    return M.calibration_bins(ensemble(spark, base), GROUP, bins=10)


def experiment_summary(spark: SparkSession, base: str) -> DataFrame:
    """Across experiments, per split: mean, min and max of the ensemble AUC and the mean F1."""
    ens = ensemble(spark, base)
    auc = M.roc_auc(ens, GROUP).select(*GROUP, "auc")
    f1 = M.classification_metrics(ens, GROUP).select(*GROUP, "f1")
    per_exp = auc.join(f1, GROUP, "full_outer")
    return per_exp.groupBy("split").agg(
        F.count_distinct("exp_id").alias("n_experiments"),
        F.avg("auc").alias("mean_auc"),
        F.min("auc").alias("min_auc"),
        F.max("auc").alias("max_auc"),
        F.avg("f1").alias("mean_f1"),
    )


def score_coverage(spark: SparkSession, base: str) -> DataFrame:
    return M.score_coverage(scores(spark, base))


def platt_calibrate(spark: SparkSession, base: str) -> DataFrame:
    """Sigmoid fitted on each experiment's validation ensemble scores, applied to its test windows."""
    ens = ensemble(spark, base)
    coefs = M.fit_platt(ens.where(F.col("split") == "validation"), ["exp_id"])
    test = ens.where(F.col("split") == "test")
    return M.apply_platt(test, coefs, ["exp_id"]).select(
        "exp_id", "athlete_id", "anchor", "label", F.col("p").alias("score"), "calibrated", "slope", "intercept"
    )


def holdout_scores_by_team(spark: SparkSession, base: str) -> DataFrame:
    """Ensemble AUC and F1 on held-out athletes for each team; athletes without a team form one group."""
    test = M.ensemble_mean(scores(spark, base).where(F.col("split") == "test"))
    teams = read_table(spark, base, "athletes").groupBy("athlete_id").agg(F.max("team_id").alias("team_id"))
    # The joins below need a value where the team is missing.
    nobody, by = F.lit(-(2**63)), ["exp_id", "team_id"]
    rows = test.join(teams, "athlete_id", "left").withColumn("team_id", F.coalesce("team_id", nobody))
    counts = rows.groupBy(*by).agg(
        F.count_distinct("athlete_id").alias("n_athletes"), F.count("*").alias("n_windows"), F.count_if(F.col("label") == 1).alias("n_pos")
    )
    auc, f1 = M.roc_auc(rows, by).select(*by, "auc"), M.classification_metrics(rows, by).select(*by, "f1")
    return counts.join(auc, by).join(f1, by).withColumn("team_id", F.nullif("team_id", nobody))

"""Surrogate predictions against the soft target: losses, parity bins, errors by athlete."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.functions.columns import valid_number


def regression_loss(results: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Per group: rows used, rows with an unusable prediction, and mean squared error."""
    rows = results.dropDuplicates()
    ok = valid_number("prediction")
    err = F.when(ok, F.pow(F.col("prediction") - F.col("ground_truth"), 2))
    return rows.groupBy(*by).agg(F.count_if(ok).alias("n"), F.count_if(~ok).alias("n_invalid"), F.avg(err).alias("mse"))


def usable(results: DataFrame) -> DataFrame:
    return results.dropDuplicates().where(valid_number("prediction"))


def parity_table(results: DataFrame, bins: int = 10) -> DataFrame:
    """Per run and truth bin: counts and means behind a prediction-versus-truth plot, plus the run's truth range."""
    rows = usable(results)
    b = F.least(F.floor(F.col("ground_truth") * bins), F.lit(bins - 1)).cast("int")
    per_bin = rows.groupBy("run_id", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("ground_truth").alias("mean_truth"),
        F.avg("prediction").alias("mean_prediction"),
        F.avg(F.col("prediction") - F.col("ground_truth")).alias("mean_residual"),
    )
    ranges = rows.groupBy("run_id").agg(F.min("ground_truth").alias("truth_min"), F.max("ground_truth").alias("truth_max"))
    return per_bin.join(ranges, "run_id")


def error_by_athlete(results: DataFrame) -> DataFrame:
    """Per athlete over all runs: rows, runs, MSE, largest absolute error and mean truth."""
    rows = usable(results)
    diff = F.col("prediction") - F.col("ground_truth")
    return rows.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("run_id").alias("n_runs"),
        F.avg(diff * diff).alias("mse"),
        F.max(F.abs(diff)).alias("max_abs_error"),
        F.avg("ground_truth").alias("mean_truth"),
    )

"""Queries over experiment outputs: training logs, report files, feature gains, surrogate predictions."""

from __future__ import annotations

import uuid

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from panelrisk.operators import history as H
from panelrisk.operators import importance as I
from panelrisk.operators import regression as R
from panelrisk.operators import reports as RP
from panelrisk.session import output_root
from panelrisk.sources.files import report_stamp
from panelrisk.session import output_root
from panelrisk.sources.files import count_prediction_files, pair_predictions
from panelrisk.sources.tables import read_table

log = logging.getLogger(__name__)


def history(spark: SparkSession, base: str) -> DataFrame:
    return H.resolve_history(read_table(spark, base, "fit_history"))


def fit_history_resolved(spark: SparkSession, base: str) -> DataFrame:
    return history(spark, base)


def best_epoch(spark: SparkSession, base: str) -> DataFrame:
    return H.best_epoch(history(spark, base))


def early_stop_epoch(spark: SparkSession, base: str) -> DataFrame:
    return H.early_stop_epoch(history(spark, base), patience=300, min_delta=1e-7)


def running_best_loss(spark: SparkSession, base: str) -> DataFrame:
    return H.running_best_loss(history(spark, base))


def cv_summary(spark: SparkSession, base: str) -> DataFrame:
    return H.cv_summary(history(spark, base))


def loss_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    return H.loss_quantiles(history(spark, base), "config_id")


def cv_report_export(spark: SparkSession, base: str) -> DataFrame:
    """CV summaries keyed by configuration text; with a shared folder configured, also written as reports."""
    entries = RP.cv_report_entries(cv_summary(spark, base), read_table(spark, base, "model_configs"))
    folder = output_root(spark)
    if folder is not None:
        now = datetime.now(timezone.utc)
        run = now.strftime("%Y%m%d%H%M%S")
        RP.write_cv_reports(entries, f"{folder.rstrip('/')}/reports/{run}", report_stamp(now))
    return entries


def report_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "report_files")


def latest_report(spark: SparkSession, base: str) -> DataFrame:
    return RP.latest_report(report_files(spark, base))


def read_cv_report(spark: SparkSession, base: str) -> DataFrame:
    files = report_files(spark, base)
    skipped = RP.unparseable_reports(files).count()
    if skipped:
        log.warning("skipped %d cross-validation report files that are not valid JSON", skipped)
    return RP.cv_rows(files)


def learning_curve(spark: SparkSession, base: str) -> DataFrame:
    return RP.learning_curve(report_files(spark, base))


def config_columns(spark: SparkSession, base: str) -> DataFrame:
    return RP.config_columns(RP.cv_rows(report_files(spark, base)))


def final_report_summary(spark: SparkSession, base: str) -> DataFrame:
    return RP.final_report_summary(report_files(spark, base))


def rank_configs(spark: SparkSession, base: str) -> DataFrame:
    return RP.rank_configs(RP.cv_rows(report_files(spark, base)))


def leaderboard(spark: SparkSession, base: str) -> DataFrame:
    return RP.leaderboard(report_files(spark, base))


def top_config_folds(spark: SparkSession, base: str) -> DataFrame:
    return RP.top_config_folds(report_files(spark, base), 5)


def loss_distribution(spark: SparkSession, base: str) -> DataFrame:
    return RP.loss_distribution(RP.cv_rows(report_files(spark, base)))


def config_grid(spark: SparkSession, base: str) -> DataFrame:
    return RP.config_grid(read_table(spark, base, "model_configs"))


def importances(spark: SparkSession, base: str) -> DataFrame:
    return I.feature_importance(read_table(spark, base, "feature_gains"))


def feature_importance(spark: SparkSession, base: str) -> DataFrame:
    return importances(spark, base)


def sum_importances(spark: SparkSession, base: str) -> DataFrame:
    return I.sum_importances(importances(spark, base))


def importance_ranking(spark: SparkSession, base: str) -> DataFrame:
    return I.importance_ranking(importances(spark, base))


def inference(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "inference_results")


def regression_loss(spark: SparkSession, base: str) -> DataFrame:
    return R.regression_loss(inference(spark, base))


def parity_table(spark: SparkSession, base: str) -> DataFrame:
    return R.parity_table(inference(spark, base))


def inference_error_by_athlete(spark: SparkSession, base: str) -> DataFrame:
    return R.error_by_athlete(inference(spark, base))


def prediction_file_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Saved prediction lists paired by position; stores how many files were skipped or have unequal lists."""
    files = read_table(spark, base, "prediction_files")
    count_prediction_files(files).write.parquet(f"{output_root(spark).rstrip('/')}/prediction-file-counts/{uuid.uuid4().hex}")
    return pair_predictions(files)

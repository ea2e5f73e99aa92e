"""Queries on raw window uploads: clean ingestion, upload quality, arrival delays and cohort summaries."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.functions.columns import day_start_micros, utc_date, whole_days_between
from panelrisk.operators import csv_uploads as C
from panelrisk.operators import uploads as U
from panelrisk.operators.panel import ordered_panel
from panelrisk.operators.scaling import normalise_windows
from panelrisk.plans import windows as W
from panelrisk.session import folder_key, output_root, stored_table
from panelrisk.sources.files import export_masked_windows
from panelrisk.sources.tables import read_table
from panelrisk.spec import METRICS, MICROS_PER_DAY

LATE_DAYS = 30


def ingest_window_uploads(spark: SparkSession, base: str) -> DataFrame:
    """The clean window table; with a shared folder configured it is written there with its quarantine."""
    raw = W.raw_windows(spark, base)
    folder = output_root(spark)
    if folder is None:
        return U.ingest_uploads(raw)
    root = f"{folder.rstrip('/')}/uploads/{folder_key(base)}"
    return U.write_clean_table(raw, f"{root}/clean", f"{root}/quarantine")


def windows_csv_import(spark: SparkSession, base: str) -> DataFrame:
    """Load wide CSV exports into a clean window table, with a quarantine for what they hold in error."""
    root = f"{output_root(spark).rstrip('/')}/csv-uploads/{folder_key(base)}"
    return C.load_window_files(read_table(spark, base, "window_csv_files"), f"{root}/clean", f"{root}/quarantine")


def normalise_csv_exports(spark: SparkSession, base: str) -> DataFrame:
    """Normalised windows of CSV exports, where the first window in file order decides a day.

    Trainers that read such files line by line keep the first row they meet; this job gives the
    same windows, so that results can be compared.
    """
    windows = C.windows_in_file_order(read_table(spark, base, "window_csv_files"))
    panel = ordered_panel(windows, F.col("place")).repartition("athlete_id")
    return normalise_windows(stored_table(panel, "csv-panel"))


def window_upload_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per upload file: rows, athletes, null/NaN/negative cells, exact repeats and conflicting pairs.

    Everything derives from one aggregate at the grain of a distinct upload
    row (file, athlete, anchor, content, arrival) with its copy count.  That
    aggregate combines copies map-side, so a file or a group of copies
    holding a large share of all rows is spread over many tasks, and the
    raw table is scanned and shuffled once; the per-file and per-pair
    figures are computed from its output.
    """
    rows = U.to_window_rows(W.raw_windows(spark, base))
    grain = rows.groupBy("source_file", "athlete_id", "team_id", "anchor", "injury", "metrics", "loaded_at").agg(
        F.count(F.lit(1)).alias("c")
    )
    c = F.col("c")
    cells = grain.groupBy("source_file").agg(
        F.sum(c).alias("n_rows"),
        F.count_distinct("athlete_id").alias("n_athletes"),
        F.sum(c * F.size(F.filter("metrics", lambda x: x.isNull()))).alias("n_null_cells"),
        F.sum(c * F.size(F.filter("metrics", lambda x: F.isnan(x)))).alias("n_nan_cells"),
        F.sum(c * F.size(F.filter("metrics", lambda x: x < 0))).alias("n_negative_cells"),
        F.sum(c - 1).alias("n_exact_repeats"),
    )
    versions = grain.groupBy("athlete_id", "anchor").agg(F.count_distinct(F.struct("injury", "metrics")).alias("nv"))
    conflicting = versions.where(F.col("nv") > 1).select("athlete_id", "anchor")
    pairs = (
        grain.select("source_file", "athlete_id", "anchor")
        .distinct()
        .join(conflicting, ["athlete_id", "anchor"])
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("n_conflicting_pairs"))
    )
    out = cells.join(pairs, "source_file", "left")
    return out.select(
        "source_file",
        "n_rows",
        "n_athletes",
        F.coalesce("n_null_cells", F.lit(0)).cast("long").alias("n_null_cells"),
        F.coalesce("n_nan_cells", F.lit(0)).cast("long").alias("n_nan_cells"),
        F.coalesce("n_negative_cells", F.lit(0)).cast("long").alias("n_negative_cells"),
        F.coalesce("n_exact_repeats", F.lit(0)).cast("long").alias("n_exact_repeats"),
        F.coalesce("n_conflicting_pairs", F.lit(0)).cast("long").alias("n_conflicting_pairs"),
    )


def _is_late() -> F.Column:
    return F.unix_micros("loaded_at") - day_start_micros("anchor") > F.lit(LATE_DAYS * MICROS_PER_DAY)


def export_training_csv(spark: SparkSession, base: str) -> DataFrame:
    """Clean windows as a CSV for other trainers, with numbers in place of athlete ids; returns the exported rows.

    Each run writes to a new folder below ``exports`` in the output folder: ``windows`` is the export,
    ``athletes`` tells who is who and stays at home.
    """
    folder = f"{output_root(spark).rstrip('/')}/exports/{uuid.uuid4().hex}"
    return export_masked_windows(U.resolve_windows(read_table(spark, base, "training_windows")), f"{folder}/windows", f"{folder}/athletes")


def late_window_arrivals(spark: SparkSession, base: str) -> DataFrame:
    raw = W.raw_windows(spark, base)
    return raw.where(_is_late()).select(
        "athlete_id", "team_id", "anchor", "injury", "loaded_at", "source_file",
        whole_days_between("anchor", "loaded_at").alias("delay_days"),
    )


def arrivals_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Upload volume per arrival date and team; partial aggregation keeps a hot team cheap."""
    raw = W.raw_windows(spark, base)
    return raw.groupBy(utc_date("loaded_at").alias("arrival_date"), "team_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(_is_late()).alias("n_late"), F.count_distinct("athlete_id").alias("n_athletes")
    )


def team_injury_summary(spark: SparkSession, base: str) -> DataFrame:
    teams = read_table(spark, base, "teams")
    per_team = W.resolved(spark, base).groupBy("team_id").agg(
        F.count_distinct("athlete_id").alias("n_athletes"),
        F.count(F.lit(1)).alias("n_windows"),
        F.count_if(F.col("injury") == 1).alias("n_injuries"),
    )
    joined = teams.join(per_team, "team_id", "left")
    n_windows = F.coalesce("n_windows", F.lit(0))
    return joined.select(
        "team_id",
        F.regexp_replace("team_name", r"(?U)^\s+|\s+$", "").alias("team_name"),
        "country",
        F.coalesce("n_athletes", F.lit(0)).alias("n_athletes"),
        n_windows.alias("n_windows"),
        F.coalesce("n_injuries", F.lit(0)).alias("n_injuries"),
        F.when(n_windows > 0, F.col("n_injuries") / F.col("n_windows")).alias("injury_rate"),
    )


def athlete_window_summary(spark: SparkSession, base: str) -> DataFrame:
    athletes = read_table(spark, base, "athletes")
    per = W.resolved(spark, base).groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("n_windows"),
        F.count_if(F.col("injury") == 1).alias("n_pos"),
        F.count_if(F.col("injury") == 0).alias("n_neg"),
        F.min("anchor").alias("first_anchor"),
        F.max("anchor").alias("last_anchor"),
    )
    j = athletes.join(per, "athlete_id", "left")
    n = F.coalesce("n_windows", F.lit(0))
    return j.select(
        "athlete_id",
        "team_id",
        F.upper(F.regexp_replace("sex", r"(?U)^\s+|\s+$", "")).alias("sex"),
        n.alias("n_windows"),
        F.coalesce("n_pos", F.lit(0)).alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).alias("n_neg"),
        "first_anchor",
        "last_anchor",
        F.coalesce(F.col("last_anchor") - F.col("first_anchor") + 1 - n, F.lit(0)).alias("missing_anchors"),
        ((F.coalesce("n_pos", F.lit(0)) > 0) & (F.coalesce("n_neg", F.lit(0)) > 0)).alias("both_classes"),
    )


def metric_quantiles_approx(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and exact range of each raw daily metric over the whole panel.

    Each metric is one group holding every panel row, so the quantile
    sketch is built map-side and merged: no task ever holds a group.
    """
    panel = W.core_panel(spark, base)
    long = panel.select(F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS])))
    return long.groupBy("metric").agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ).select("metric", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "min", "max")

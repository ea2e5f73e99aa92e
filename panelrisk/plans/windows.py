"""Queries over the uploaded training windows: cleaning, daily panel, scaling, re-windowing.

Each function takes a session and the folder holding the tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.operators import monitoring
from panelrisk.operators import panel as P
from panelrisk.operators import scaling as S
from panelrisk.operators import uploads as U
from panelrisk.session import output_root, stored_table
from panelrisk.sources.tables import read_table
from panelrisk.spec import DEFAULT_SPEC as SPEC


def raw_windows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "training_windows")


def resolved(spark: SparkSession, base: str) -> DataFrame:
    """Clean windows, hash-partitioned by athlete."""
    return U.resolve_windows(raw_windows(spark, base))


def panel(spark: SparkSession, base: str) -> DataFrame:
    """Daily panel with bookkeeping columns."""
    return P.daily_panel(resolved(spark, base))


def core_panel(spark: SparkSession, base: str) -> DataFrame:
    return panel(spark, base).select("athlete_id", "t", "label", *SPEC.metrics)


def unpivot_windows(spark: SparkSession, base: str) -> DataFrame:
    return P.unpivot_windows(resolved(spark, base))


def dedupe_days(spark: SparkSession, base: str) -> DataFrame:
    return panel(spark, base)


def fill_missing_days(spark: SparkSession, base: str) -> DataFrame:
    return P.fill_missing_days(core_panel(spark, base))


def panel_gaps(spark: SparkSession, base: str) -> DataFrame:
    return P.panel_gaps(core_panel(spark, base))


def lag_features(spark: SparkSession, base: str) -> DataFrame:
    return P.lag_features(fill_missing_days(spark, base))


def complete_windows(spark: SparkSession, base: str) -> DataFrame:
    return P.complete_windows(lag_features(spark, base))


def build_windows(spark: SparkSession, base: str) -> DataFrame:
    return P.build_windows(core_panel(spark, base))


def assemble_features(spark: SparkSession, base: str) -> DataFrame:
    return P.assemble_features(resolved(spark, base))


def stack_sequences(spark: SparkSession, base: str) -> DataFrame:
    return P.stack_sequences(resolved(spark, base))


def baseline_stats(spark: SparkSession, base: str) -> DataFrame:
    return S.baseline_stats(core_panel(spark, base))


def zscore_by_entity(spark: SparkSession, base: str) -> DataFrame:
    return S.zscore_by_entity(core_panel(spark, base))


def minmax_scale(spark: SparkSession, base: str) -> DataFrame:
    return S.minmax_scale(core_panel(spark, base))


def normalised(spark: SparkSession, base: str) -> DataFrame:
    return S.normalise_windows(core_panel(spark, base))


_stored: dict[tuple[str, str], DataFrame] = {}
_storing = threading.Lock()


def data_key(spark: SparkSession, base: str) -> str:
    """The tables folder with a fingerprint of the files of its training windows; rewritten or added files give another key."""
    files = read_table(spark, base, "training_windows").select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    n, total = files.distinct().agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    return f"{base}:{n}:{total}"


def normalised_table(spark: SparkSession, base: str) -> DataFrame:
    """Normalised windows stored once per session and tables folder, for jobs that read them more than once.

    Hold-outs, exact splits and bootstraps each consume their input two or
    three times (a count or top-n, then the rows), and the training job
    draws and scores five experiments from the same windows.  The
    normalisation chain and its shuffles run once per session, a lost
    executor reads from shared storage again, and a job reads only the
    columns it uses.  Changed uploads are normalised anew.  Jobs that run
    side by side share one table.
    """
    key = (spark.sparkContext.applicationId, data_key(spark, base))
    with _storing:
        if key not in _stored:
            path = f"{output_root(spark).rstrip('/')}/normalised/{uuid.uuid4().hex}"
            # Days are stored on the way: bounds and windows both need them, and resolving uploads costs more than both.
            S.normalise_windows(stored_table(core_panel(spark, base), "panel")).write.parquet(path)
            _stored[key] = spark.read.parquet(path)
        return _stored[key]


def normalise_windows(spark: SparkSession, base: str) -> DataFrame:
    return normalised(spark, base)


def window_feature_drift(spark: SparkSession, base: str) -> DataFrame:
    """How each metric of the normalised windows moves, week by week, against the first year."""
    return monitoring.feature_drift(normalised_table(spark, base))


def thin_baselines(spark: SparkSession, base: str) -> DataFrame:
    return S.thin_baselines(core_panel(spark, base), resolved(spark, base))


def constant_baselines(spark: SparkSession, base: str) -> DataFrame:
    return S.constant_baselines(core_panel(spark, base))


def panel_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return P.panel_conflicts(resolved(spark, base))


def window_roundtrip_check(spark: SparkSession, base: str) -> DataFrame:
    """Per athlete: input anchors against anchors rebuilt from the daily panel."""
    win = resolved(spark, base).select("athlete_id", "anchor", "injury", "metrics")
    rebuilt = P.build_windows(core_panel(spark, base))
    both = win.alias("i").join(rebuilt.alias("r"), ["athlete_id", "anchor"], "full_outer")
    changed = ~(F.col("i.injury").eqNullSafe(F.col("r.injury")) & F.col("i.metrics").eqNullSafe(F.col("r.metrics")))
    has_i, has_r = F.col("i.injury").isNotNull(), F.col("r.injury").isNotNull()
    return (
        both.groupBy("athlete_id")
        .agg(
            F.count_if(has_i).alias("n_input"),
            F.count_if(has_r).alias("n_rebuilt"),
            F.count_if(has_r & ~has_i).alias("n_new"),
            F.count_if(has_i & ~has_r).alias("n_lost"),
            F.count_if(has_i & has_r & changed).alias("n_changed"),
        )
        .where(F.col("n_input") > 0)
    )

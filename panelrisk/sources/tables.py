"""Explicit schemas of the project's tables and a reader that applies them.

Reading with a declared schema keeps types stable across files and lets
the Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelrisk.spec import DEFAULT_SPEC

L, I, D, S, TS, B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TRAINING_WINDOWS = _schema(
    ("athlete_id", L),
    ("team_id", L),
    ("anchor", L),
    ("injury", I),
    *[(c, D) for c in DEFAULT_SPEC.wide_columns()],
    ("loaded_at", TS),
    ("source_file", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "training_windows": TRAINING_WINDOWS,
    "teams": _schema(("team_id", L), ("team_name", S), ("country", S), ("level", S)),
    "model_configs": _schema(
        ("config_id", L), ("mode", S), ("slot", I), ("architecture", S), ("optimiser_params", S)
    ),
    "athletes": _schema(
        ("athlete_id", L),
        ("team_id", L),
        ("sex", S),
        ("birth_year", I),
        ("first_day", L),
        ("masked_code", S),
        ("notes", S),
    ),
    "window_scores": _schema(
        ("exp_id", L), ("bag", I), ("split", S), ("athlete_id", L), ("anchor", L), ("label", I), ("p", D)
    ),
    "feature_gains": _schema(("exp_id", L), ("bag", I), ("feature_index", I), ("gain", D)),
    "fit_history": _schema(
        ("run_id", L),
        ("config_id", L),
        ("mode", S),
        ("fold", I),
        ("epoch", I),
        ("train_loss", D),
        ("val_loss", D),
        ("logged_at", TS),
    ),
    "report_files": _schema(("path", S), ("body", S)),
    "window_csv_files": _schema(("path", S), ("team_id", L), ("received_at", TS), ("body", S)),
    "prediction_files": _schema(("path", S), ("body", S)),
    "inference_results": _schema(
        ("run_id", L), ("athlete_id", L), ("anchor", L), ("ground_truth", D), ("prediction", D)
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the project's tables from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))

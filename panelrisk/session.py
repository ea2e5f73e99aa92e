"""Session helpers: building a session and finding the shared checkpoint folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "panelrisk", conf: dict | None = None) -> SparkSession:
    """Return a session with UTC time and adaptive execution switched on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, or None when the session names none."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(value)
        return value
    return spark.sparkContext.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder.

    Iterative jobs call this so that a lost executor recomputes from the
    checkpoint, not from the start of the plan.  Without a configured
    folder the DataFrame is returned as it is: its lineage stays valid,
    only longer.
    """
    if checkpoint_dir(df.sparkSession) is None:
        return df
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession) -> str:
    """Where jobs write the tables, reports and models they produce.

    The shared checkpoint folder when the session names one, otherwise the
    session's warehouse folder (``spark.sql.warehouse.dir``), which a
    cluster points at shared storage.
    """
    return checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")


def stored_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the output folder and read back, for results that are costly to compute again."""
    path = f"{output_root(df.sparkSession).rstrip('/')}/{name}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tasks_for(spark: SparkSession, rows: int | None, most: int) -> int:
    """How many tasks ``rows`` rows ask for if one takes about ``most``; at least as many as run side by side."""
    return max(spark.sparkContext.defaultParallelism, -(-(rows or 0) // most))


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder, for tables a job writes for itself."""
    base = checkpoint_dir(spark)
    if base is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return "/".join([base.rstrip("/"), *parts])


def folder_key(text: str) -> str:
    """A short stable name for outputs derived from ``text`` (an input folder, settings)."""
    return hashlib.md5(text.encode()).hexdigest()[:12]

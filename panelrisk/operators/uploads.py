"""Resolving raw window uploads into one clean row per (athlete, anchor).

Uploads repeat, re-send corrected rows and sometimes carry broken cells.
The rule everywhere in the package: per (athlete, anchor) the row with
the greatest ``loaded_at`` wins; if several rows share that time and
differ in anything, the pair is rejected; a winner with a null, NaN or
negative metric cell, or a label other than 0/1, is rejected too.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.functions.columns import is_bad_cell
from panelrisk.session import cut_lineage, stored_table, tasks_for
from panelrisk.spec import DEFAULT_SPEC, PanelSpec

REASON_TIE = "conflicting_rows_at_latest_time"
REASON_METRIC = "bad_metric_cell"
REASON_LABEL = "bad_label"

#: Uploads of one athlete, copies included, that are dealt to a task as they are: about eight years of days.
MOST_UPLOADS = 3_000
#: Uploads that one task sorts, in about 150 MB.  Parts sized by their compressed bytes would need several times as much.
TASK_UPLOADS = 200_000

CLEAN_COLUMNS = ["athlete_id", "team_id", "anchor", "injury", "metrics", "loaded_at"]
CLEAN_SCHEMA = "athlete_id bigint, team_id bigint, anchor bigint, injury int, metrics array<double>, loaded_at timestamp"


def to_window_rows(raw: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Wide upload rows with the 70 metric cells packed into ``metrics`` (day-major)."""
    return raw.select(
        spec.entity,
        "team_id",
        spec.anchor,
        spec.label,
        F.array(*[F.col(c) for c in spec.wide_columns()]).alias("metrics"),
        "loaded_at",
        "source_file",
    )


def newest_uploads(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per (athlete, anchor): the newest upload, evidence of a tie and the copy count.

    ``newest`` is the upload with the greatest time and, among those, the
    greatest digest; ``least`` holds the smallest digest at that time, so
    the two digests differ exactly when rows tied there disagree.  Both
    combine map-side, so a group of copies holding a large share of all
    rows never reaches one task whole, and only one full row per group is
    shuffled.  Results of several batches combine with ``combine_newest``.
    """
    # A null leaves a hash unchanged, so the hash covers which cells are null as well.
    content = ["team_id", spec.label, "source_file"]
    digest = F.xxhash64(*[F.isnull(c) for c in content], *content, F.transform("metrics", F.isnull), "metrics").alias("digest")
    row = F.struct("team_id", spec.label, "metrics", "source_file").alias("row")
    age = F.coalesce(-F.unix_micros("loaded_at"), F.lit(2**63 - 1)).alias("age")
    return rows.groupBy(spec.entity, spec.anchor).agg(
        F.max(F.struct(F.col("loaded_at").alias("ts"), digest, row)).alias("newest"),
        F.min(F.struct(age, digest)).alias("least"),
        F.count(F.lit(1)).alias("n_copies"),
    )


def combine_newest(parts: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One result of ``newest_uploads`` from the union of several, which hold a pair once each."""
    return parts.repartition(spec.entity).groupBy(spec.entity, spec.anchor).agg(
        F.max("newest").alias("newest"), F.min("least").alias("least"), F.sum("n_copies").alias("n_copies")
    )


def judge_newest(newest: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The newest uploads as flat rows with a rejection ``reason``, null for rows that pass."""
    label = F.col(f"newest.row.{spec.label}")
    reason = (
        F.when(F.col("newest.digest") != F.col("least.digest"), F.lit(REASON_TIE))
        .when(F.exists("newest.row.metrics", is_bad_cell), F.lit(REASON_METRIC))
        .when(label.isNull() | ~label.isin(0, 1), F.lit(REASON_LABEL))
    )
    return newest.select(
        spec.entity,
        F.col("newest.row.team_id").alias("team_id"),
        spec.anchor,
        label.alias(spec.label),
        F.col("newest.row.metrics").alias("metrics"),
        F.col("newest.ts").alias("loaded_at"),
        F.col("newest.row.source_file").alias("source_file"),
        "n_copies",
        reason.alias("reason"),
    )


def dealt_how(raw: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> tuple[bool, int]:
    """Whether an athlete has more than ``MOST_UPLOADS`` rows, so that copies must be combined before a shuffle, and the tasks that all rows ask for."""
    most, total = raw.groupBy(spec.entity).count().agg(F.max("count"), F.sum("count")).first()
    return (most or 0) > MOST_UPLOADS, tasks_for(raw.sparkSession, total, TASK_UPLOADS)


def newest_raw_uploads(raw: DataFrame, many_copies: bool, tasks: int = 1, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """``newest_uploads`` of wide upload rows; without many copies they are dealt by athlete to ``tasks`` first and sorted only there."""
    rows = to_window_rows(raw, spec)
    return newest_uploads(rows if many_copies else rows.repartition(tasks, spec.entity), spec)


def pick_latest_uploads(raw: DataFrame, spec: PanelSpec = DEFAULT_SPEC, partition: bool = True) -> DataFrame:
    """One row per (athlete, anchor): the newest upload, its copy count and a rejection reason.

    Uploads are hash-partitioned by athlete once and resolved there, so they cross the network a single
    time and every later per-athlete step (daily panel, windows, scaling) runs without another shuffle.
    If an athlete has more than ``MOST_UPLOADS`` rows, copies are combined before the shuffle instead, and the
    resolved rows are partitioned by athlete (``partition=True``) afterwards.
    """
    many, tasks = dealt_how(raw, spec)
    out = judge_newest(newest_raw_uploads(raw, many, tasks, spec), spec)
    return out.repartition(tasks, spec.entity) if partition and many else out


def resolve_windows(raw: DataFrame, spec: PanelSpec = DEFAULT_SPEC, partition: bool = True) -> DataFrame:
    """Clean windows: ``athlete_id, team_id, anchor, injury, metrics[70], loaded_at, source_file, n_copies``."""
    return pick_latest_uploads(raw, spec, partition).where(F.col("reason").isNull()).drop("reason")


def quarantined_uploads(raw: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Every input row of a rejected (athlete, anchor), with the reason it was rejected."""
    rejected = pick_latest_uploads(raw, spec, partition=False).where(F.col("reason").isNotNull())
    return raw.join(rejected.select(spec.entity, spec.anchor, "reason"), [spec.entity, spec.anchor])


def ingest_uploads(raw: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The clean window table: one row per surviving (athlete, anchor)."""
    return resolve_windows(raw, spec, partition=False).select(*CLEAN_COLUMNS, "n_copies")


def write_clean_table(raw: DataFrame, clean_path: str, quarantine_path: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Ingest ``raw`` into a clean table and a quarantine table, each as a new snapshot.

    Earlier snapshots stay, so a failed run leaves the tables as they were.
    The same input gives the same rows again.  Returns the clean table as
    read back from storage.
    """
    picked = cut_lineage(pick_latest_uploads(raw, spec, partition=False))
    # Stored, their true size is known: few rejected pairs are then sent to the uploads, which needn't be shuffled again.
    rejected = stored_table(picked.where(F.col("reason").isNotNull()).select(spec.entity, spec.anchor, "reason"), "rejected-uploads")
    write_snapshot(raw.join(rejected, [spec.entity, spec.anchor]), quarantine_path)
    return write_snapshot(picked.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS, "n_copies"), clean_path)


def merge_uploads(existing: DataFrame, batch: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Upsert a batch of raw uploads into a clean table; newest arrival wins.

    Per (athlete, anchor) of the batch, the batch's newest row (by the same
    rules as ingestion) replaces the stored row when it is valid and newer.
    A rejected newest batch row leaves the stored row alone.  Returns the
    merged table with ``was_updated``.
    """
    return _merged(existing, resolve_windows(batch, spec, partition=False), spec)


def _merged(existing: DataFrame, newest: DataFrame, spec: PanelSpec) -> DataFrame:
    keys = [spec.entity, spec.anchor]
    joined = existing.select(*CLEAN_COLUMNS).alias("o").join(newest.select(*CLEAN_COLUMNS).alias("n"), keys, "full_outer")
    take_new = F.col("n.loaded_at").isNotNull() & (
        F.col("o.loaded_at").isNull() | (F.col("n.loaded_at") > F.col("o.loaded_at"))
    )
    picked = [
        F.when(take_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c)
        for c in CLEAN_COLUMNS
        if c not in keys
    ]
    return joined.select(*keys, *picked, take_new.alias("was_updated")).select(*CLEAN_COLUMNS, "was_updated")


def current_version(spark: SparkSession, table_root: str) -> int | None:
    """Greatest snapshot number of a table stored as ``<root>/version=<n>``, or None without one."""
    try:
        return spark.read.schema("version int").parquet(table_root).agg(F.max("version")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_clean_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest snapshot of a clean table, with ``was_updated`` from the merge that wrote it."""
    v = current_version(spark, table_root)
    stored = spark.read.schema(f"{CLEAN_SCHEMA}, was_updated boolean").parquet(f"{table_root.rstrip('/')}/version={v}")
    return stored.withColumn("was_updated", F.coalesce("was_updated", F.lit(False)))


def write_snapshot(df: DataFrame, table_root: str) -> DataFrame:
    """Store ``df`` as the next snapshot of a table and return it as read back."""
    v = current_version(df.sparkSession, table_root)
    path = f"{table_root.rstrip('/')}/version={0 if v is None else v + 1}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def upsert_clean_table(spark: SparkSession, table_root: str, batch: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Merge a batch of raw uploads into the stored clean table and return the table.

    The merged rows become the next snapshot, so the job never overwrites
    files it reads.  A batch without a newer valid row, such as one merged
    before, writes nothing and leaves the table as it is.
    """
    stored = read_clean_table(spark, table_root)
    newest = cut_lineage(resolve_windows(batch, spec, partition=False))
    times = stored.select(spec.entity, spec.anchor, F.col("loaded_at").alias("stored_at"))
    known = newest.select(spec.entity, spec.anchor, "loaded_at").join(times, [spec.entity, spec.anchor], "left")
    if known.where("loaded_at is not null and (stored_at is null or loaded_at > stored_at)").isEmpty():
        return stored
    return write_snapshot(_merged(stored, newest, spec), table_root)

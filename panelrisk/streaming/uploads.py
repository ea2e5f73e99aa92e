"""Streaming ingestion of window uploads into the clean window table.

Uploads land as Parquet files in a folder.  Each micro-batch is reduced to
the newest upload of every (athlete, anchor), with the evidence needed to
reject it, and stored in a log with one folder per batch.  A batch replayed
after a failure rewrites its own folder, so stops and restarts neither lose
nor repeat rows.

The log entries of a pair combine into the same result as one pass over all
uploads.  No state and no watermark are kept, so a row applies however late
it arrives, and a mistyped future anchor harms no other row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelrisk.operators import uploads as U
from panelrisk.sources.tables import TRAINING_WINDOWS


def upload_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Upload files in ``landing`` as a stream, with the training-window schema."""
    reader = spark.readStream.schema(TRAINING_WINDOWS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def start_clean_table_stream(
    spark: SparkSession,
    landing: str,
    log_path: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume from ``checkpoint``) the ingestion stream into the log at ``log_path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        newest = U.newest_raw_uploads(batch, *U.dealt_how(batch))
        newest.write.mode("overwrite").parquet(f"{log_path.rstrip('/')}/batch={batch_id}")

    writer = upload_stream(spark, landing, files_per_trigger).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def judged(spark: SparkSession, log_path: str) -> DataFrame:
    """The newest upload of every pair as of the last committed batch, with a rejection reason."""
    return U.judge_newest(U.combine_newest(spark.read.parquet(log_path)))


def clean_table(spark: SparkSession, log_path: str) -> DataFrame:
    """The clean window table as of the last committed batch."""
    return judged(spark, log_path).where(F.col("reason").isNull()).select(*U.CLEAN_COLUMNS)


def quarantine_table(spark: SparkSession, log_path: str) -> DataFrame:
    """The pairs rejected as of the last committed batch: their newest upload and the reason."""
    return judged(spark, log_path).where(F.col("reason").isNotNull())

"""Streaming tracking of each training run's best epoch as loss logs arrive.

Each micro-batch is reduced to the newest log of every (run, epoch) and
stored in a log with one folder per batch, so a replayed batch replaces
itself.  On reading, the newest entry wins: a restarted run's re-logged
epochs replace the earlier ones.  No state is kept between batches, so it
can't grow with the number of runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelrisk.functions.columns import valid_number
from panelrisk.sources.tables import SCHEMAS


def log_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["fit_history"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def newest_per_epoch(logs: DataFrame) -> DataFrame:
    """The newest log of every (run, epoch); results of several batches combine the same way."""
    newest = F.max(F.struct("logged_at", "val_loss"))
    return logs.groupBy("run_id", "epoch").agg(newest.alias("r")).select("run_id", "epoch", "r.logged_at", "r.val_loss")


def start_best_epoch_stream(
    spark: SparkSession, landing: str, log_path: str, checkpoint: str, files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start (or resume from ``checkpoint``) the stream of loss logs into the log at ``log_path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        newest_per_epoch(batch).write.mode("overwrite").parquet(f"{log_path.rstrip('/')}/batch={batch_id}")

    writer = log_stream(spark, landing, files_per_trigger).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def best_epochs(spark: SparkSession, log_path: str) -> DataFrame:
    """Per run: least non-NaN validation loss, first epoch reaching it, last epoch and last log time."""
    latest = newest_per_epoch(spark.read.parquet(log_path))
    best = F.min(F.when(valid_number("val_loss"), F.struct(F.col("val_loss").alias("v"), F.col("epoch").alias("e"))))
    return latest.groupBy("run_id").agg(
        best.alias("b"), F.max("epoch").alias("last_epoch"), F.max("logged_at").alias("updated_at")
    ).select("run_id", F.col("b.v").alias("min_val_loss"), F.col("b.e").alias("best_epoch"), "last_epoch", "updated_at")

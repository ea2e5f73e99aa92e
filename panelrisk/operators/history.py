"""Per-epoch training logs: restarts resolved, best epochs, early stopping, CV summaries.

A run restarted after a stop logs some epochs again; the later log wins.
A run's history is bounded by its trainer's epoch limit (a few thousand
epochs), so per-run arrays and windows stay small whatever the number of
runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.functions.columns import valid_number

RUN = "run_id"


def resolve_history(history: DataFrame) -> DataFrame:
    """One row per (run, epoch): the newest log, with ``n_logged`` copies seen."""
    newest = F.max(
        F.struct("logged_at", "config_id", "mode", "fold", "train_loss", "val_loss").alias("r")
    )
    return history.groupBy(RUN, "epoch").agg(newest.alias("r"), F.count(F.lit(1)).alias("n_logged")).select(
        RUN,
        "epoch",
        "r.config_id",
        "r.mode",
        "r.fold",
        "r.train_loss",
        "r.val_loss",
        "r.logged_at",
        "n_logged",
    )


def _finite_val() -> F.Column:
    return F.when(valid_number("val_loss"), F.col("val_loss"))


def best_epoch(resolved: DataFrame) -> DataFrame:
    """Per run: least non-NaN validation loss, first epoch reaching it, epochs logged, last epoch."""
    best = F.min(F.when(valid_number("val_loss"), F.struct(F.col("val_loss").alias("v"), F.col("epoch").alias("e"))))
    last = F.max(F.struct("epoch", "config_id", "mode", "fold"))
    return resolved.groupBy(RUN).agg(best.alias("b"), last.alias("l"), F.count(F.lit(1)).alias("epochs_run")).select(
        RUN,
        F.col("l.config_id").alias("config_id"),
        F.col("l.mode").alias("mode"),
        F.col("l.fold").alias("fold"),
        F.col("b.v").alias("min_val_loss"),
        F.col("b.e").alias("best_epoch"),
        "epochs_run",
        F.col("l.epoch").alias("last_epoch"),
    )


def early_stop_epoch(resolved: DataFrame, patience: int = 300, min_delta: float = 1e-7) -> DataFrame:
    """Replays patience-based early stopping over each run's epochs in order.

    A loss improves when it is below ``best - min_delta`` (NaN never does);
    the run stops at the epoch where ``patience`` epochs in a row failed to
    improve.  Because of ``min_delta`` the state depends on the path, so it
    is folded over the run's sorted epochs with ``aggregate``.
    """
    epochs = F.array_sort(F.collect_list(F.struct("epoch", "val_loss")))
    init = F.struct(
        F.lit(float("inf")).alias("best"),
        F.lit(None).cast("int").alias("best_epoch"),
        F.lit(0).alias("wait"),
        F.lit(None).cast("int").alias("stop"),
    )

    def step(acc, x):
        improves = (~F.isnan(x["val_loss"])) & (x["val_loss"] < acc["best"] - F.lit(min_delta))
        waited = acc["wait"] + 1
        return F.when(acc["stop"].isNotNull(), acc).otherwise(
            F.when(improves, F.struct(x["val_loss"].alias("best"), x["epoch"].alias("best_epoch"), F.lit(0).alias("wait"), F.lit(None).cast("int").alias("stop")))
            .otherwise(
                F.struct(
                    acc["best"].alias("best"),
                    acc["best_epoch"].alias("best_epoch"),
                    waited.alias("wait"),
                    F.when(waited >= patience, x["epoch"]).alias("stop"),
                )
            )
        )

    state = F.aggregate(epochs, init, step)
    return resolved.groupBy(RUN).agg(state.alias("s")).select(
        RUN,
        F.col("s.stop").alias("stop_epoch"),
        F.col("s.best_epoch").alias("best_epoch"),
        F.when(F.col("s.best_epoch").isNotNull(), F.col("s.best")).alias("best_val_loss"),
    )


def running_best_loss(resolved: DataFrame) -> DataFrame:
    """Per run and epoch: best non-NaN validation loss so far and whether this epoch set it."""
    w = Window.partitionBy(RUN).orderBy("epoch")
    upto = F.min(_finite_val()).over(w.rowsBetween(Window.unboundedPreceding, 0))
    before = F.min(_finite_val()).over(w.rowsBetween(Window.unboundedPreceding, -1))
    new_best = valid_number("val_loss") & (before.isNull() | (F.col("val_loss") < before))
    return resolved.select(RUN, "epoch", "train_loss", "val_loss", upto.alias("best_so_far"), new_best.alias("is_new_best"))


def cv_summary(resolved: DataFrame) -> DataFrame:
    """Per (mode, config): fold scores in (fold, run) order, their mean and population std (6 places, half-even),
    the last run's epoch count and the number of runs.  A run's score is its least non-NaN loss.
    """
    runs = (
        resolved.where(F.col("mode").isin("base", "fine") & F.col("fold").isNotNull())
        .groupBy(RUN)
        .agg(
            F.min(_finite_val()).alias("score"),
            F.max("epoch").alias("last_epoch"),
            F.max(F.struct("epoch", "mode", "config_id", "fold")).alias("l"),
        )
        .where(F.col("score").isNotNull())
        .select(RUN, "score", "last_epoch", "l.mode", "l.config_id", "l.fold")
    )
    ordered = F.array_sort(F.collect_list(F.struct("fold", RUN, "score", "last_epoch")))
    return (
        runs.groupBy("mode", "config_id")
        .agg(
            ordered.alias("runs"),
            F.bround(F.avg("score"), 6).alias("mean_val_loss"),
            F.bround(F.stddev_pop("score"), 6).alias("stdv_val_loss"),
            F.count(F.lit(1)).alias("n_runs"),
        )
        .select(
            "mode",
            "config_id",
            F.transform("runs", lambda r: r["score"]).alias("val_losses"),
            "mean_val_loss",
            "stdv_val_loss",
            F.element_at("runs", -1)["last_epoch"].alias("num_epochs"),
            "n_runs",
        )
    )


def loss_quantiles(resolved: DataFrame, by: str = "config_id", accuracy: int = 10000) -> DataFrame:
    """Approximate deciles (10, 50, 90) of non-NaN validation losses per group; rank error at most ``n / accuracy``."""
    return (
        resolved.where(valid_number("val_loss"))
        .groupBy(by)
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("val_loss", [0.1, 0.5, 0.9], accuracy).alias("q"))
        .select(by, "n", F.col("q")[0].alias("q10"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q90"))
    )

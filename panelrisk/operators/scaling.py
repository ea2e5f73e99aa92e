"""Scaling the daily panel: per-athlete z-scores against healthy days, then global min-max.

The baseline of an athlete is the mean and sample std of each metric over
its label-0 days.  A metric constant over those days gets std exactly 0.01
and mean exactly that value (decided by ``min = max``, because a computed
std of a constant is rarely exactly zero).  One healthy day gives a null
std, hence null z-scores.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.operators.panel import build_windows
from panelrisk.operators.splits import holdout_entities
from panelrisk.spec import DEFAULT_SPEC, PanelSpec

CONSTANT_STD = 0.01


def _baseline_aggs(spec: PanelSpec, with_range: bool) -> list:
    healthy = F.col("label") == 0
    aggs = [F.count_if(healthy).alias("n_healthy")]
    for m in spec.metrics:
        x = F.when(healthy, F.col(m))
        aggs += [
            F.avg(x).alias(f"{m}__avg"),
            F.stddev_samp(x).alias(f"{m}__sd"),
            F.min(x).alias(f"{m}__lo"),
            F.max(x).alias(f"{m}__hi"),
        ]
        if with_range:
            aggs += [F.min(m).alias(f"{m}__all_lo"), F.max(m).alias(f"{m}__all_hi")]
    return aggs


def _finish_baseline(agg: DataFrame, spec: PanelSpec, keep: list[str]) -> DataFrame:
    cols = [spec.entity, "n_healthy"]
    means, stds = [], []
    for m in spec.metrics:
        const = F.col(f"{m}__lo") == F.col(f"{m}__hi")
        means.append(F.when(const, F.col(f"{m}__lo")).otherwise(F.col(f"{m}__avg")).alias(f"{m}_mean"))
        stds.append(
            F.when(F.col("n_healthy") < 2, F.lit(None).cast("double"))
            .when(const, F.lit(CONSTANT_STD))
            .otherwise(F.col(f"{m}__sd"))
            .alias(f"{m}_std")
        )
    return agg.where(F.col("n_healthy") > 0).select(*cols, *means, *stds, *keep)


def baseline_stats(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per athlete with a healthy day: ``n_healthy``, ``<metric>_mean``, ``<metric>_std``.

    Grouped by athlete on a panel already partitioned by athlete, so the
    aggregate runs without a shuffle.
    """
    agg = panel.groupBy(spec.entity).agg(*_baseline_aggs(spec, with_range=False))
    return _finish_baseline(agg, spec, [])


def _zscore(panel: DataFrame, stats: DataFrame, spec: PanelSpec, on_missing: str) -> DataFrame:
    if on_missing not in ("drop", "error"):
        raise ValueError("on_missing must be 'drop' or 'error'")
    s = stats.select(spec.entity, *[F.col(f"{m}_mean") for m in spec.metrics], *[F.col(f"{m}_std") for m in spec.metrics])
    how = "inner" if on_missing == "drop" else "left"
    joined = panel.join(s, spec.entity, how)
    zs = []
    for m in spec.metrics:
        z = (F.col(m) - F.col(f"{m}_mean")) / F.col(f"{m}_std")
        if on_missing == "error":
            z = F.when(
                F.col(f"{m}_mean").isNull() & F.col(f"{m}_std").isNull(),
                F.raise_error(F.concat(F.lit("no healthy day for athlete "), F.col(spec.entity).cast("string"))),
            ).otherwise(z)
        zs.append(z.alias(m))
    return joined.select(spec.entity, "t", "label", *zs)


def _zscore_in_place(panel: DataFrame, spec: PanelSpec, on_missing: str) -> DataFrame:
    """Z-scores from baselines computed over each athlete's partition, without a join.

    The panel is already hash-partitioned by athlete, so the per-athlete
    window aggregates need no shuffle and the panel is read once.
    """
    if on_missing not in ("drop", "error"):
        raise ValueError("on_missing must be 'drop' or 'error'")
    w = Window.partitionBy(spec.entity)
    healthy = F.col("label") == 0
    n_h = F.count_if(healthy).over(w)
    cols = []
    for m in spec.metrics:
        x = F.when(healthy, F.col(m))
        lo, hi = F.min(x).over(w), F.max(x).over(w)
        mean = F.when(lo == hi, lo).otherwise(F.avg(x).over(w))
        std = F.when(n_h < 2, F.lit(None).cast("double")).when(lo == hi, F.lit(CONSTANT_STD)).otherwise(F.stddev_samp(x).over(w))
        cols.append(((F.col(m) - mean) / std).alias(m))
    out = panel.select(spec.entity, "t", "label", n_h.alias("_n_healthy"), *cols)
    if on_missing == "error":
        missing = F.raise_error(F.concat(F.lit("no healthy day for athlete "), F.col(spec.entity).cast("string")))
        out = out.withColumn("_n_healthy", F.when(F.col("_n_healthy") == 0, missing).otherwise(F.col("_n_healthy")))
    return out.where(F.col("_n_healthy") > 0).drop("_n_healthy")


def zscore_by_entity(
    panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC, stats: DataFrame | None = None, on_missing: str = "drop"
) -> DataFrame:
    """Each panel day as ``(x - mean) / std`` against its athlete's baseline.

    ``stats`` may be a baseline fitted elsewhere (e.g. on training athletes
    only) and is then joined on the athlete.  Without it the baseline is
    computed in place over each athlete's partition.  Athletes without a
    healthy day are dropped, or raise with ``on_missing='error'``.
    """
    if stats is None:
        return _zscore_in_place(panel, spec, on_missing)
    return _zscore(panel, stats, spec, on_missing)


def minmax_bounds(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row: ``<metric>_lo`` and ``<metric>_hi`` over all rows (nulls ignored)."""
    return panel.agg(
        *[F.min(m).alias(f"{m}_lo") for m in spec.metrics], *[F.max(m).alias(f"{m}_hi") for m in spec.metrics]
    )


def apply_minmax(panel: DataFrame, bounds: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """``(x - lo) / (hi - lo)``, 0 where ``hi = lo``.

    ``bounds`` is a single row, so broadcasting it is safe at any scale.
    """
    joined = panel.crossJoin(F.broadcast(bounds))
    scaled = [
        F.when(F.col(f"{m}_hi") == F.col(f"{m}_lo"), F.when(F.col(m).isNotNull(), F.lit(0.0)))
        .otherwise((F.col(m) - F.col(f"{m}_lo")) / (F.col(f"{m}_hi") - F.col(f"{m}_lo")))
        .alias(m)
        for m in spec.metrics
    ]
    keep = [c for c in panel.columns if c not in spec.metrics]
    return joined.select(*keep, *scaled)


def minmax_scale(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC, bounds: DataFrame | None = None) -> DataFrame:
    """Rescale each metric to [0, 1] with its minimum and maximum over all athletes."""
    bounds = minmax_bounds(panel, spec) if bounds is None else bounds
    return apply_minmax(panel, bounds, spec)


def _whole_days(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    return panel.where(reduce(lambda a, b: a & b, [F.col(m).isNotNull() for m in spec.metrics]))


def scaled_windows(z: DataFrame, bounds: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """7-day windows from z-scored days and stored ``bounds``; values beyond the bounds lie outside 0 to 1."""
    return build_windows(_whole_days(apply_minmax(z, bounds, spec), spec), spec)


def fit_bounds(z: DataFrame, n_test: int = 10, spec: PanelSpec = DEFAULT_SPEC) -> tuple[DataFrame, DataFrame]:
    """The athletes of z-scored days with their ``split``, and the min-max bounds over the days of training athletes.

    Only athletes with a complete window count; the ``n_test`` greatest ids are test.  The bounds are one row, or none without training athletes.
    """
    athletes = holdout_entities(build_windows(_whole_days(z, spec), spec).select(spec.entity).distinct(), n_test, spec.entity)
    bounds = minmax_bounds(z.join(athletes.where(F.col("split") == "train"), spec.entity, "left_semi"), spec)
    return athletes, bounds.where(F.col(f"{spec.metrics[0]}_lo").isNotNull())


def normalise_panel(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC, on_missing: str = "drop") -> DataFrame:
    """Z-score each athlete against its healthy days, then min-max every metric globally.

    The global bounds of the z-scores come from the per-athlete baseline
    table (one row per athlete), not from the z-scored rows: ``(x - mean) / std``
    is monotone in ``x``, so an athlete's extreme z-scores are those of its
    extreme raw values.  The output pass computes its z-scores in place
    over the athlete partitions, so the panel is derived twice (bounds,
    output) from one shared shuffle and is never joined to itself.
    """
    agg = panel.groupBy(spec.entity).agg(*_baseline_aggs(spec, with_range=True))
    keep = [F.col(f"{m}__all_{e}") for m in spec.metrics for e in ("lo", "hi")]
    stats = _finish_baseline(agg, spec, keep)
    bounds = stats.agg(
        *[
            F.min((F.col(f"{m}__all_lo") - F.col(f"{m}_mean")) / F.col(f"{m}_std")).alias(f"{m}_lo")
            for m in spec.metrics
        ],
        *[
            F.max((F.col(f"{m}__all_hi") - F.col(f"{m}_mean")) / F.col(f"{m}_std")).alias(f"{m}_hi")
            for m in spec.metrics
        ],
    )
    z = _zscore_in_place(panel, spec, on_missing)
    return apply_minmax(z, bounds, spec)


def normalise_windows(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC, on_missing: str = "drop") -> DataFrame:
    """Normalised 7-day windows: z-score, min-max, drop days with a null metric, re-window."""
    return build_windows(_whole_days(normalise_panel(panel, spec, on_missing), spec), spec)


def thin_baselines(panel: DataFrame, windows: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Athletes with at most one healthy day, whose baseline cannot scale them."""
    per_day = panel.groupBy(spec.entity).agg(
        F.count(F.lit(1)).alias("n_days"), F.count_if(F.col("label") == 0).alias("n_healthy")
    )
    per_window = windows.groupBy(spec.entity).agg(F.count(F.lit(1)).alias("n_windows"))
    return (
        per_day.where(F.col("n_healthy") <= 1)
        .join(per_window, spec.entity, "left")
        .select(
            spec.entity,
            "n_days",
            "n_healthy",
            F.coalesce("n_windows", F.lit(0)).alias("n_windows"),
            F.when(F.col("n_healthy") == 0, F.lit("no_healthy_day")).otherwise(F.lit("one_healthy_day")).alias("reason"),
        )
    )


def constant_baselines(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """(athlete, metric) pairs whose healthy values are all equal (at least two healthy days)."""
    healthy = panel.where(F.col("label") == 0)
    agg = healthy.groupBy(spec.entity).agg(
        F.count(F.lit(1)).alias("n_healthy"),
        *[F.min(m).alias(f"{m}__lo") for m in spec.metrics],
        *[F.max(m).alias(f"{m}__hi") for m in spec.metrics],
    )
    per_metric = F.array(
        *[
            F.struct(F.lit(m).alias("metric"), F.col(f"{m}__lo").alias("value"), (F.col(f"{m}__lo") == F.col(f"{m}__hi")).alias("const"))
            for m in spec.metrics
        ]
    )
    return (
        agg.where(F.col("n_healthy") >= 2)
        .select(spec.entity, "n_healthy", F.inline(per_metric))
        .where("const")
        .select(spec.entity, "metric", "value", "n_healthy")
    )

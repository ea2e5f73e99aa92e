"""Reshaping between wide windows and the daily panel.

Windows overlap: window ``a`` covers days ``a-7 .. a-1``, so a day is held
by up to seven windows.  The daily panel keeps, per (athlete, day), the
values of the covering window with the smallest anchor.

All operators here expect their input hash-partitioned by athlete (as
``resolve_windows`` leaves it) and use only per-athlete windows, so they
add no shuffle.  One athlete's history is bounded (a few thousand days),
which keeps each per-athlete window task small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.spec import DEFAULT_SPEC, PanelSpec

PANEL_KEYS = ["athlete_id", "t"]


def _day_slice(metrics: Column, k: Column | int, n_metrics: int) -> Column:
    start = (k if isinstance(k, Column) else F.lit(k)) * n_metrics + 1
    return F.slice(metrics, start, F.lit(n_metrics))


def metric_columns(values: str | Column, spec: PanelSpec = DEFAULT_SPEC) -> list[Column]:
    arr = F.col(values) if isinstance(values, str) else values
    return [arr[j].alias(m) for j, m in enumerate(spec.metrics)]


def day_array(spec: PanelSpec = DEFAULT_SPEC) -> Column:
    return F.array(*[F.col(m) for m in spec.metrics])


def unpivot_windows(windows: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Seven day rows per window: ``athlete_id, anchor, offset, t, label`` and the ten metrics.

    A narrow ``inline`` over offsets; no shuffle.
    """
    w, m = spec.window, len(spec.metrics)
    days = F.transform(
        F.sequence(F.lit(0), F.lit(w - 1)),
        lambda k: F.struct(k.alias("offset"), _day_slice(F.col("metrics"), k, m).alias("vals")),
    )
    exploded = windows.select(spec.entity, spec.anchor, F.col(spec.label).alias("label"), F.inline(days))
    return exploded.select(
        spec.entity,
        spec.anchor,
        "offset",
        (F.col(spec.anchor) - w + F.col("offset")).alias("t"),
        "label",
        *metric_columns("vals", spec),
    )


def daily_panel(windows: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per (athlete, day) covered by a window; the earliest anchor wins.

    Walking an athlete's windows in anchor order, window ``a`` is the
    earliest cover exactly of its days from ``max(a-7, previous anchor)``
    to ``a-1``, so each day is emitted once without a 7-fold explode and
    regroup.  ``n_windows`` counts the windows covering the day: those
    with anchors in ``a .. t+7``.

    Output: ``athlete_id, t, label``, the ten metrics, ``source_anchor``, ``n_windows``.
    """
    w, m = spec.window, len(spec.metrics)
    by_anchor = Window.partitionBy(spec.entity).orderBy(spec.anchor)
    ahead = by_anchor.rangeBetween(0, w - 1)
    owned = windows.select(
        spec.entity,
        spec.anchor,
        F.col(spec.label).alias("label"),
        "metrics",
        F.coalesce(
            F.greatest(F.lit(0), F.lag(spec.anchor, 1).over(by_anchor) - (F.col(spec.anchor) - w)), F.lit(0)
        ).alias("first_k"),
        F.collect_list(spec.anchor).over(ahead).alias("ahead"),
    )
    days = owned.select(
        spec.entity,
        spec.anchor,
        "label",
        "metrics",
        "ahead",
        F.explode(F.sequence(F.col("first_k"), F.lit(w - 1))).alias("k"),
    )
    return days.select(
        spec.entity,
        (F.col(spec.anchor) - w + F.col("k")).alias("t"),
        "label",
        *metric_columns(_day_slice(F.col("metrics"), F.col("k"), m), spec),
        F.col(spec.anchor).alias("source_anchor"),
        F.size(F.filter("ahead", lambda x: x - F.col(spec.anchor) <= F.col("k"))).alias("n_windows"),
    )


def ordered_panel(windows: DataFrame, order: Column, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per (athlete, day) covered by a window: ``athlete_id, t, label`` and the metrics of the window that comes first by ``order``.

    Any orderable value serves, such as a place in a file.  Unlike ``daily_panel`` it looks at every
    window of a day; partial aggregation keeps one of them per task.
    """
    placed = windows.select(spec.entity, spec.anchor, spec.label, "metrics", order.alias("place"))
    days = F.transform(F.sequence(F.lit(0), F.lit(spec.window - 1)), lambda k: F.struct(k.alias("k"), _day_slice(F.col("metrics"), k, len(spec.metrics)).alias("values")))
    day = placed.select(spec.entity, spec.anchor, "place", F.col(spec.label).alias("label"), F.inline(days))
    first = F.min_by(F.struct("label", "values"), F.struct("place", spec.anchor)).alias("first")
    found = day.groupBy(spec.entity, (F.col(spec.anchor) - spec.window + F.col("k")).alias("t")).agg(first)
    return found.select(spec.entity, "t", "first.label", *metric_columns("first.values", spec))


def panel_gaps(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Each maximal run of missing days strictly inside an athlete's first and last day."""
    nxt = F.lead("t", 1).over(Window.partitionBy(spec.entity).orderBy("t"))
    return (
        panel.select(spec.entity, "t", nxt.alias("next_t"))
        .where(F.col("next_t") - F.col("t") > 1)
        .select(
            spec.entity,
            (F.col("t") + 1).alias("gap_start"),
            (F.col("next_t") - 1).alias("gap_end"),
            (F.col("next_t") - F.col("t") - 1).alias("gap_days"),
        )
    )


def fill_missing_days(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Dense panel: adds an all-null row for every missing day inside an athlete's range.

    The gap rows come from ``lead(t)`` on the already partitioned panel; no
    spine table and no join.
    """
    cols = ["label", *spec.metrics]
    present = panel.select(spec.entity, "t", *cols, F.lit(False).alias("is_filled"))
    gaps = panel_gaps(panel, spec).select(
        spec.entity,
        F.explode(F.sequence("gap_start", "gap_end")).alias("t"),
        F.lit(None).cast("int").alias("label"),
        *[F.lit(None).cast("double").alias(c) for c in spec.metrics],
        F.lit(True).alias("is_filled"),
    )
    return present.unionByName(gaps)


def lag_features(dense: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Each dense day with its previous ``W-1`` days: element ``10k+j`` is metric j of day ``t-6+k``.

    Elements before the athlete's first day, or on added null days, are null.
    """
    w, m = spec.window, len(spec.metrics)
    by_day = Window.partitionBy(spec.entity).orderBy("t")
    empty = F.array_repeat(F.lit(None).cast("double"), m)
    today = day_array(spec)
    parts = [F.coalesce(F.lag(today, w - 1 - k).over(by_day), empty) if k < w - 1 else today for k in range(w)]
    return dense.select(spec.entity, "t", "label", F.flatten(F.array(*parts)).alias("metrics"))


def complete_windows(lagged: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Lagged rows whose 70 cells are all present become windows anchored on the next day."""
    return lagged.where(F.forall("metrics", lambda x: x.isNotNull())).select(
        spec.entity,
        (F.col("t") + 1).alias(spec.anchor),
        F.col("label").alias(spec.label),
        "metrics",
    )


def build_windows(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Every run of ``W`` consecutive panel days becomes a window labelled by its last day.

    Same result as ``fill_missing_days`` then ``lag_features`` then
    ``complete_windows``, without the null spine: with unique days, the
    row ``W-1`` places back is exactly ``W-1`` days back iff the run is
    unbroken.  Rows with a null metric must be dropped first.
    """
    w = spec.window
    by_day = Window.partitionBy(spec.entity).orderBy("t")
    today = day_array(spec)
    parts = [F.lag(today, w - 1 - k).over(by_day) if k < w - 1 else today for k in range(w)]
    return (
        panel.select(
            spec.entity,
            "t",
            "label",
            (F.col("t") - F.lag("t", w - 1).over(by_day)).alias("span"),
            F.array(*parts).alias("days"),
        )
        .where(F.col("span") == w - 1)
        .select(
            spec.entity,
            (F.col("t") + 1).alias(spec.anchor),
            F.col("label").alias(spec.label),
            F.flatten("days").alias("metrics"),
        )
    )


def assemble_features(windows: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Keys, label and the ``W*M`` feature array in day-major order (index ``offset*M + metric``)."""
    return windows.select(spec.entity, spec.anchor, F.col(spec.label).alias("label"), F.col("metrics").alias("features"))


def sequence_of(flat: str | Column, spec: PanelSpec = DEFAULT_SPEC) -> Column:
    """A day-major ``W*M`` array as a ``W x M`` nested array, oldest day first."""
    arr = F.col(flat) if isinstance(flat, str) else flat
    m = len(spec.metrics)
    return F.transform(F.sequence(F.lit(0), F.lit(spec.window - 1)), lambda k: _day_slice(arr, k, m))


def stack_sequences(windows: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Keys, label and a ``W x M`` nested array, oldest day first."""
    return windows.select(spec.entity, spec.anchor, F.col(spec.label).alias("label"), sequence_of("metrics", spec).alias("sequence"))


def panel_conflicts(windows: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Athlete days covered by two or more windows that disagree on a value or the label."""
    days = unpivot_windows(windows, spec)
    return (
        days.groupBy(spec.entity, "t")
        .agg(
            F.count(F.lit(1)).alias("n_windows"),
            # A day lies in at most one window per anchor of the week after it, so the sets stay small.
            # Adding zero makes -0.0 equal to 0.0.
            F.size(F.collect_set(F.transform(day_array(spec), lambda x: x + 0.0))).cast("long").alias("n_value_versions"),
            F.size(F.collect_set("label")).cast("long").alias("n_label_versions"),
            F.min(spec.anchor).alias("first_anchor"),
        )
        .where((F.col("n_windows") >= 2) & ((F.col("n_value_versions") > 1) | (F.col("n_label_versions") > 1)))
    )

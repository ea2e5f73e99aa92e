"""What coaches and operators of the models look at: current risks and drifting inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.operators.ranking import counts_below
from panelrisk.session import stored_table
from panelrisk.spec import DEFAULT_SPEC, PanelSpec

#: The quantiles that stand for a metric's distribution, and their names.
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def newest_windows(windows: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The window of each athlete with the greatest anchor: athlete_id, anchor, features."""
    return windows.groupBy(spec.entity).agg(F.max(spec.anchor).alias(spec.anchor), F.max_by("metrics", spec.anchor).alias("features"))


def rank_risks(risks: DataFrame, athletes: DataFrame) -> DataFrame:
    """Athletes' risks (athlete_id, anchor, risk) ranked within their team, the greatest risk first.

    ``days_behind`` tells how much older an athlete's window is than the newest of all.  Equal risks share
    a rank.  Athletes without a team form one group; one listed twice counts for the team with the greater id.
    """
    teams = athletes.groupBy("athlete_id").agg(F.max("team_id").alias("team_id"))
    # The joins below need a value where the team is missing; ranks ascend, so the greatest risk comes first.
    nobody, by = F.lit(-(2**63)), ["team", "safety"]
    rows = risks.join(teams, "athlete_id", "left").select("*", F.coalesce("team_id", nobody).alias("team"), (-F.col("risk")).alias("safety"))
    rows = stored_table(rows, "risks")
    ranks = counts_below(stored_table(rows.groupBy(*by).agg(F.count("*").alias("n")), "risk-points"), ["team"], "safety", ["n"])
    newest = F.broadcast(rows.agg(F.max("anchor").alias("newest")))
    return rows.join(ranks, by).crossJoin(newest).select(
        "athlete_id", "team_id", "anchor", (F.col("newest") - F.col("anchor")).alias("days_behind"), "risk", (F.col("n_below") + 1).cast("int").alias("team_rank")
    )


def feature_drift(windows: DataFrame, reference_weeks: int = 52, accuracy: int = 2000, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per metric and week of anchor, the quartiles of the window features and their greatest distance from the reference's.

    The reference pools the first ``reference_weeks`` weeks.  Quartiles are sketches, merged before the
    shuffle: one row of ten sketches a week and task, whatever the number of windows.  ``accuracy`` is the
    inverse of their greatest error in rank.  ``windows`` is read three times, so pass a stored table.
    """
    size, names = len(spec.metrics), spec.metrics
    day = lambda k: F.struct(*(F.col("metrics")[k * size + j].alias(m) for j, m in enumerate(names)))
    days = windows.select(F.floor(F.col(spec.anchor) / 7).alias("week"), F.inline(F.array(*map(day, range(spec.window)))))
    sketch = lambda suffix="": [F.percentile_approx(m, list(QUARTILES.values()), accuracy).alias(m + suffix) for m in names]
    first = windows.agg(F.floor(F.min(spec.anchor) / 7).alias("first"))
    early = F.col("week") < F.col("first") + reference_weeks
    reference = days.crossJoin(F.broadcast(first)).where(early).groupBy("first").agg(*sketch("_ref"))
    weekly = days.groupBy("week").agg(F.count("*").alias("n"), *sketch()).crossJoin(F.broadcast(reference))
    metric = lambda m: F.struct(F.lit(m).alias("metric"), F.col(m).alias("q"), F.col(f"{m}_ref").alias("ref"))
    rows = weekly.select("week", early.alias("in_reference"), "n", F.inline(F.array(*map(metric, names))))
    shift = F.array_max(F.zip_with("q", "ref", lambda a, b: F.abs(a - b)))
    parts = [F.col(c)[k].alias(prefix + q) for c, prefix in (("q", ""), ("ref", "ref_")) for k, q in enumerate(QUARTILES)]
    return rows.select("metric", "week", "in_reference", "n", *parts, shift.alias("shift"))

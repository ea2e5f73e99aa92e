"""Rankings, thresholds, risks and drift on small made-up rows."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelrisk.operators import metrics as M
from panelrisk.operators import monitoring
from panelrisk.operators.ranking import counts_below
from panelrisk.session import stored_table
from panelrisk.sources import files
from panelrisk.spec import DEFAULT_SPEC


def test_counts_below_are_the_same_in_many_ranges(spark):
    rng = np.random.default_rng(3)
    rows = [(int(g), float(s), int(n)) for g, s, n in zip(rng.integers(0, 3, 900) // 2, rng.permutation(900) / 7, rng.integers(0, 5, 900))]
    points = stored_table(spark.createDataFrame(rows, "g int, s double, n long"), "points")
    expected = {(g, s): sum(n for h, t, n in rows if h == g and t < s) for g, s, _ in rows}
    for range_rows in (3, 250, 1000):
        got = counts_below(points, ["g"], "s", ["n"], range_rows)
        assert got.columns == ["g", "s", "n", "n_below"]
        assert {(r.g, r.s): r.n_below for r in got.collect()} == expected
    assert counts_below(stored_table(points.limit(0), "points"), ["g"], "s", ["n"]).count() == 0


def _auc(rows):
    won = [1.0 if a > b else 0.5 if a == b else 0.0 for _, x, a in rows if x == 1 for _, y, b in rows if y == 0]
    return sum(won) / len(won) if won else None


def test_auc_without_each_athlete(spark):
    rng = np.random.default_rng(8)
    rows = [(int(a), int(rng.random() < 0.2), float(np.round(rng.random(), 2))) for a in rng.geometric(0.3, 400)]
    rows += [(99, 0, 0.5)]
    # The only injured athlete of the second group: without them there is no AUC.
    lone = [(1, 1, 0.7), (2, 0, 0.4), (3, 0, 0.9)]
    df = spark.createDataFrame([("g", *r) for r in rows] + [("lone", *r) for r in lone], "g string, athlete_id long, label int, p double")
    left = {r.athlete_id: r.left_out_auc for r in M.auc_without_each(df, ["g"]).where("g = 'g'").collect()}
    expected = {a: _auc([r for r in rows if r[0] != a]) for a in {r[0] for r in rows}}
    assert left == pytest.approx(expected)
    got = {r.g: r for r in M.auc_uncertainty(df, ["g"]).collect()}
    x = np.array([v for v in expected.values() if v is not None])
    error = np.sqrt((len(x) - 1) / len(x) * ((x - x.mean()) ** 2).sum())
    assert (got["g"].auc, got["g"].std_error) == pytest.approx((_auc(rows), error))
    assert (got["lone"].n_athletes, got["lone"].auc, got["lone"].n_defined, got["lone"].min_auc, got["lone"].max_auc) == (3, 0.5, 2, 0.0, 1.0)


def test_alarm_threshold_takes_the_greatest_of_equals_and_the_default(spark):
    rows = [
        # Thresholds 0.3 (2 of 4 alarms right, both found) and 0.8 (1 of 1 right, one missed) both give 2/3.
        *[(1, "validation", y, p) for y, p in [(1, 0.8), (0, 0.5), (0, 0.4), (1, 0.3), (0, 0.1)]],
        *[(1, "test", y, p) for y, p in [(1, 0.9), (1, 0.6), (0, 0.55), (0, 0.2)]],
        (2, "validation", 0, 0.9), (2, "validation", 0, 0.1),
        (3, "test", 1, 0.9), (3, "test", 0, 0.2),
    ]
    got = M.alarm_threshold(spark.createDataFrame(rows, "exp_id long, split string, label int, p double"), ["exp_id"])
    third = 2 / 3
    assert [tuple(r) for r in got.orderBy("exp_id").collect()] == [
        (1, 0.8, pytest.approx(third), 1, 0, 1, 2, pytest.approx(third), 0.8),
        (2, 0.5, 0.0, 0, 0, 0, 0, 0.0, 0.0),
        (3, 0.5, 0.0, 1, 0, 0, 1, 1.0, 1.0),
    ]


def test_risks_are_ranked_within_teams(spark):
    risks = spark.createDataFrame([(1, 10, 0.2), (2, 12, 0.9), (3, 12, 0.2), (4, 5, 0.1), (5, 12, 0.4), (6, 12, 0.5)], "athlete_id long, anchor long, risk double")
    athletes = spark.createDataFrame([(1, 7), (2, 7), (3, 7), (4, 7), (4, 7), (5, None), (8, 7)], "athlete_id long, team_id long")
    got = monitoring.rank_risks(risks, athletes).orderBy("athlete_id").collect()
    assert [(r.athlete_id, r.team_id, r.days_behind, r.team_rank) for r in got] == [(1, 7, 2, 2), (2, 7, 0, 1), (3, 7, 0, 2), (4, 7, 7, 4), (5, None, 0, 2), (6, None, 0, 1)]


def test_drift_quartiles_are_within_their_rank_error(spark):
    rng = np.random.default_rng(4)
    anchors = rng.integers(-10, 500, 3000)
    cells = rng.random((3000, 70)) + (anchors[:, None] > 400) * np.tile(np.arange(10) == 2, 7)
    rows = [(k, int(a), list(map(float, x))) for k, (a, x) in enumerate(zip(anchors, cells))]
    windows = spark.createDataFrame(rows, "athlete_id long, anchor long, metrics array<double>")
    got, weeks = monitoring.feature_drift(windows).collect(), anchors // 7
    assert len(got) == 10 * len(set(weeks))
    early = weeks < weeks.min() + 52
    for r in got:
        j = DEFAULT_SPEC.metrics.index(r.metric)
        values = cells[weeks == r.week][:, j::10].ravel()
        assert r.n == len(values) and r.in_reference == (r.week < weeks.min() + 52)
        for prefix, pool in (("", values), ("ref_", cells[early][:, j::10].ravel())):
            for name, p in monitoring.QUARTILES.items():
                q = r[prefix + name]
                assert q in pool and (pool < q).mean() <= p + 0.01 and (pool <= q).mean() >= p - 0.01
        assert r["shift"] == max(abs(r[q] - r[f"ref_{q}"]) for q in monitoring.QUARTILES)
    late = [r for r in got if r.week > 58]
    assert {r.metric for r in late if r["shift"] > 0.5} == {DEFAULT_SPEC.metrics[2]}


def test_masked_export_reads_back_exactly_and_in_order(spark):
    rng = np.random.default_rng(6)
    rows = [(int(a), int(t), int(t) % 2, [float(x) for x in rng.random(70) / 3]) for a in (900, 17, 33) for t in rng.permutation(40)]
    windows = spark.createDataFrame(rows, "athlete_id long, anchor long, injury int, metrics array<double>").repartition(5)
    folder = tempfile.mkdtemp(prefix="export-")
    returned = files.export_masked_windows(windows, f"{folder}/windows", f"{folder}/athletes").collect()
    who = {17: 0, 33: 1, 900: 2}
    assert {r.athlete_id: r.masked_id for r in spark.read.parquet(f"{folder}/athletes").collect()} == who
    expected = sorted((who[a], t, y, x) for a, t, y, x in rows)
    assert sorted(map(tuple, returned)) == expected
    lines = []
    for name in sorted(n for n in os.listdir(f"{folder}/windows") if n.endswith(".csv")):
        with open(f"{folder}/windows/{name}") as part:
            header, *body = part.read().splitlines()
        assert header.split(",") == files.csv_header()
        lines += [line.split(",") for line in body]
    assert [(int(c[70]), int(c[72]), int(c[71]), list(map(float, c[:70]))) for c in lines] == expected

"""Hand-made cases for the rules that are easy to get wrong."""

import ast
import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelrisk.operators import history as H
from panelrisk.operators import metrics as M
from panelrisk.operators import panel as P
from panelrisk.operators import reports as RP
from panelrisk.operators import scaling as S
from panelrisk.operators import splits as SP
from panelrisk.operators import uploads as U
from panelrisk.spec import PanelSpec

ONE = PanelSpec(metrics=("x",), window=3)


def _windows(spark, rows):
    return spark.createDataFrame(
        [(1, a, lab, [float(v) for v in vals]) for a, vals, lab in rows],
        "athlete_id long, anchor long, injury int, metrics array<double>",
    ).repartition(4, "athlete_id")


def _panel(spark, days):
    return spark.createDataFrame(
        [(e, t, lab, float(x)) for e, t, lab, x in days], "athlete_id long, t long, label int, x double"
    ).repartition(4, "athlete_id")


@pytest.fixture()
def overlap(spark):
    # anchor 4 disagrees with anchor 3 about day 2 (99); days 6-8 are missing
    return _windows(spark, [(3, [10, 11, 12], 0), (4, [11, 99, 13], 0), (6, [13, 14, 15], 1), (12, [19, 20, 21], 1)])


def test_daily_panel_takes_the_earliest_window(overlap):
    rows = {r["t"]: (r["x"], r["label"], r["n_windows"]) for r in P.daily_panel(overlap, ONE).collect()}
    assert {t: v[0] for t, v in rows.items()} == {0: 10, 1: 11, 2: 12, 3: 13, 4: 14, 5: 15, 9: 19, 10: 20, 11: 21}
    assert [rows[t][1] for t in (0, 1, 2, 3, 4, 5, 9)] == [0, 0, 0, 0, 1, 1, 1]
    assert rows[2][2] == 2 and rows[3][2] == 2 and rows[0][2] == 1


def test_gaps_fill_and_rebuilt_windows(overlap):
    panel = P.daily_panel(overlap, ONE).select("athlete_id", "t", "label", "x")
    dense = P.fill_missing_days(panel, ONE)
    assert sorted(r["t"] for r in dense.where("is_filled").collect()) == [6, 7, 8]
    gaps = P.panel_gaps(panel, ONE).collect()
    assert [(g["gap_start"], g["gap_end"], g["gap_days"]) for g in gaps] == [(6, 8, 3)]
    built = {r["anchor"]: (r["metrics"], r["injury"]) for r in P.build_windows(panel, ONE).collect()}
    assert sorted(built) == [3, 4, 5, 6, 12]
    assert built[5] == ([12.0, 13.0, 14.0], 1)
    lagged = P.complete_windows(P.lag_features(dense, ONE), ONE)
    assert {r["anchor"]: (r["metrics"], r["injury"]) for r in lagged.collect()} == built


def test_baseline_of_the_overlap_case(overlap):
    panel = P.daily_panel(overlap, ONE).select("athlete_id", "t", "label", "x")
    st = S.baseline_stats(panel, ONE).first()
    assert st["x_mean"] == pytest.approx(11.5)
    assert st["x_std"] == pytest.approx(1.290994, abs=1e-6)


def test_constant_baseline_uses_point_zero_one(spark):
    days = [(1, t, 0, 0.1) for t in range(44)] + [(1, 44, 1, 0.2)]
    z = S.zscore_by_entity(_panel(spark, days), ONE)
    st = S.baseline_stats(_panel(spark, days), ONE).first()
    assert st["x_std"] == 0.01 and st["x_mean"] == 0.1
    assert z.where("t = 44").first()["x"] == pytest.approx(10.0)


def test_small_spread_is_not_floored(spark):
    st = S.baseline_stats(_panel(spark, [(1, 0, 0, 0.0), (1, 1, 0, 0.001), (1, 2, 0, 0.002)]), ONE).first()
    assert st["x_std"] == pytest.approx(0.001)


def test_thin_baselines(spark):
    days = [(1, 0, 0, 1.0), (1, 1, 1, 2.0), (2, 0, 1, 1.0), (2, 1, 1, 3.0), (3, 0, 0, 5.0), (3, 1, 0, 6.0)]
    z = S.zscore_by_entity(_panel(spark, days), ONE)
    assert sorted({r["athlete_id"] for r in z.collect()}) == [1, 3]
    assert all(r["x"] is None for r in z.where("athlete_id = 1").collect())
    with pytest.raises(Exception):
        S.zscore_by_entity(_panel(spark, days), ONE, on_missing="error").collect()


def test_minmax_constant_column_is_zero(spark):
    out = S.minmax_scale(_panel(spark, [(1, 0, 0, 3.0), (2, 0, 0, 3.0)]), ONE).collect()
    assert [r["x"] for r in out] == [0.0, 0.0]


def test_upload_resolution_rules(spark):
    cols = ", ".join(f"{c} double" for c in PanelSpec().wide_columns())
    schema = f"athlete_id long, team_id long, anchor long, injury int, {cols}, loaded_at timestamp, source_file string"
    good = [1.0] * 70
    nan = [float("nan")] + [1.0] * 69
    t1, t2 = "2022-01-01 00:00:00", "2022-02-01 00:00:00"
    import datetime as dt

    def ts(s):
        return dt.datetime.fromisoformat(s)

    rows = [
        (1, 7, 10, 0, *good, ts(t1), "a"),  # superseded by the re-send below
        (1, 7, 10, 1, *good, ts(t2), "b"),
        (1, 7, 11, 0, *good, ts(t1), "a"),  # exact repeat
        (1, 7, 11, 0, *good, ts(t1), "a"),
        (1, 7, 12, 0, *good, ts(t1), "a"),  # tied at the newest time but disagreeing
        (1, 7, 12, 1, *good, ts(t1), "a"),
        (1, 7, 13, 0, *nan, ts(t1), "a"),  # NaN cell
    ]
    raw = spark.createDataFrame(rows, schema)
    picked = {r["anchor"]: r for r in U.pick_latest_uploads(raw).collect()}
    assert picked[10]["injury"] == 1 and picked[10]["reason"] is None and picked[10]["n_copies"] == 2
    assert picked[11]["reason"] is None and picked[11]["n_copies"] == 2
    assert picked[12]["reason"] == U.REASON_TIE
    assert picked[13]["reason"] == U.REASON_METRIC
    assert sorted(r["anchor"] for r in U.ingest_uploads(raw).collect()) == [10, 11]


def test_hot_copy_group_is_combined_before_the_shuffle(spark):
    import datetime as dt

    cols = PanelSpec().wide_columns()
    schema = "athlete_id long, team_id long, anchor long, injury int, " + ", ".join(f"{c} double" for c in cols)
    schema += ", loaded_at timestamp, source_file string"
    base = dt.datetime(2022, 1, 1)
    hot = [(9, 1, 50, 0, *([2.0] * 70), base, "hot") for _ in range(3000)]
    newest = [(9, 1, 50, 1, *([3.0] * 70), base + dt.timedelta(days=1), "late")]
    others = [(e, 1, a, 0, *([1.0] * 70), base, "cold") for e in range(1, 4) for a in range(10, 16)]
    raw = spark.createDataFrame(hot + newest + others, schema).repartition(8)
    picked = U.pick_latest_uploads(raw)
    plan = picked._jdf.queryExecution().executedPlan().toString()
    first_exchange = plan.index("Exchange hashpartitioning(athlete_id#")
    pair_exchange = plan.index("Exchange hashpartitioning(athlete_id", first_exchange + 1)
    assert "partial_max" in plan[pair_exchange:]
    rows = {(r["athlete_id"], r["anchor"]): r for r in picked.collect()}
    assert len(rows) == 1 + 3 * 6
    hot_row = rows[(9, 50)]
    assert hot_row["n_copies"] == 3001 and hot_row["injury"] == 1 and hot_row["reason"] is None
    assert hot_row["source_file"] == "late"


def _strata(spark, entities):
    rows = []
    for e, (npos, nneg) in entities.items():
        rows += [(e, a, 1) for a in range(npos)] + [(e, 100 + a, 0) for a in range(nneg)]
    return spark.createDataFrame(rows, "athlete_id long, anchor long, label int")


def test_bootstrap_quotas(spark):
    df = _strata(spark, {1: (3, 5), 2: (1, 7), 3: (4, 4), 4: (0, 9)})
    draws = SP.balanced_bootstrap(df, per_class=10, bags=(-1, 1, 2), seed=7)
    per_bag = {r["bag"]: r["n"] for r in draws.groupBy("bag").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_bag == {-1: 18, 1: 18, 2: 18}
    assert draws.where("athlete_id = 4").count() == 0
    assert draws.where("label = 1").count() == 27
    again = SP.balanced_bootstrap(df.repartition(7), per_class=10, bags=(-1, 1, 2), seed=7)
    assert sorted(map(tuple, draws.select("bag", "athlete_id", "label", "draw", "anchor").collect())) == sorted(
        map(tuple, again.select("bag", "athlete_id", "label", "draw", "anchor").collect())
    )
    small = SP.balanced_bootstrap(df, per_class=2, bags=(1,), seed=7)
    assert small.count() == 6


def test_bootstraps_of_several_seeds_number_the_windows_once(spark):
    df = _strata(spark, {1: (3, 5), 2: (1, 7), 3: (4, 4)})
    cols = ["bag", "athlete_id", "label", "draw", "anchor"]
    both = SP.balanced_bootstraps(df, [7, 8], per_class=10, bags=(-1, 1))
    assert both._jdf.queryExecution().optimizedPlan().toString().count("row_number()") == 1
    for seed in (7, 8):
        alone = SP.balanced_bootstrap(df, per_class=10, bags=(-1, 1), seed=seed)
        assert sorted(map(tuple, both.where(F.col("seed") == seed).select(cols).collect())) == sorted(map(tuple, alone.select(cols).collect()))


def test_scores_are_dealt_evenly_before_copies_are_dropped(spark):
    one_file = spark.range(0, 4000, 1, 1).select((F.greatest("id", F.lit(2000)) / 4000).alias("p"))
    parts = M.in_even_parts(one_file, 500)
    sizes = [r["count"] for r in parts.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 700
    assert sorted(parts.collect()) == sorted(one_file.collect())


@pytest.mark.parametrize("n,sizes", [(20, (14, 3, 3)), (100, (69, 16, 15)), (1472, (1030, 221, 221))])
def test_random_split_sizes(spark, n, sizes):
    df = spark.range(n).withColumnRenamed("id", "k")
    got = {r["split"]: r["count"] for r in SP.random_split(df, ["k"], 3).groupBy("split").count().collect()}
    assert (got.get("train", 0), got.get("validation", 0), got.get("test", 0)) == sizes


def test_kfold_sizes_and_partition_independence(spark):
    df = spark.range(103).withColumnRenamed("id", "k")
    a = SP.kfold_assign(df, ["k"], 5, 11)
    b = SP.kfold_assign(df.repartition(9), ["k"], 5, 11)
    sizes = sorted(r["count"] for r in a.groupBy("fold").count().collect())
    assert sizes == [20, 20, 21, 21, 21]
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def _scored(spark):
    pos, neg = [0.9, 0.5, 0.3], [0.6, 0.5, 0.2, 0.1, 0.1]
    rows = [("g", 1, p) for p in pos] + [("g", 0, p) for p in neg]
    return spark.createDataFrame(rows, "g string, label int, p double")


def test_metrics_at_half_and_zero(spark):
    df = _scored(spark)
    m = M.classification_metrics(df, ["g"], 0.5).first()
    assert (m["tp"], m["fp"], m["fn"], m["tn"]) == (2, 2, 1, 3)
    assert m["precision"] == pytest.approx(0.5) and m["recall"] == pytest.approx(0.666667, abs=1e-6)
    assert m["specificity"] == pytest.approx(0.6) and m["f1"] == pytest.approx(0.571429, abs=1e-6)
    assert m["accuracy"] == pytest.approx(0.625) and m["mcc"] == pytest.approx(0.258199, abs=1e-6)
    assert M.classification_metrics(df, ["g"], -1).first()["tp"] == 2
    z = M.classification_metrics(df, ["g"], 0.0).first()
    assert (z["tp"], z["fp"], z["precision"], z["recall"], z["f1"], z["mcc"]) == (3, 5, 0.0, 1.0, 0.0, 0.0)
    assert M.roc_auc(df, ["g"]).first()["auc"] == pytest.approx(0.766667, abs=1e-6)


def test_auc_is_null_for_one_class(spark):
    df = spark.createDataFrame([("g", 1, 0.3), ("g", 1, 0.4)], "g string, label int, p double")
    assert M.roc_auc(df, ["g"]).first()["auc"] is None


def test_exact_and_approximate_auc_against_pairs(spark):
    rng = np.random.default_rng(5)
    n = 3000
    labels = rng.integers(0, 2, n)
    scores = np.round(rng.beta(2, 3, n) + 0.15 * labels, 3)
    df = spark.createDataFrame([("g", int(y), float(s)) for y, s in zip(labels, scores)], "g string, label int, p double")
    pos, neg = scores[labels == 1], scores[labels == 0]
    exact = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    for range_rows in (2, 100, 10_000):
        assert M.roc_auc(df, ["g"], range_rows=range_rows).first()["auc"] == pytest.approx(exact, abs=1e-12)
    assert abs(M.roc_auc_approx(df, ["g"]).first()["auc"] - exact) <= 0.005


def test_platt_matches_numpy_newton(spark):
    rng = np.random.default_rng(3)
    s = rng.random(400)
    y = (rng.random(400) < 0.2 + 0.6 * s).astype(int)
    df = spark.createDataFrame([("e", int(a), float(b)) for a, b in zip(y, s)], "g string, label int, p double")
    got = M.fit_platt(df, ["g"]).first()
    npos, nneg = y.sum(), len(y) - y.sum()
    t = np.where(y == 1, (npos + 1) / (npos + 2), 1 / (nneg + 2))
    a, b = 0.0, math.log((nneg + 1) / (npos + 1))
    for _ in range(100):
        q = 1 / (1 + np.exp(-(a * s + b)))
        g = np.array([((q - t) * s).sum(), (q - t).sum()])
        w = q * (1 - q)
        h = np.array([[(w * s * s).sum(), (w * s).sum()], [(w * s).sum(), w.sum()]])
        a, b = np.array([a, b]) - np.linalg.solve(h, g)
    assert got["slope"] == pytest.approx(a, rel=1e-6) and got["intercept"] == pytest.approx(b, rel=1e-6)


def _history(spark, losses, run=1):
    import datetime as dt

    rows = [(run, 1, "base", 0, i + 1, 0.0, float(v), dt.datetime(2024, 1, 1, 0, 0, i)) for i, v in enumerate(losses)]
    return spark.createDataFrame(
        rows, "run_id long, config_id long, mode string, fold int, epoch int, train_loss double, val_loss double, logged_at timestamp"
    )


def test_early_stopping_replay(spark):
    r = H.early_stop_epoch(H.resolve_history(_history(spark, [5, 3, 4, 3, 1])), patience=2).first()
    assert (r["stop_epoch"], r["best_epoch"], r["best_val_loss"]) == (4, 2, 3.0)


def test_cv_summary_population_std(spark):
    df = _history(spark, [0.1], run=1).unionByName(_history(spark, [0.3], run=2).withColumn("fold", F.lit(1)))
    r = H.cv_summary(H.resolve_history(df)).first()
    assert r["val_losses"] == [0.1, 0.3] and r["mean_val_loss"] == pytest.approx(0.2) and r["stdv_val_loss"] == pytest.approx(0.1)


def test_quartiles_and_whiskers(spark):
    rows = spark.createDataFrame([("f", "c", i, v) for i, v in enumerate([1.0, 2.0, 4.0, 9.0])], "path string, config string, fold int, val_loss double")
    r = RP.loss_distribution(rows).first()
    assert (r["q1"], r["median"], r["q3"]) == (1.75, 3.0, 5.25)
    assert (r["whisker_low"], r["whisker_high"], r["n_outliers"]) == (1.0, 9.0, 0)


def test_python_literals_become_json(spark):
    text = "[{'type': 'lstm', 'units': 4, 'return_sequences': True}, {'type': 'dropout', 'rate': 0.00}], {'optimiser': 'adam', 'learning_rate': 1e-05, 'clipnorm': None, 'x': 'None', 'amsgrad': False}"
    arch, params = text.split("], ")
    arch += "]"
    row = spark.createDataFrame([(arch, params)], "a string, p string").select(
        RP.python_literal_to_json("a").alias("a"), RP.python_literal_to_json("p").alias("p")
    ).first()
    assert json.loads(row["a"]) == ast.literal_eval(arch)
    assert json.loads(row["p"]) == {**ast.literal_eval(params), "clipnorm": None}
    assert "0.00" in row["a"] and " " not in row["a"] and '"None"' in row["p"]


def test_ensemble_mean_ignores_repeated_scores(spark):
    rows = [(1, b, "test", 7, 100, 0, 0.1 * b) for b in range(1, 10)]
    rows += [(1, 1, "test", 7, 100, 0, 0.1)] * 2000  # a window re-scored many times over
    rows += [(1, b, "test", 8, 101, 1, float("nan") if b == 2 else 0.5) for b in range(1, 4)]
    df = spark.createDataFrame(rows, "exp_id long, bag int, split string, athlete_id long, anchor long, label int, p double")
    got = {r["athlete_id"]: r for r in M.ensemble_mean(df.repartition(8)).collect()}
    assert got[7]["n_bags"] == 9 and got[7]["p"] == pytest.approx(sum(0.1 * b for b in range(1, 10)) / 9)
    assert got[8]["n_bags"] == 2 and got[8]["p"] == pytest.approx(0.5) and got[8]["label"] == 1


def test_python_strings_in_either_quotes_become_json(spark):
    values = ["it's", 'say "hi"', "both ' and \"", "back\\slash", "end\\", "tab\t", "caf\xe9", "\x07", "x" * 5000, "None, True", ""]
    text = repr([{"v": v} for v in values])
    row = spark.createDataFrame([(text,)], "a string").select(RP.python_literal_to_json("a").alias("a")).first()
    assert json.loads(row["a"]) == [{"v": v} for v in values]

"""Bagged classifiers: fitted on tiny made-up bags, stored, loaded back and scored the same."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelrisk.operators import models as MD


@pytest.fixture(scope="module")
def bag_rows(spark):
    # made-up windows: the label follows the first feature, with some noise
    rng = np.random.default_rng(11)
    rows = []
    for bag in (-1, 1, 2):
        for i in range(120):
            x = rng.random(6)
            label = int(x[0] + 0.2 * rng.standard_normal() > 0.5)
            rows.append((bag, i, 100 + i, label, [float(v) for v in x]))
    return spark.createDataFrame(rows, "bag int, athlete_id long, anchor long, label int, features array<double>")


def test_saved_ensemble_scores_like_the_fitted_one(spark, bag_rows):
    settings = MD.EnsembleSettings(n_bags=2, per_class=60, depths=(2,), trees=(4,))
    models = MD.fit_bagged_trees(bag_rows.where(F.col("bag") >= 1), 1, settings)
    assert sorted(models) == [1, 2]
    coefs = MD.calibrate(models, bag_rows.where(F.col("bag") == -1), 1)
    folder = os.path.join(tempfile.mkdtemp(prefix="models-"), "registry")
    manifest = MD.save_models(models, coefs, 1, folder)
    assert {(r["bag"], r["depth"], r["trees"]) for r in manifest.collect()} == {(1, 2, 4), (2, 2, 4)}
    loaded, loaded_coefs = MD.load_models(spark, folder, 1)
    assert MD.load_models(spark, folder, 2) is None
    windows = bag_rows.where(F.col("bag") == -1).select("athlete_id", "anchor", "features")
    before = {r["athlete_id"]: (r["p_1"], r["p_2"], r["p"]) for r in MD.score_with_bags(windows, models, coefs, 1).collect()}
    after = {r["athlete_id"]: (r["p_1"], r["p_2"], r["p"]) for r in MD.score_with_bags(windows, loaded, loaded_coefs, 1).collect()}
    assert before.keys() == after.keys() and len(before) == 120
    for k, v in before.items():
        assert after[k] == pytest.approx(v, abs=1e-12)
        assert 0.0 < v[2] < 1.0 and v[2] == pytest.approx((v[0] + v[1]) / 2)


def test_experiments_saved_side_by_side_keep_every_row(spark, bag_rows):
    from concurrent.futures import ThreadPoolExecutor

    settings = MD.EnsembleSettings(n_bags=2, per_class=60, depths=(2,), trees=(3,))
    folder = tempfile.mkdtemp(prefix="models-")
    models = MD.fit_bagged_trees(bag_rows, 1, settings)

    def save(exp):
        coefs = spark.createDataFrame([(exp, b, 1.0, 0.0) for b in models], "exp_id long, bag int, slope double, intercept double")
        MD.save_models(models, coefs, exp, folder)

    with ThreadPoolExecutor(5) as pool:
        list(pool.map(save, range(1, 11)))
    assert all(sorted(MD.load_models(spark, folder, exp)[0]) == [1, 2] for exp in range(1, 11))


def test_boosted_trees_learn_an_interaction():
    from panelrisk.operators import boosting

    rng = np.random.default_rng(5)
    x = rng.random((3000, 6))
    y = ((x[:, 1] > 0.5) & (x[:, 4] > 0.3)).astype(float)
    model = boosting.fit(x[:2000], y[:2000], 2, 80, 0.2)
    assert np.mean((boosting.predict(model, x[2000:]) > 0.5) == (y[2000:] > 0.5)) > 0.97
    assert set(np.argsort(-model.gains)[:2]) == {1, 4}


def test_trees_give_every_row_the_leaf_that_its_walk_ends_in():
    from panelrisk.operators import boosting

    rng = np.random.default_rng(4)
    x = rng.random((500, 6))
    for depth in (1, 2, 4):
        m = boosting.fit(x, (x[:, 1] * x[:, 4] > 0.3).astype(float), depth, 20, 0.3, bins=8)
        expected = np.zeros(len(x))
        for columns, cuts, leaves in zip(m.columns, m.cuts, m.leaves):
            for k, row in enumerate(x):
                node = 0
                for _ in range(depth):
                    node = 2 * node + 1 + (row[columns[node]] > cuts[node])
                expected[k] += leaves[node - len(cuts)]
        assert np.array_equal(boosting.predict(m, x, squared=True), expected)


def test_trees_that_ask_the_same_questions_are_scored_as_one():
    from panelrisk.operators import boosting

    rng = np.random.default_rng(6)
    x = rng.random((2000, 5))
    model = boosting.fit(x, (x[:, 0] * x[:, 3] > 0.3).astype(float), 2, 100, 0.01)
    fewer = boosting.merged(model)
    assert fewer.trees == len(fewer.leaves) < 50
    assert np.allclose(boosting.predict(fewer, x), boosting.predict(model, x), rtol=0, atol=1e-12)

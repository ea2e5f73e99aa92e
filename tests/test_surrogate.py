"""Surrogate networks on made-up windows, and the whole model jobs with small ensembles."""

import json
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelrisk.operators import networks, splits
from panelrisk.operators.models import EnsembleSettings
from panelrisk.plans import windows as windows_plan


LSTM = {"type": "lstm", "units": 8, "return_sequences": True}
GRU = {"type": "gru", "units": 8, "return_sequences": True}


@pytest.fixture(scope="module")
def windows(spark):
    """Made-up windows whose target depends on the last day, in five folds and three splits."""
    rng = np.random.default_rng(8)
    x = rng.random((1500, 70))
    y = np.clip(0.2 + 0.6 * (x[:, 62] > 0.6) * x[:, 65], 0, 1)
    rows = [(k, i.tolist(), float(t), k % 5, ("train", "train", "validation", "test")[k % 4]) for k, (i, t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "id long, features array<double>, target double, fold int, split string").persist()


def test_splitting_distinct_rows_shuffles_their_keys_only(spark):
    for n in (0, 1, 2, 3, 8, 1000):
        rows = spark.range(n).select(F.when(F.col("id") != 2, F.col("id") % 7).alias("a"), F.col("id").alias("b"), F.array(F.rand(1)).alias("features"))
        found = splits.random_split_of_distinct(rows, ["a", "b"], 5)
        assert found.columns == ["a", "b", "features", "split"]
        whole = {(r.a, r.b): r.split for r in splits.random_split(rows, ["a", "b"], 5).collect()}
        assert {(r.a, r.b): r.split for r in found.collect()} == whole and len(whole) == n
    stored = rows.localCheckpoint()
    layout = [r.b for r in stored.collect()]
    assert [r.b for r in splits.random_split_of_distinct(stored, ["a", "b"], 5).collect()] == layout


def test_uploads_are_resolved_once_for_the_stored_windows(spark, sf001, monkeypatch):
    read = []
    scale = windows_plan.S.normalise_windows
    monkeypatch.setattr(windows_plan, "_stored", {})
    monkeypatch.setattr(windows_plan.S, "normalise_windows", lambda panel: read.extend(panel.inputFiles()) or scale(panel))
    assert windows_plan.normalised_table(spark, sf001).count() > 0
    assert read and not any("training_windows" in path for path in read)

"""Scaling that has only seen training athletes, and daily panels in file order."""

import os
import random

import pytest
from pyspark.sql import functions as F

from panelrisk.operators import csv_uploads, panel, scaling
from panelrisk.plans import training, uploads, windows
from panelrisk.sources.tables import read_table


def test_test_athletes_do_not_change_training_windows(spark, sf001):
    z = scaling.zscore_by_entity(windows.core_panel(spark, sf001)).persist()
    athletes, bounds = scaling.fit_bounds(z)
    tested = athletes.where("split = 'test'")
    assert tested.count() == 10
    wild = z.join(tested.select("athlete_id", F.lit(1000.0).alias("factor")), "athlete_id", "left")
    wild = wild.select("athlete_id", "t", "label", *(F.col(m) * F.coalesce("factor", F.lit(1.0)) for m in windows.SPEC.metrics)).toDF(*z.columns)
    athletes_again, bounds_again = scaling.fit_bounds(wild)
    assert bounds.collect() == bounds_again.collect()
    train = athletes.where("split = 'train'").select("athlete_id")
    same = lambda days, b: {(r.athlete_id, r.anchor): r.metrics for r in scaling.scaled_windows(days.join(train, "athlete_id", "left_semi"), b).collect()}
    before = same(z, bounds)
    assert before and before == same(wild, bounds_again)
    assert all(0 <= min(x) and max(x) <= 1 for x in before.values())
    few = z.where(F.col("athlete_id").isin([r.athlete_id for r in tested.collect()]))
    assert scaling.fit_bounds(few)[1].count() == 0


def test_the_scaler_is_stored_for_later_athletes(spark, sf001):
    prepared = training.leak_free_training_data(spark, sf001)
    stored = spark.read.parquet(training.scaler_path(spark, sf001))
    later = scaling.scaled_windows(scaling.zscore_by_entity(windows.core_panel(spark, sf001)), stored)
    both = later.join(prepared, ["athlete_id", "anchor"])
    assert both.where(F.forall(F.zip_with("metrics", "features", lambda a, b: F.abs(a - b) < 1e-9), lambda same: same)).count() == prepared.count() == later.count()


def test_the_first_window_in_order_decides_a_day(spark):
    rng = random.Random(2)
    rows = [(a, anchor, rng.randint(0, 1), [float(rng.randint(0, 9)) for _ in range(70)], rng.random()) for a in range(5) for anchor in range(10, 40) if rng.random() < 0.6]
    expected = {}
    for a, anchor, label, metrics, place in sorted(rows, key=lambda r: r[4]):
        for k in range(7):
            expected.setdefault((a, anchor - 7 + k), (label, *metrics[10 * k : 10 * k + 10]))
    table = spark.createDataFrame(rows, "athlete_id long, anchor long, injury int, metrics array<double>, place double").repartition(4)
    found = {(r[0], r[1]): tuple(r[2:]) for r in panel.ordered_panel(table, F.col("place")).collect()}
    assert found == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exports_keep_their_windows_and_places(spark, sf001, folder):
    base = os.path.join(os.path.dirname(sf001), folder)
    files = read_table(spark, base, "window_csv_files")
    kept = csv_uploads.windows_in_file_order(files).collect()
    loaded = {(r.athlete_id, r.anchor): r.metrics for r in uploads.windows_csv_import(spark, base).collect()}
    assert len(kept) == len(loaded) and {(r.athlete_id, r.anchor): r.metrics for r in kept} == loaded
    bodies = {(r.received_at, r.path): r.body.replace("\r", "").split("\n") for r in files.collect()}
    for row in kept[::7]:
        place = row.place
        header, line = bodies[place.loaded_at, place.path][0].split(","), bodies[place.loaded_at, place.path][place.line - 1].split(",")
        cells = dict(zip(header, line))
        assert (int(cells["Athlete ID"]), int(cells["Date"])) == (row.athlete_id, row.anchor)
    found = uploads.normalise_csv_exports(spark, base)
    assert found.columns == ["athlete_id", "anchor", "injury", "metrics"] and found.count() > 0
    assert found.where(F.exists("metrics", lambda x: (x < 0) | (x > 1))).count() == 0

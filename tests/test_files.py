"""Round trips of the file layouts: wide window CSV, report documents and prediction files."""

import glob
import json
import math
import os
import tempfile

from pyspark.sql import functions as F

from panelrisk.operators import reports as RP
from panelrisk.operators import uploads as U
from panelrisk.sources import files as FL
from panelrisk.sources.tables import SCHEMAS, read_table
from panelrisk.spec import DEFAULT_SPEC as SPEC

CELLS = SPEC.wide_columns()


def _key(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


def _rows(df):
    return sorted((_key(r) for r in df.select("athlete_id", "anchor", "injury", *CELLS).collect()), key=repr)


def test_csv_header_layout():
    header = FL.csv_header()
    assert len(header) == 73
    assert header[:2] == ["nr. sessions", "total km"]
    assert header[10] == "nr. sessions.1" and header[69] == "perceived recovery.6"
    assert header[70:] == ["Athlete ID", "injury", "Date"]


def test_window_csv_round_trip(spark, sf001, odd_dir):
    for base in (sf001, odd_dir):
        windows = read_table(spark, base, "training_windows")
        out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "windows")
        FL.write_windows_csv(windows, out)
        first_part = sorted(glob.glob(os.path.join(out, "part-*.csv")))[0]
        with open(first_part) as fh:
            assert fh.readline().rstrip("\n").split(",") == FL.csv_header()
        back = FL.read_windows_csv(spark, out)
        assert back.columns[:4] == ["athlete_id", "team_id", "anchor", "injury"]
        assert back.columns[-2:] == ["loaded_at", "source_file"]
        assert _rows(back) == _rows(windows)


def test_csv_columns_map_by_position(spark):
    # a two-row export written by hand; cell value = 100 * day block + metric position
    folder = tempfile.mkdtemp(prefix="csv-hand-")
    header = FL.csv_header()
    lines = [",".join(f'"{h}"' if "," in h else h for h in header)]
    for athlete, label, anchor in ((7, 0, 30), (7, 1, 31)):
        cells = [str(100 * k + m) for k in range(SPEC.window) for m in range(len(SPEC.metrics))]
        lines.append(",".join([*cells, str(athlete), str(label), str(anchor)]))
    with open(os.path.join(folder, "export.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    df = FL.read_windows_csv(spark, folder)
    rows = df.orderBy("anchor").collect()
    assert [(r["athlete_id"], r["injury"], r["anchor"]) for r in rows] == [(7, 0, 30), (7, 1, 31)]
    assert rows[0]["sessions_0"] == 0.0 and rows[0]["recovery_0"] == 9.0
    assert rows[0]["sessions_6"] == 600.0 and rows[0]["total_km_3"] == 301.0
    assert rows[0]["source_file"] == "export.csv" and rows[0]["loaded_at"] is not None
    resolved = U.resolve_windows(df)
    assert resolved.count() == 2


def test_report_written_and_read_back(spark):
    folder = tempfile.mkdtemp(prefix="reports-")
    report = spark.createDataFrame(
        [([0.5, 0.4, 0.3], [0.6, 0.45, 0.5], 0.45, 0.47, 3)],
        "train_losses array<double>, val_losses array<double>, min_val_loss double, test_loss double, num_epochs int",
    )
    name = FL.write_report(report, folder, "final_training_report", "08250821")
    assert name == "final_training_report_08250821.json"
    files = RP.read_report_folder(spark, folder)
    latest = RP.latest_report(files).collect()
    assert [(r["kind"], r["stamp"], os.path.basename(r["path"])) for r in latest] == [("final", "08250821", name)]
    curve = RP.learning_curve(files).orderBy("epoch").collect()
    assert [(r["epoch"], r["train_loss"], r["val_loss"]) for r in curve] == [(1, 0.5, 0.6), (2, 0.4, 0.45), (3, 0.3, 0.5)]


def test_report_stamp_has_eight_digits():
    stamp = FL.report_stamp()
    assert len(stamp) == 8 and stamp.isdigit()


def test_prediction_lists_are_paired_by_position(spark):
    folder = tempfile.mkdtemp(prefix="preds-")
    # made-up prediction documents: a column of one-element rows, and a flat pair of unequal length
    with open(os.path.join(folder, "a.json"), "w") as fh:
        json.dump({"predictions": [[0.1], [0.7], [0.2]], "ground_truth": [0.0, 1.0, 0.25]}, fh, indent=4)
    with open(os.path.join(folder, "b.json"), "w") as fh:
        json.dump({"predictions": [[0.9], [0.3]], "ground_truth": [[1.0]]}, fh, indent=4)
    got = sorted(
        (r["source_file"], r["position"], r["ground_truth"], r["prediction"]) for r in FL.read_predictions(spark, folder).collect()
    )
    assert got == [
        ("a.json", 0, 0.0, 0.1),
        ("a.json", 1, 1.0, 0.7),
        ("a.json", 2, 0.25, 0.2),
        ("b.json", 0, 1.0, 0.9),
        ("b.json", 1, None, 0.3),
    ]


def test_keyed_predictions_round_trip(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="keyed-"), "inference_results")
    scored = spark.createDataFrame([(1, 10, 0.2, 0.25), (2, 11, 0.9, 0.8)], "athlete_id long, anchor long, target double, prediction double")
    FL.write_predictions(scored, path, 5)
    back = spark.read.parquet(path).orderBy("athlete_id").collect()
    assert [tuple(r) for r in back] == [(5, 1, 10, 0.2, 0.25), (5, 2, 11, 0.9, 0.8)]
    assert spark.read.parquet(path).columns == SCHEMAS["inference_results"].names


def test_indented_report_files_are_read_whole(spark):
    folder = tempfile.mkdtemp(prefix="cv-files-")
    # a made-up cross-validation report, pretty-printed over many lines as a notebook would save it
    doc = {
        "architecture=['lstm'], optimiser_params={'lr': 0.001}": {
            "val_losses": [0.007, 0.006, 0.0065], "mean_val_loss": 0.0065, "stdv_val_loss": 0.000408, "num_epochs": 40,
        },
        "architecture=['transformer'], optimiser_params={'lr': 0.001}": {
            "val_losses": [0.0055, 0.0056, 0.0054], "mean_val_loss": 0.0055, "stdv_val_loss": 0.000082, "num_epochs": 35,
        },
    }
    with open(os.path.join(folder, "cross_validation_report_base_08241239.json"), "w") as fh:
        json.dump(doc, fh, indent=2)
    files = RP.read_report_folder(spark, folder)
    assert files.count() == 1
    rows = RP.cv_rows(files)
    assert rows.count() == 6
    best = RP.leaderboard(files).orderBy("mean_val_loss").first()
    assert best["config"].startswith("architecture=['transformer']")


def test_exported_cv_reports_are_recognised(spark, sf001):
    from panelrisk.plans import logs
    from panelrisk.session import output_root

    entries = logs.cv_report_export(spark, sf001)
    files = RP.with_kind(RP.read_report_folder(spark, f"{output_root(spark).rstrip('/')}/reports"))
    found = {(r["kind"], len(r["stamp"])) for r in files.where(F.col("kind").isNotNull()).collect()}
    modes = {r["mode"] for r in entries.select("mode").distinct().collect()}
    assert {(f"cv_{m}", 8) for m in modes} <= found


def test_csv_export_normalises_like_the_table(spark, sf001):
    from panelrisk.operators import panel as P
    from panelrisk.operators import scaling as S
    from panelrisk.plans import windows

    clean = U.resolve_windows(read_table(spark, sf001, "training_windows"))
    wide = clean.select("athlete_id", "anchor", "injury", *[F.col("metrics")[i].alias(c) for i, c in enumerate(CELLS)])
    out = os.path.join(tempfile.mkdtemp(prefix="csv-norm-"), "exports")
    FL.write_windows_csv(wide, out)
    panel = P.daily_panel(U.resolve_windows(FL.read_windows_csv(spark, f"{out}/*.csv")))
    via_csv = S.normalise_windows(panel.select("athlete_id", "t", "label", *SPEC.metrics)).select("athlete_id", "anchor", "injury", "metrics")
    direct = windows.normalise_windows(spark, sf001).select("athlete_id", "anchor", "injury", "metrics")
    assert via_csv.count() == direct.count() > 0
    assert via_csv.exceptAll(direct).count() == 0 and direct.exceptAll(via_csv).count() == 0

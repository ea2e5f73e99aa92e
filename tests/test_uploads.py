"""Clean tables, merges, streams and CSV loads on small invented uploads."""

import csv
import datetime as dt
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from panelrisk.operators import csv_uploads as C
from panelrisk.operators import uploads as U
from panelrisk.plans import logs, uploads
from panelrisk.sources.files import count_prediction_files, csv_header
from panelrisk.sources.tables import TRAINING_WINDOWS, read_table
from panelrisk.streaming import uploads as SU


def upload(athlete, anchor, day, value=1.0, injury=0, source="a.csv"):
    return (athlete, 7, anchor, injury, *[value] * 70, dt.datetime(2024, 1, day), source)


def rows(spark, data):
    return spark.createDataFrame(data, TRAINING_WINDOWS)


FIRST = [upload(1, 10, 1), upload(1, 10, 1), upload(2, 10, 1), upload(3, 10, 2), upload(3, 10, 2, 5.0), upload(4, 10, 1, -1.0), upload(5, 10, 1, injury=2)]
LATER = [upload(1, 10, 3, 2.0), upload(2, 10, 3, float("nan")), upload(6, 900_000, 3), upload(3, 11, 1)]


def shown(df):
    return sorted((r["athlete_id"], r["anchor"], r["metrics"][0]) for r in df.collect())


def test_clean_table_and_quarantine_reasons(spark, scratch_dir):
    clean, bad = f"{scratch_dir}/t1/clean", f"{scratch_dir}/t1/bad"
    for version in range(2):
        assert shown(U.write_clean_table(rows(spark, FIRST), clean, bad)) == [(1, 10, 1.0), (2, 10, 1.0)]
        assert U.current_version(spark, clean) == version
    reasons = spark.read.parquet(f"{bad}/version=1").select("athlete_id", "reason").distinct().collect()
    assert sorted(map(tuple, reasons)) == [(3, U.REASON_TIE), (4, U.REASON_METRIC), (5, U.REASON_LABEL)]


def test_uploads_cross_the_network_once_and_many_copies_are_combined_first(spark, sf001, monkeypatch):
    raw = read_table(spark, sf001, "training_windows")
    once = U.resolve_windows(raw)
    assert once._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    monkeypatch.setattr(U, "MOST_UPLOADS", 10)
    combined = U.resolve_windows(raw)
    assert combined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert once.count() == combined.count() > 0 and once.exceptAll(combined).isEmpty()


def test_rows_of_several_batches_are_combined_without_sorting_them_before_the_shuffle(spark, sf001):
    parts = U.newest_raw_uploads(read_table(spark, sf001, "training_windows"), False).localCheckpoint()
    plan = U.combine_newest(parts)._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan[plan.index("Exchange") :]


def test_more_uploads_are_dealt_to_more_tasks(spark, sf001, monkeypatch):
    raw = read_table(spark, sf001, "training_windows")
    monkeypatch.setattr(U, "TASK_UPLOADS", 100)
    assert U.resolve_windows(raw).rdd.getNumPartitions() == -(-raw.count() // 100)


def test_uploads_are_not_shuffled_again_to_set_few_rejected_pairs_aside(spark, sf001, scratch_dir, monkeypatch):
    plans, write = [], U.write_snapshot
    monkeypatch.setattr(U, "write_snapshot", lambda df, root: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df, root))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        U.write_clean_table(read_table(spark, sf001, "training_windows"), f"{scratch_dir}/few/clean", f"{scratch_dir}/few/quarantine")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plans[0] and "Exchange hashpartitioning" not in plans[0]


def test_merging_a_batch_again_changes_nothing(spark, scratch_dir):
    root = f"{scratch_dir}/t2"
    U.write_snapshot(U.ingest_uploads(rows(spark, FIRST)), root)
    once = U.upsert_clean_table(spark, root, rows(spark, LATER)).collect()
    again = U.upsert_clean_table(spark, root, rows(spark, LATER)).collect()
    assert sorted(once) == sorted(again) and U.current_version(spark, root) == 1
    assert sorted((r["athlete_id"], r["anchor"], r["metrics"][0], r["was_updated"]) for r in once) == [
        (1, 10, 2.0, True), (2, 10, 1.0, False), (3, 11, 1.0, True), (6, 900_000, 1.0, True)
    ]


def test_restarted_stream_keeps_rows_behind_a_far_future_anchor(spark, scratch_dir):
    root = f"{scratch_dir}/t3"
    for batch in (LATER, FIRST):
        rows(spark, batch).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        SU.start_clean_table_stream(spark, f"{root}/landing", f"{root}/log", f"{root}/checkpoint").awaitTermination()
    assert shown(SU.clean_table(spark, f"{root}/log")) == shown(U.ingest_uploads(rows(spark, FIRST + LATER)))
    assert {r["athlete_id"] for r in SU.quarantine_table(spark, f"{root}/log").collect()} == {2, 3, 4, 5}


def expected_import(files):
    """The clean table of CSV exports, worked out row by row."""
    names, number = csv_header(), re.compile(C.NUMBER)
    found = {}
    for f in files:
        lines = list(csv.reader(io.StringIO(f["body"] or "")))
        if not lines or sorted(lines[0]) != sorted(names):
            continue
        for line in lines[1:]:
            cell = dict(zip(lines[0], line))
            fixed = [cell.get(n) or "" for n in names[70:]]
            if len(line) != 73 or not all(re.fullmatch("[+-]?[0-9]+", c) for c in fixed) or not all(number.match(cell[n]) for n in names[:70]):
                continue
            values = tuple(float(cell[n]) if cell[n] else None for n in names[:70])
            found.setdefault((int(fixed[0]), int(fixed[2])), []).append((f["received_at"], int(fixed[1]), f["team_id"], values))
    out = {}
    for key, versions in found.items():
        last = max(v[0] for v in versions)
        newest = {v for v in versions if v[0] == last}
        _, label, team, values = next(iter(newest))
        if len(newest) == 1 and label in (0, 1) and all(v is not None and v >= 0 for v in values):
            out[key] = (team, label, values, last, len(versions))
    return out


def test_csv_import_matches_a_row_by_row_reading(spark, sf001):
    files = spark.read.parquet(f"{sf001}/window_csv_files.parquet").collect()
    expected = expected_import(files)
    for _ in range(2):
        got = uploads.windows_csv_import(spark, sf001).collect()
        assert expected and len(got) == len(expected)
        assert {(r["athlete_id"], r["anchor"]): (r["team_id"], r["injury"], tuple(r["metrics"]), r["loaded_at"], r["n_copies"]) for r in got} == expected


def test_csv_import_by_column_name_and_quarantine(spark, scratch_dir):
    names = csv_header()
    swapped = [names[1], names[0], *names[2:]]
    line = ",".join(["5", "3", *["1"] * 68, "1", "0", "20"])
    body = "\r\n".join([",".join(swapped), line, line[:-5], ""])
    old = ",".join(["RPE", *names[1:]]) + "\n" + line
    when = dt.datetime(2024, 1, 1)
    files = spark.createDataFrame([("a", 1, when, body), ("b", 1, when, old), ("c", 1, when, None)], "path string, team_id long, received_at timestamp, body string")
    got = C.load_window_files(files, f"{scratch_dir}/t4/clean", f"{scratch_dir}/t4/bad").collect()
    assert [(r["athlete_id"], r["anchor"], r["metrics"][:2], r["n_copies"]) for r in got] == [(1, 20, [3.0, 5.0], 1)]
    bad = spark.read.parquet(f"{scratch_dir}/t4/bad/version=0").select("path", "line", "reason").collect()
    assert sorted(map(str, map(tuple, bad))) == sorted(map(str, [("a", 3, C.REASON_LINE), ("b", None, C.REASON_HEADER), ("c", None, C.REASON_HEADER)]))


def test_csv_lines_are_split_once_whatever_is_filtered(spark, sf001):
    rows = C.parse_window_files(read_table(spark, sf001, "window_csv_files"))
    plan = rows.where("reason is null and metrics is not null")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(text") == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_prediction_pairs_cover_every_readable_file(spark, folder):
    assert logs.prediction_file_pairs(spark, os.path.join(data_root(), folder)).where(F.col("position") < 0).isEmpty()


def test_prediction_files_with_nulls_and_unequal_lists(spark):
    from panelrisk.sources.files import pair_predictions

    bodies = ['{"predictions": [[0.5], [NaN], null, 1], "ground_truth": [1, 0.25, 0]}', '{"predictions": [[0.5]', None, "[1]", '{"predictions": []}', '{"predictions": [[2]], "ground_truth": [3]}']
    files = spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "path string, body string")
    got = sorted(map(str, map(tuple, pair_predictions(files).collect())))
    nan = float("nan")
    assert got == sorted(map(str, [("0", 0, 0.5, 1.0, False), ("0", 1, nan, 0.25, False), ("0", 2, None, 0.0, False), ("0", 3, 1.0, None, False), ("5", 0, 2.0, 3.0, True)]))
    assert tuple(count_prediction_files(files).first()) == (6, 4, 1)

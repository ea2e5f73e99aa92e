"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "training_windows teams model_configs athletes window_scores feature_gains fit_history "
    "report_files inference_results"
).split()


class Result:
    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = rows

    def __len__(self):
        return len(self.rows)


def duck(base: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Result(cols, cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return [_norm(x) for x in v.values()]
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return [_norm(x) for x in v]
    return v


def _same(a, b, tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same(spark_df, expected: Result, keys: list[str], tol: float = 1e-9) -> None:
    cols = spark_df.columns
    assert sorted(cols) == sorted(expected.columns), (cols, expected.columns)
    pos = [expected.columns.index(c) for c in cols]
    idx = [cols.index(k) for k in keys]

    def order(rows):
        return sorted(rows, key=lambda r: tuple(str(r[i]) for i in idx))

    got = order([tuple(_norm(v) for v in r) for r in spark_df.collect()])
    exp = order([tuple(_norm(r[p]) for p in pos) for r in expected.rows])
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        for c, x, y in zip(cols, g, e):
            assert _same(x, y, tol), (c, x, y, [g[i] for i in idx])

"""Loading wide window CSV exports, held as one text per file, into the clean window table.

Columns are matched by header name, in any order.  Files with other
headers, broken lines and rejected (athlete, anchor) pairs go to a
quarantine table with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.operators import uploads as U
from panelrisk.session import cut_lineage
from panelrisk.sources.files import csv_header
from panelrisk.spec import DEFAULT_SPEC, PanelSpec

REASON_HEADER = "unknown_header"
REASON_LINE = "broken_line"

NUMBER = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)?$"


def parse_window_files(files: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Every line of ``files`` (path, team_id, received_at, body) as a window row with a rejection ``reason``.

    A line counts with all 73 fields, whole numbers as athlete, label and
    anchor, and metrics that are numbers, NaN or empty.  A file with an
    unknown header gives one row without a line number.
    """
    names = csv_header(spec)
    lines = F.split(F.regexp_replace("body", r"[\r\n]+$", ""), r"\r?\n")
    # Many files can lie in one part of the table, whose task would parse them all.
    split = files.repartition("path").select("path", "team_id", F.col("received_at").alias("loaded_at"), lines.alias("lines"))
    split = split.withColumn("header", F.split(F.get("lines", F.lit(0)), ","))
    known = F.coalesce(F.array_sort("header") == F.array(*[F.lit(n) for n in sorted(names)]), F.lit(False))
    places = F.transform(F.array(*[F.lit(n) for n in names]), lambda n: F.array_position("header", n).cast("int") - 1)
    # Once per file: what stands beside a generator is worked out for each of its rows.
    split = split.select("path", "team_id", "loaded_at", "lines", known.alias("known"), places.alias("places"))
    lines = F.when(F.col("known"), F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0))))
    rows = split.select("path", "team_id", "loaded_at", "known", "places", F.posexplode_outer(lines).alias("line", "text")).where("not known or line is not null")

    n = spec.n_features

    def whole(cell: Column) -> Column:
        return F.when(cell.rlike(r"^[+-]?[0-9]+$"), cell.try_cast("long"))

    def in_order(cells: Column) -> Column:
        return F.when(F.size(cells) == len(names), F.transform("places", lambda p: F.get(cells, p)))

    def values(cells: Column) -> Column:
        metrics = F.slice(cells, 1, n)
        return F.struct(
            *[whole(F.get(cells, F.lit(n + k))).alias(name) for k, name in enumerate((spec.entity, spec.label, spec.anchor))],
            F.when(F.forall(metrics, lambda c: c.rlike(NUMBER)), F.transform(metrics, lambda c: c.try_cast("double"))).alias("metrics"),
        )

    # Each step works on the one element of an array, and the result is unpacked by a generator: filters on its
    # columns then stay behind it.  Otherwise they would split the whole line again for every cell.
    parsed = F.transform(F.transform(F.array(F.split("text", ",")), in_order), values)
    out = rows.select("path", (F.col("line") + 2).alias("line"), "known", "team_id", "loaded_at", F.inline_outer(parsed))
    complete = F.col(spec.entity).isNotNull() & F.col(spec.label).isNotNull() & F.col(spec.anchor).isNotNull() & F.col("metrics").isNotNull()
    reason = F.when(~F.col("known"), F.lit(REASON_HEADER)).when(~complete, F.lit(REASON_LINE))
    return out.withColumn("reason", reason).drop("known")


def load_window_files(files: DataFrame, clean_path: str, quarantine_path: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Resolve re-sent rows across ``files``; store the clean and the quarantine table and return the clean one.

    Both become new snapshots, and the same files give the same rows again.
    Quarantine rows name a file, a line of a file or an (athlete, anchor).
    """
    parsed = parse_window_files(files, spec)
    rows = parsed.where("reason is null").withColumn("source_file", F.lit(None).cast("string"))
    picked = cut_lineage(U.judge_newest(U.newest_uploads(rows, spec), spec))
    keys = [spec.entity, spec.anchor]
    quarantine = parsed.where("reason is not null").select("path", "line", *keys, "reason")
    U.write_snapshot(quarantine.unionByName(picked.where("reason is not null").select(*keys, "reason"), allowMissingColumns=True), quarantine_path)
    clean = picked.where("reason is null").withColumn(spec.label, F.col(spec.label).cast("int"))
    return U.write_snapshot(clean.select(*U.CLEAN_COLUMNS, "n_copies"), clean_path)


def windows_in_file_order(files: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The windows that ``load_window_files`` keeps, each with the ``place`` of its line.

    Places order files by arrival, then path, and lines as in the file; of equal winning lines the first counts.
    """
    rows = parse_window_files(files, spec).where("reason is null").withColumn("source_file", F.lit(None).cast("string"))
    keys = [spec.entity, spec.anchor, "loaded_at"]
    kept = U.judge_newest(U.newest_uploads(rows, spec), spec).where("reason is null").select(*keys, F.col(spec.label).cast("int"), "metrics")
    places = rows.groupBy(*keys).agg(F.min(F.struct("loaded_at", "path", "line")).alias("place"))
    return kept.join(places, keys)

"""File layouts outside the Parquet tables: the wide window CSV, report files and prediction files.

The wide CSV is how training windows are exported by the data-collection
tool: a header row and 73 columns, seven blocks of the ten daily metrics
(oldest day first), then the athlete id, the label and the anchor day.
The first block has bare metric names; later blocks repeat them with the
suffixes ``.1`` to ``.6``.  Column names hold dots and spaces, which Spark
would read as field access, so the reader applies a schema by position and
renames to the package's ``<metric>_<k>`` names.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelrisk.operators.ranking import consecutive_ids
from panelrisk.session import stored_table, tasks_for
from panelrisk.spec import DEFAULT_SPEC, PanelSpec

# Header names of the ten daily metrics in the wide CSV, in column order
# (they map one to one onto panelrisk.spec.METRICS).
CSV_METRIC_HEADERS: tuple[str, ...] = (
    "nr. sessions",
    "total km",
    "km Z3-4",
    "km Z5-T1-T2",
    "km sprinting",
    "strength training",
    "hours alternative",
    "perceived exertion",
    "perceived trainingSuccess",
    "perceived recovery",
)

# Header names of the three trailing columns: athlete id, label, anchor day.
CSV_FIXED_HEADERS: tuple[str, str, str] = ("Athlete ID", "injury", "Date")

# Windows that one task sorts and writes to one file of an export.
FILE_WINDOWS = 200_000

# File-name stamp of report files: month, day, hour, minute.
REPORT_STAMP_FORMAT = "%m%d%H%M"


def csv_header(spec: PanelSpec = DEFAULT_SPEC) -> list[str]:
    """The 73 header names of the wide CSV, in file order."""
    if len(spec.metrics) != len(CSV_METRIC_HEADERS):
        raise ValueError("the wide CSV layout has exactly ten metrics")
    cells = [name if k == 0 else f"{name}.{k}" for k in range(spec.window) for name in CSV_METRIC_HEADERS]
    return [*cells, *CSV_FIXED_HEADERS]


def _csv_schema(spec: PanelSpec) -> T.StructType:
    fields = [T.StructField(c, T.DoubleType(), True) for c in spec.wide_columns()]
    fields += [
        T.StructField(spec.entity, T.LongType(), True),
        T.StructField(spec.label, T.IntegerType(), True),
        T.StructField(spec.anchor, T.LongType(), True),
    ]
    return T.StructType(fields)


def read_windows_csv(spark: SparkSession, path: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Read wide window CSV files into the window-table layout.

    Columns are taken by position and the header line is skipped, so repeated
    or dotted header names cannot clash; a broken line ends the read with an
    error.  ``operators.csv_uploads`` matches columns by name instead and
    quarantines broken lines.  The
    result has the training-window columns: ``team_id`` is null (the CSV
    carries none), ``loaded_at`` is the file's modification time and
    ``source_file`` its name, so the cleaning jobs can resolve re-sent rows
    across several exported files.  ``path`` may be a file, a folder or a glob.
    """
    raw = (
        spark.read.option("header", True)
        .option("enforceSchema", True)
        .option("mode", "FAILFAST")
        .schema(_csv_schema(spec))
        .csv(path)
    )
    return raw.select(
        spec.entity,
        F.lit(None).cast("long").alias("team_id"),
        spec.anchor,
        spec.label,
        *spec.wide_columns(),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]*)$", 1).alias("source_file"),
    )


def write_windows_csv(windows: DataFrame, path: str, spec: PanelSpec = DEFAULT_SPEC) -> None:
    """Write a window table as wide CSV files with the 73-column header (one file per partition)."""
    names = csv_header(spec)
    cols = [*spec.wide_columns(), spec.entity, spec.label, spec.anchor]
    windows.select(*[F.col(c).alias(n) for c, n in zip(cols, names)]).write.mode("overwrite").option("header", True).csv(path)


def export_masked_windows(windows: DataFrame, path: str, ids_path: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Write clean windows as wide CSV files that name no athlete, and the list of masked ids to ``ids_path``.

    Masked ids run from 0 without gaps in the order of the athlete ids.  Lines are in the order of masked
    id and anchor, within and across files.  Returns masked_id, anchor, injury and metrics of all windows.
    """
    windows = stored_table(windows.select(spec.entity, spec.anchor, spec.label, "metrics"), "windows")
    consecutive_ids(windows, spec.entity, "masked_id").write.parquet(ids_path)
    masked = windows.join(windows.sparkSession.read.parquet(ids_path), spec.entity).select("masked_id", spec.anchor, spec.label, "metrics")
    cells = [F.col("metrics")[k].alias(c) for k, c in enumerate(spec.wide_columns())]
    order = ["masked_id", spec.anchor]
    dealt = masked.repartitionByRange(tasks_for(windows.sparkSession, windows.count(), FILE_WINDOWS), *order)
    lines = dealt.sortWithinPartitions(*order).select(*cells, F.col("masked_id").alias(spec.entity), spec.label, spec.anchor)
    write_windows_csv(lines, path, spec)
    return masked


def report_stamp(when: datetime | None = None) -> str:
    """The ``MMDDHHMM`` stamp a report file name carries."""
    return (when or datetime.now(timezone.utc)).strftime(REPORT_STAMP_FORMAT)


def write_report(report: DataFrame, folder: str, kind: str, stamp: str) -> str:
    """Write each row of ``report`` as one JSON report document named ``<kind>_<stamp>.json``.

    ``kind`` is ``final_training_report``, ``cross_validation_report_base``
    or ``cross_validation_report_fine``.  The document is written by the
    executors into ``<folder>/name=<kind>_<stamp>.json/``, the layout that
    ``operators.reports.read_report_folder`` reads back as report files.
    Returns the file name.
    """
    name = f"{kind}_{stamp}.json"
    report.select(F.lit(name).alias("name"), F.to_json(F.struct(*report.columns)).alias("value")).write.mode(
        "append"
    ).partitionBy("name").text(folder)
    return name


def write_predictions(scored: DataFrame, path: str, run_id: int, keys: tuple[str, ...] = ("athlete_id", "anchor")) -> None:
    """Write test predictions with their ground truth as keyed rows (the ``inference_results`` table).

    One row per window, written in parallel; no list of all predictions is
    ever assembled in one place.
    """
    scored.select(
        F.lit(run_id).cast("long").alias("run_id"),
        *keys,
        F.col("target").alias("ground_truth"),
        "prediction",
    ).write.mode("overwrite").parquet(path)


def _numbers(items: str) -> Column:
    """JSON texts of numbers or of lists of numbers as one flat ``array<double>``; a null keeps its place."""

    def parts(text: Column) -> Column:
        cells = F.filter(F.split(F.regexp_replace(text, r'[\[\]"\s]', ""), ","), lambda c: c != "")
        return F.coalesce(F.transform(cells, lambda c: c.try_cast("double")), F.array(F.lit(None).cast("double")))

    return F.flatten(F.transform(items, parts))


def parse_prediction_files(files: DataFrame) -> DataFrame:
    """The flat lists ``predictions`` and ``ground_truth`` of every file (path, body), both null in a broken one."""
    schema = "predictions array<string>, ground_truth array<string>, broken string"
    parsed = files.select("path", F.from_json("body", schema, {"columnNameOfCorruptRecord": "broken"}).alias("d"))
    whole = F.col("d.broken").isNull() & F.col("d.predictions").isNotNull() & F.col("d.ground_truth").isNotNull()
    return parsed.select("path", *[F.when(whole, _numbers(f"d.{c}")).alias(c) for c in ("predictions", "ground_truth")])


def pair_predictions(files: DataFrame) -> DataFrame:
    """The two lists of every prediction file paired by position: path, position, prediction, ground_truth, equal_length.

    Pairs beyond the shorter list keep a null on the missing side.  Broken
    files give no rows; ``count_prediction_files`` counts them.
    """
    zipped = F.arrays_zip(F.col("predictions").alias("prediction"), F.col("ground_truth").alias("ground_truth"))
    equal = (F.size("predictions") == F.size("ground_truth")).alias("equal_length")
    return parse_prediction_files(files).select("path", equal, F.posexplode(zipped).alias("position", "pair")).select(
        "path", "position", "pair.prediction", "pair.ground_truth", "equal_length"
    )


def count_prediction_files(files: DataFrame) -> DataFrame:
    """One row: how many prediction files there are, how many are skipped as broken and how many have lists of unequal length."""
    return parse_prediction_files(files).agg(
        F.count("*").alias("n_files"),
        F.count_if(F.col("predictions").isNull()).alias("n_skipped"),
        F.count_if(F.size("predictions") != F.size("ground_truth")).alias("n_unequal_length"),
    )


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read prediction files holding two parallel lists, as a single-machine trainer writes them.

    Returns ``source_file, position, ground_truth, prediction``, paired as
    by ``pair_predictions``.  Each file is parsed by one task; many files
    are read in parallel.
    """
    name = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]*)$", 1).alias("path")
    files = spark.read.text(path, wholetext=True).select(name, F.col("value").alias("body"))
    return pair_predictions(files).select(F.col("path").alias("source_file"), "position", "ground_truth", "prediction")

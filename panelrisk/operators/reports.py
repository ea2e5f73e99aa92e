"""Experiment report files: cross-validation and final-training JSON documents.

A report file arrives as ``(path, body)``.  Cross-validation bodies map a
configuration text ``architecture=[...], optimiser_params={...}`` (Python
literals) to its fold losses; final-training bodies hold per-epoch loss
arrays.  File names carry a ``MMDDHHMM`` stamp without a year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CV_ENTRY = "struct<val_losses: array<double>, mean_val_loss: double, stdv_val_loss: double, num_epochs: int>"
CV_SCHEMA = f"map<string, {CV_ENTRY}>"
FINAL_SCHEMA = (
    "struct<train_losses: array<double>, val_losses: array<double>, min_val_loss: double, "
    "test_loss: double, num_epochs: int>"
)

# Report kinds and the file-name pattern of each (the stamp is eight digits).
KIND_PATTERNS = {
    "cv_base": r"^cross_validation_report_base_([0-9]{8})\.json$",
    "cv_fine": r"^cross_validation_report_fine_([0-9]{8})\.json$",
    "final": r"^final_training_report_([0-9]{8})\.json$",
}


def file_name(path: str | Column = "path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"([^/]*)$", 1)


def with_kind(files: DataFrame) -> DataFrame:
    """Adds ``name``, ``kind`` and ``stamp``; names matching no kind get a null kind."""
    name = file_name()
    kind = None
    for k, pattern in KIND_PATTERNS.items():
        kind = (F.when(name.rlike(pattern), F.lit(k)) if kind is None else kind.when(name.rlike(pattern), F.lit(k)))
    stamp = F.regexp_extract(name, r"_([0-9]{8})\.json$", 1)
    return files.select("*", name.alias("name"), kind.alias("kind"), F.when(kind.isNotNull(), stamp).alias("stamp"))


def is_json_object(body: str | Column = "body") -> Column:
    """True when the text parses as a JSON object (truncated documents do not)."""
    b = F.col(body) if isinstance(body, str) else body
    return F.json_object_keys(b).isNotNull()


def read_report_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, body)`` for every file below ``folder``, one row per file.

    Reports written by this package are folders named like the report
    file (``name=<file>``, Spark writes part files inside); such a part
    file is reported under ``<folder>/<file>``.
    """
    raw = (
        spark.read.option("recursiveFileLookup", True)
        .text(folder, wholetext=True)
        .select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("body"))
        .where(~file_name("file").startswith("_") & ~file_name("file").startswith("."))
    )
    part_of = F.regexp_extract("file", r"^(.*)/(name=)?([^/]*)/part-[^/]*$", 1)
    report = F.regexp_extract("file", r"^(.*)/(name=)?([^/]*)/part-[^/]*$", 3)
    path = F.when(report != "", F.concat(part_of, F.lit("/"), report)).otherwise(F.col("file"))
    return raw.select(path.alias("path"), "body")


def latest_report(files: DataFrame) -> DataFrame:
    """Per kind, the file with the greatest stamp as text (ties to the smallest path)."""
    typed = with_kind(files.select("path", "body")).where(F.col("kind").isNotNull())
    slim = typed.select("kind", "stamp", "path", is_json_object().alias("valid_json"))
    order = Window.partitionBy("kind").orderBy(F.col("stamp").desc(), F.col("path").asc())
    return slim.withColumn("rn", F.row_number().over(order)).where("rn = 1").drop("rn")


def cv_rows(files: DataFrame) -> DataFrame:
    """One row per (file, config, fold) of parseable cross-validation files."""
    cv = files.where(file_name().startswith("cross_validation_report_") & is_json_object())
    parsed = cv.select("path", F.from_json("body", CV_SCHEMA).alias("m"))
    entries = parsed.select("path", F.explode("m").alias("config", "e"))
    return entries.select(
        "path",
        "config",
        F.posexplode("e.val_losses").alias("fold", "val_loss"),
        F.col("e.mean_val_loss").alias("mean_val_loss"),
        F.col("e.stdv_val_loss").alias("stdv_val_loss"),
        F.col("e.num_epochs").alias("num_epochs"),
    ).select("path", "config", F.col("fold").cast("int").alias("fold"), "val_loss", "mean_val_loss", "stdv_val_loss", "num_epochs")


def unparseable_reports(files: DataFrame, prefix: str = "cross_validation_report_") -> DataFrame:
    """Report files of a kind whose body is not a JSON object, with their size."""
    return files.where(file_name().startswith(prefix) & ~is_json_object()).select("path", F.length("body").alias("n_chars"))


def final_reports(files: DataFrame) -> DataFrame:
    """Parsed final-training reports: ``path, stamp, r`` where ``r`` holds the arrays and scalars."""
    fin = files.where(file_name().startswith("final_training_report_") & is_json_object())
    return fin.select(
        "path",
        F.regexp_extract(file_name(), r"([0-9]{8})\.json$", 1).alias("stamp"),
        F.from_json("body", FINAL_SCHEMA).alias("r"),
    )


def learning_curve(files: DataFrame) -> DataFrame:
    """Per final report and epoch (from 1): training and validation loss, null past a shorter array."""
    fin = final_reports(files).where(F.col("r.train_losses").isNotNull() & F.col("r.val_losses").isNotNull())
    return fin.select(
        "path",
        F.posexplode(F.arrays_zip(F.col("r.train_losses").alias("tr"), F.col("r.val_losses").alias("va"))).alias("i", "z"),
        F.col("r.test_loss").alias("test_loss"),
        F.col("r.min_val_loss").alias("min_val_loss"),
    ).select(
        "path",
        (F.col("i") + 1).cast("int").alias("epoch"),
        F.col("z.tr").alias("train_loss"),
        F.col("z.va").alias("val_loss"),
        "test_loss",
        "min_val_loss",
    )


def final_report_summary(files: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Per final report: stated figures next to those computed from its arrays."""
    fin = final_reports(files)
    computed = F.array_min("r.val_losses")
    return fin.select(
        "path",
        "stamp",
        F.col("r.num_epochs").alias("num_epochs"),
        F.size("r.val_losses").alias("n_val"),
        F.array_position("r.val_losses", computed).cast("int").alias("best_epoch"),
        computed.alias("computed_min_val_loss"),
        F.col("r.min_val_loss").alias("min_val_loss"),
        F.col("r.test_loss").alias("test_loss"),
        (F.abs(F.col("r.min_val_loss") - computed) <= tolerance).alias("min_matches"),
    )


def rank_configs(rows: DataFrame) -> DataFrame:
    """Number each file's configs 1..K by ascending mean loss, ties by config text; tag every fold row."""
    configs = rows.select("path", "config", "mean_val_loss").distinct()
    order = Window.partitionBy("path").orderBy(F.col("mean_val_loss").asc_nulls_last(), "config")
    ranked = configs.select("path", "config", F.row_number().over(order).cast("int").alias("rank"))
    return rows.join(ranked, ["path", "config"]).select("path", "config", "fold", "val_loss", "mean_val_loss", "rank")


def latest_cv_files(files: DataFrame) -> DataFrame:
    """The newest parseable base and fine cross-validation file: ``kind, path``."""
    typed = with_kind(files.select("path", "body")).where(F.col("kind").isin("cv_base", "cv_fine") & is_json_object())
    order = Window.partitionBy("kind").orderBy(F.col("stamp").desc(), F.col("path").asc())
    return typed.select("kind", "path", F.row_number().over(order).alias("rn")).where("rn = 1").drop("rn")


def leaderboard(files: DataFrame, k: int | None = None) -> DataFrame:
    """Configs of the newest base and fine reports ranked by mean loss (all, or the best ``k``)."""
    latest = latest_cv_files(files)
    rows = cv_rows(files.join(latest.select("path"), "path", "left_semi"))
    configs = rows.select("path", "config", "mean_val_loss", "stdv_val_loss", "num_epochs").distinct().join(latest, "path")
    order = Window.partitionBy("kind").orderBy(F.col("mean_val_loss").asc_nulls_last(), "config")
    board = configs.select(
        "kind", "config", "mean_val_loss", "stdv_val_loss", "num_epochs", F.row_number().over(order).cast("int").alias("rank")
    )
    return board if k is None else board.where(F.col("rank") <= k)


def top_config_folds(files: DataFrame, k: int = 5) -> DataFrame:
    """Every fold loss of the ``k`` best configs in the newest base and fine reports."""
    latest = latest_cv_files(files)
    rows = cv_rows(files.join(latest.select("path"), "path", "left_semi")).join(latest, "path")
    board = leaderboard(files, k).select("kind", "config", "rank")
    return rows.join(board, ["kind", "config"]).select("kind", "config", "rank", "fold", "val_loss")


def loss_distribution(rows: DataFrame) -> DataFrame:
    """Box-plot figures per (file, config): quartiles (linear interpolation), whiskers at 1.5 IQR, outliers."""
    agg = rows.groupBy("path", "config").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("val_loss", [0.25, 0.5, 0.75]).alias("q"),
        F.collect_list("val_loss").alias("v"),
    )
    q1, med, q3 = F.col("q")[0], F.col("q")[1], F.col("q")[2]
    iqr = q3 - q1
    lo, hi = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    return agg.select(
        "path",
        "config",
        "n",
        q1.alias("q1"),
        med.alias("median"),
        q3.alias("q3"),
        iqr.alias("iqr"),
        F.array_min(F.filter("v", lambda x: x >= lo)).alias("whisker_low"),
        F.array_max(F.filter("v", lambda x: x <= hi)).alias("whisker_high"),
        F.size(F.filter("v", lambda x: (x < lo) | (x > hi))).cast("long").alias("n_outliers"),
    )


def python_literal_to_json(text: str | Column) -> Column:
    """Re-encode a Python literal (lists, dicts, quoted strings, numbers, True/False/None) as compact JSON.

    The text is split into quoted strings, in either kind of quotes, and the
    pieces between them.  Strings get double quotes and JSON escapes; the
    pieces lose their spaces and have True/False/None spelled the JSON way.
    Number text is kept as written.
    """
    t = F.col(text) if isinstance(text, str) else text
    pieces = F.regexp_extract_all(t, F.lit(r"""('(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|[^'"]+)"""), 1)

    def convert(p: Column) -> Column:
        inner = F.substring(p, F.lit(2), F.length(p) - 2)
        inner = F.regexp_replace(inner, r"""(\\[^'"])|\\(['"])""", "$1$2")
        inner = F.regexp_replace(inner, r"(?<!\\)((?:\\\\)*)\\x", r"$1\\u00")
        quoted = F.concat(F.lit('"'), F.regexp_replace(inner, '"', r'\\"'), F.lit('"'))
        bare = F.regexp_replace(p, r"\s+", "")
        bare = F.regexp_replace(F.regexp_replace(F.regexp_replace(bare, r"\bTrue\b", "true"), r"\bFalse\b", "false"), r"\bNone\b", "null")
        return F.when(F.substring(p, 1, 1).isin("'", '"'), quoted).otherwise(bare)

    return F.array_join(F.transform(pieces, convert), "")


def config_columns(rows: DataFrame) -> DataFrame:
    """Per distinct config text: architecture and optimiser parts as JSON, layer count, optimiser, rate."""
    configs = rows.select("config").distinct()
    arch = F.regexp_extract("config", r"^architecture=(\[.*\]), optimiser_params=(\{.*\})$", 1)
    params = F.regexp_extract("config", r"^architecture=(\[.*\]), optimiser_params=(\{.*\})$", 2)
    out = configs.select("config", python_literal_to_json(arch).alias("architecture_json"), python_literal_to_json(params).alias("optimiser_json"))
    return out.select(
        "config",
        "architecture_json",
        "optimiser_json",
        F.json_array_length("architecture_json").alias("n_layers"),
        F.get_json_object("optimiser_json", "$.optimiser").alias("optimiser"),
        F.get_json_object("optimiser_json", "$.learning_rate").cast("double").alias("learning_rate"),
    )


def config_text(architecture: str | Column = "architecture", params: str | Column = "optimiser_params") -> Column:
    a = F.col(architecture) if isinstance(architecture, str) else architecture
    p = F.col(params) if isinstance(params, str) else params
    return F.concat(F.lit("architecture="), a, F.lit(", optimiser_params="), p)


def config_grid(configs: DataFrame) -> DataFrame:
    """Settings to try: base rows pair by row; fine rows give every architecture with every parameter set.

    The fine grid is the product of two distinct lists of the (small,
    fixed) configuration table, joined on the mode.
    """
    base = configs.where(F.col("mode") == "base").select("mode", "architecture", "optimiser_params").distinct()
    fine = configs.where(F.col("mode") == "fine")
    archs = fine.select("mode", "architecture").distinct()
    params = fine.select("mode", "optimiser_params").distinct()
    grid = base.unionByName(archs.join(params, "mode"))
    return grid.select("mode", "architecture", "optimiser_params", config_text().alias("config"))


def cv_report_entries(summary: DataFrame, configs: DataFrame) -> DataFrame:
    """CV summaries keyed by configuration text: ``mode, config, val_losses, mean, stdv, num_epochs``."""
    keyed = configs.select("config_id", config_text().alias("config"))
    return summary.join(keyed, "config_id").select(
        "mode", "config", "val_losses", "mean_val_loss", "stdv_val_loss", "num_epochs"
    )


def write_cv_reports(entries: DataFrame, folder: str, stamp: str) -> None:
    """Write one JSON report per mode, in the report layout, under ``folder``.

    Each report is one JSON object keyed by configuration text, built by
    an aggregate per mode (the configuration grid is small and fixed) and
    written straight from the executors, partitioned by file name:
    ``name=cross_validation_report_<mode>_<stamp>.json/part-*``.
    ``read_report_folder`` reads such folders back as report files.
    """
    body = F.to_json(
        F.map_from_entries(
            F.collect_list(F.struct("config", F.struct("val_losses", "mean_val_loss", "stdv_val_loss", "num_epochs")))
        )
    )
    name = F.concat(F.lit("cross_validation_report_"), F.col("mode"), F.lit(f"_{stamp}.json"))
    docs = entries.groupBy("mode").agg(body.alias("value")).select(name.alias("name"), "value")
    docs.repartition("name").write.mode("append").partitionBy("name").text(folder)

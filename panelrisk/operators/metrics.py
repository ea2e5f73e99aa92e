"""Classifier metrics over scored windows, for any grouping (experiment, split, bag, ...).

Every metric is an aggregate keyed by ``by``, so one job scores all
experiments and splits.  Ranking metrics (ROC AUC) never sort a large
group in one task (``panelrisk.operators.ranking``).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.functions.columns import f_beta, safe_div, valid_number
from panelrisk.operators.ranking import RANGE_ROWS, counts_below, score_points
from panelrisk.session import stored_table

SCORE_KEYS = ["exp_id", "split", "athlete_id", "anchor"]


def in_even_parts(rows: DataFrame, most: int = RANGE_ROWS) -> DataFrame:
    """``rows`` dealt into parts of about ``most``, whatever the size of files and of groups of copies.

    Aggregates that combine copies before a shuffle remember every distinct row of a part, and one
    file can hold many millions of scores.
    """
    parts = -(-rows.count() // most)
    if parts <= 1:
        return rows
    return rows.withColumn("at_", F.monotonically_increasing_id()).repartition(parts, "at_").drop("at_")


def clean_scores(scores: DataFrame, keys: Sequence[str] = SCORE_KEYS) -> DataFrame:
    """Exact repeats dropped; rows whose ``p`` is null or NaN removed.

    The de-duplication is an aggregate over whole rows, so copies are
    combined map-side before its shuffle and a window scored many times
    over never reaches one task whole.
    """
    return in_even_parts(scores).where(valid_number("p")).dropDuplicates()


def ensemble_mean(scores: DataFrame, keys: Sequence[str] = SCORE_KEYS) -> DataFrame:
    """Unweighted mean of the bags' probabilities per window: ``label, p, n_bags``.

    One aggregate per window collects the set of its distinct valid
    ``(bag, label, p)`` rows, which drops exact repeats the way a whole-row
    de-duplication does.  The set is merged map-side, so repeats collapse
    before the single shuffle, and it holds at most one entry per bag and
    score version.
    """
    rows = F.collect_set(F.struct("bag", "label", "p"))
    per_window = scores.where(valid_number("p")).groupBy(*keys).agg(rows.alias("_rows"))
    total = F.aggregate("_rows", F.lit(0.0), lambda acc, r: acc + r["p"])
    return per_window.select(
        *keys,
        F.array_max(F.transform("_rows", lambda r: r["label"])).alias("label"),
        (total / F.size("_rows")).alias("p"),
        F.size("_rows").cast("int").alias("n_bags"),
    )


def _resolve_threshold(threshold: float) -> float:
    return 0.5 if threshold == -1 else float(threshold)


def confusion_counts(scored: DataFrame, by: Sequence[str], threshold: float | Column = 0.5, score: str = "p") -> DataFrame:
    """TP, FP, FN, TN for ``score >= threshold``; threshold -1 means 0.5."""
    thr = threshold if isinstance(threshold, Column) else F.lit(_resolve_threshold(threshold))
    pred = F.col(score) >= thr
    pos = F.col("label") == 1
    return scored.groupBy(*by).agg(
        F.count_if(pred & pos).alias("tp"),
        F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"),
        F.count_if(~pred & ~pos).alias("tn"),
    )


def rates(counts: DataFrame) -> DataFrame:
    """Precision, recall, specificity, F1, accuracy and MCC from confusion counts.

    Precision and MCC are 0 whenever any confusion margin is 0 (so an
    all-positive predictor scores precision 0); the other rates are 0
    when their denominator is 0.  Counts become doubles first, so the MCC
    denominator cannot overflow.
    """
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    margins_ok = (tp + fp != 0) & (tp + fn != 0) & (tn + fp != 0) & (tn + fn != 0)
    precision = F.when(margins_ok, tp / (tp + fp)).otherwise(F.lit(0.0))
    mcc = F.when(margins_ok, (tp * tn - fp * fn) / F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))).otherwise(
        F.lit(0.0)
    )
    recall = safe_div(tp, tp + fn)
    specificity = safe_div(tn, tn + fp)
    accuracy = safe_div(tp + tn, tp + fp + fn + tn)
    out = counts.select(
        "*",
        precision.alias("precision"),
        recall.alias("recall"),
        specificity.alias("specificity"),
        accuracy.alias("accuracy"),
        mcc.alias("mcc"),
    )
    return out.withColumn("f1", f_beta("precision", "recall", 1.0))


def classification_metrics(scored: DataFrame, by: Sequence[str], threshold: float = 0.5, score: str = "p") -> DataFrame:
    cols = [*by, "tp", "fp", "fn", "tn", "precision", "recall", "specificity", "f1", "accuracy", "mcc"]
    return rates(confusion_counts(scored, by, threshold, score)).select(*cols)


def f_beta_table(scored: DataFrame, by: Sequence[str], betas: Sequence[float] = (0.5, 1.0, 2.0), threshold: float = 0.5) -> DataFrame:
    """One row per group and beta: precision, recall and F-beta at the threshold."""
    m = rates(confusion_counts(scored, by, threshold))
    beta = F.explode(F.array(*[F.lit(float(b)) for b in betas])).alias("beta")
    return m.select(*by, "precision", "recall", beta).select(
        *by, "beta", "precision", "recall", f_beta("precision", "recall", F.col("beta")).alias("f")
    )


def threshold_sweep(scored: DataFrame, by: Sequence[str], steps: int = 20) -> DataFrame:
    """Confusion counts, precision and recall at thresholds ``k / steps`` for k = 0..steps.

    Scores are first counted by the number of thresholds they reach.  Only
    these ``steps + 2`` rows per group then meet every threshold.
    """
    values = F.array(*[F.lit(k / steps) for k in range(steps + 1)])
    reached = F.size(F.filter(values, lambda t: t <= F.col("p"))).alias("reached")
    pos = F.col("label") == 1
    counted = scored.select(*by, "label", reached).groupBy(*by, "reached").agg(F.count_if(pos).alias("pos"), F.count_if(~pos).alias("neg"))

    def total(kind: str, when: Column) -> Column:
        return F.sum(F.when(when, F.col(kind)).otherwise(0))

    pred = F.col("reached") > F.col("k")
    counts = (
        counted.select("*", F.posexplode(values).alias("k", "threshold"))
        .groupBy(*by, "threshold")
        .agg(total("pos", pred).alias("tp"), total("neg", pred).alias("fp"), total("pos", ~pred).alias("fn"), total("neg", ~pred).alias("tn"))
    )
    return rates(counts).select(*by, "threshold", "tp", "fp", "fn", "tn", "precision", "recall")


def calibration_bins(scored: DataFrame, by: Sequence[str], bins: int = 10) -> DataFrame:
    """Reliability table: per score bin ``floor(bins * p)`` (1.0 in the top bin), mean score and label rate."""
    b = F.least(F.floor(F.col("p") * bins), F.lit(bins - 1)).cast("int")
    return (
        scored.select(*by, "p", "label", b.alias("bin"))
        .groupBy(*by, "bin")
        .agg(F.count(F.lit(1)).alias("n_windows"), F.avg("p").alias("mean_p"), F.avg("label").alias("injury_rate"))
    )


def _area(won2: Column, n_pos: Column, n_neg: Column) -> Column:
    """AUC from twice the number of pairs won; null without both labels."""
    return F.when((n_pos > 0) & (n_neg > 0), won2 / (2.0 * n_pos * n_neg))


def _won2(n_pos: str, below: str, n_neg: str) -> Column:
    """Twice the pairs that the positives of one score win: all negatives below it, and half of those at it."""
    return F.col(n_pos).cast("double") * (2 * F.col(below) + F.col(n_neg))


def roc_auc(scored: DataFrame, by: Sequence[str], score: str = "p", range_rows: int = RANGE_ROWS) -> DataFrame:
    """Exact ROC AUC per group: the share of (positive, negative) pairs ranked correctly, ties half.

    Null for a group lacking either label.  Rows are first counted by distinct score; ``counts_below``
    then ranks these points in ranges of about ``range_rows``, however many a group has.
    """
    ranked = counts_below(score_points(scored, by, score), by, score, ["n_neg"], range_rows)
    agg = ranked.withColumn("won2", _won2("n_pos", "n_neg_below", "n_neg")).groupBy(*by).agg(*(F.sum(c).alias(c) for c in ("n_pos", "n_neg", "won2")))
    return agg.select(*by, "n_pos", "n_neg", _area(F.col("won2"), F.col("n_pos"), F.col("n_neg")).alias("auc"))


def auc_without_each(scored: DataFrame, by: Sequence[str], entity: str = "athlete_id", score: str = "p") -> DataFrame:
    """The AUC of every group as a whole (``auc``) and without each of its entities (``left_out_auc``).

    Nothing is ranked again for an entity: the pairs that its rows take part in are taken off the
    group's pairs.  Either value is null where a label is missing.
    """
    by = list(by)
    own = score_points(scored, [*by, entity], score)
    everyone = stored_table(own.groupBy(*by, score).agg(F.sum("n_pos").alias("all_pos"), F.sum("n_neg").alias("all_neg")), "score-points")
    ranked = counts_below(everyone, by, score, ["all_pos", "all_neg"]).withColumn("won2", _won2("all_pos", "all_neg_below", "all_neg"))
    totals = ranked.groupBy(*by).agg(F.sum("all_pos").alias("total_pos"), F.sum("all_neg").alias("total_neg"), F.sum("won2").alias("total2"))
    rows = counts_below(own, [*by, entity], score, ["n_neg"]).join(ranked, [*by, score]).join(totals, by)
    above = F.col("total_pos") - F.col("all_pos_below") - F.col("all_pos")
    lost = F.col("n_neg").cast("double") * (2 * above + F.col("all_pos"))
    # Pairs within the entity are in both of the first terms.
    taken2 = _won2("n_pos", "all_neg_below", "all_neg") + lost - _won2("n_pos", "n_neg_below", "n_neg")
    whole = ["total_pos", "total_neg", "total2"]
    each = rows.withColumn("taken2", taken2).groupBy(*by, entity, *whole).agg(*(F.sum(c).alias(c) for c in ("n_pos", "n_neg", "taken2")))
    left = _area(F.col("total2") - F.col("taken2"), F.col("total_pos") - F.col("n_pos"), F.col("total_neg") - F.col("n_neg"))
    return each.select(*by, entity, _area(F.col("total2"), F.col("total_pos"), F.col("total_neg")).alias("auc"), left.alias("left_out_auc"))


def auc_uncertainty(scored: DataFrame, by: Sequence[str], entity: str = "athlete_id", score: str = "p") -> DataFrame:
    """The AUC per group with its jackknife error over entities, whose many rows are alike.

    ``min_auc`` and ``max_auc`` are the AUCs without the entity that helps or hurts most.
    """
    n, x = F.count("left_out_auc"), "left_out_auc"
    error = F.when(n >= 2, F.sqrt((n - 1) * F.var_pop(x)))
    return auc_without_each(scored, by, entity, score).groupBy(*by).agg(
        F.count("*").alias("n_athletes"), F.max("auc").alias("auc"), n.alias("n_defined"),
        F.min(x).alias("min_auc"), F.max(x).alias("max_auc"), error.alias("std_error"),
    )


def alarm_threshold(scored: DataFrame, by: Sequence[str], score: str = "p", default: float = 0.5) -> DataFrame:
    """Per group, the threshold with the greatest F1 on validation rows, and what it does on test rows.

    Candidates are all validation scores; the greatest wins a tie, and ``default`` stands where none
    has an F1 above 0.  ``scored`` has a column ``split``.
    """

    def f1(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
        # One division of whole numbers, so that equal ratios tie exactly.
        margins = (tp + fp > 0) & (tp + fn > 0) & (tn + fp > 0) & (tn + fn > 0)
        return F.when(margins, 2 * tp / (2 * tp + fp + fn)).otherwise(0.0)

    by = list(by)
    points = score_points(scored, [*by, "split"], score)
    ranked = counts_below(points.where("split = 'validation'"), by, score, ["n_pos", "n_neg"])
    totals = ranked.groupBy(*by).agg(F.sum("n_pos").alias("total_pos"), F.sum("n_neg").alias("total_neg"))
    fn, tn = F.col("n_pos_below"), F.col("n_neg_below")
    reached = f1(F.col("total_pos") - fn, F.col("total_neg") - tn, fn, tn).alias("f1")
    best = ranked.join(totals, by).select(*by, reached, F.col(score).alias("at")).where("f1 > 0").groupBy(*by).agg(F.max(F.struct("f1", "at")).alias("best"))
    chosen = points.select(*by).distinct().join(best, by, "left").select(
        *by, F.coalesce("best.at", F.lit(default)).alias("threshold"), F.coalesce("best.f1", F.lit(0.0)).alias("validation_f1")
    )
    test = chosen.join(points.where("split = 'test'"), by, "left")

    def counts(threshold: Column, suffix: str = "") -> list[Column]:
        alarm = F.col(score) >= threshold
        cells = (("tp", "n_pos", alarm), ("fp", "n_neg", alarm), ("fn", "n_pos", ~alarm), ("tn", "n_neg", ~alarm))
        return [F.coalesce(F.sum(F.when(when, F.col(n))), F.lit(0)).alias(name + suffix) for name, n, when in cells]

    judged = test.groupBy(*by, "threshold", "validation_f1").agg(*counts(F.col("threshold")), *counts(F.lit(default), "_default"))
    cells = ["tp", "fp", "fn", "tn"]
    return judged.select(
        *by, "threshold", "validation_f1", *cells, f1(*map(F.col, cells)).alias("test_f1"), f1(*(F.col(f"{c}_default") for c in cells)).alias("test_f1_default")
    )


def roc_auc_approx(scored: DataFrame, by: Sequence[str], score: str = "p", bins: int = 500, accuracy: int = 20000) -> DataFrame:
    """ROC AUC within 0.005 of the exact value, from one small histogram per group.

    Bin edges are approximate quantiles of the negatives' scores, so each
    open bin holds at most about ``1/bins + 2/accuracy`` of the negatives,
    and a score equal to an edge gets a bin of its own.  Only pairs sharing
    an open bin are uncertain, each by at most one half, so the error is at
    most ``(1/bins + 2/accuracy) / 2`` (0.0011 with the defaults).
    """
    by = list(by)
    probs = [i / bins for i in range(1, bins)]
    edges = (
        scored.where(F.col("label") == 0)
        .groupBy(*by)
        .agg(F.percentile_approx(score, probs, accuracy).alias("edges"))
    )
    s = F.col(score)
    b = F.size(F.filter("edges", lambda e: e < s)) + F.size(F.filter("edges", lambda e: e <= s))
    hist = (
        scored.join(edges, by, "left")
        .select(*by, "label", F.coalesce(b, F.lit(0)).alias("bin"))
        .groupBy(*by, "bin")
        .agg(F.count_if(F.col("label") == 1).alias("npos"), F.count_if(F.col("label") == 0).alias("nneg"))
    )
    before = Window.partitionBy(*by).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("nneg").over(before), F.lit(0))
    won2 = hist.select(*by, "npos", "nneg", (F.col("npos").cast("double") * (2 * below + F.col("nneg"))).alias("won2"))
    agg = won2.groupBy(*by).agg(F.sum("npos").alias("n_pos"), F.sum("nneg").alias("n_neg"), F.sum("won2").alias("won2"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("won2") / (2.0 * F.col("n_pos") * F.col("n_neg")))
    return agg.select(*by, "n_pos", "n_neg", auc.alias("auc"))


def score_coverage(scores: DataFrame, keys: Sequence[str] = SCORE_KEYS, n_bags: int = 9) -> DataFrame:
    """Per experiment and split: windows with all, some or none of their bag scores valid."""
    rows = in_even_parts(scores).dropDuplicates()
    ok = valid_number("p")
    per_window = rows.groupBy(*keys).agg(
        F.count_distinct(F.when(ok, F.col("bag"))).alias("valid_bags"), F.count_if(~ok).alias("invalid")
    )
    group = [k for k in keys if k not in ("athlete_id", "anchor")]
    return per_window.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_windows"),
        F.count_if(F.col("valid_bags") >= n_bags).alias("n_complete"),
        F.count_if((F.col("valid_bags") >= 1) & (F.col("valid_bags") < n_bags)).alias("n_partial"),
        F.count_if(F.col("valid_bags") == 0).alias("n_empty"),
        F.sum("invalid").alias("n_invalid_scores"),
    )


def _softplus(x: Column) -> Column:
    return F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))


WARM_START_BINS = 4096
# Upper bound on histogram rows brought to the driver for warm starts, over all groups.
WARM_START_ROWS = 1 << 20


def _newton_on_histogram(s: np.ndarray, n: np.ndarray, ysum: np.ndarray, a: float, b: float, iters: int = 200) -> tuple[float, float]:
    """Damped Newton for the Platt loss with every row of a bin placed at the bin's mean score."""

    def loss(a_, b_):
        z = a_ * s + b_
        return float((ysum * np.logaddexp(0.0, -z) + (n - ysum) * np.logaddexp(0.0, z)).sum())

    lam, cur = 1e-6, loss(a, b)
    for _ in range(iters):
        q = 0.5 * (1.0 + np.tanh(0.5 * (a * s + b)))
        r, w = n * q - ysum, n * q * (1.0 - q)
        ga, gb = float((r * s).sum()), float(r.sum())
        haa, hab, hbb = float((w * s * s).sum()) + lam, float((w * s).sum()), float(w.sum()) + lam
        det = haa * hbb - hab * hab
        if not det > 0:
            break
        na, nb = a - (hbb * ga - hab * gb) / det, b - (haa * gb - hab * ga) / det
        new = loss(na, nb)
        if new <= cur:
            done = cur - new <= 1e-12 * max(1.0, abs(new))
            a, b, cur, lam = na, nb, new, max(lam / 10.0, 1e-12)
            if done:
                break
        else:
            lam *= 10.0
            if lam > 1e12:
                break
    return a, b


def _warm_starts(data: DataFrame, by: list[str], default: dict, bins: int = WARM_START_BINS) -> dict:
    """Near-optimal starting coefficients per group from a bounded score histogram.

    Each group's scores are cut into equal-width bins between its minimum
    and maximum: ``bins`` of them, fewer (down to 16) when there are so many
    groups that the histogram would pass ``WARM_START_ROWS`` rows.  The
    histogram, bounded whatever the data size, is fitted on the driver.  The exact fit then
    starts from there and needs only a few distributed iterations.  Groups
    whose histogram fit is not finite keep ``default``.
    """
    bins = max(16, min(bins, WARM_START_ROWS // max(1, len(default))))
    span = data.groupBy(*by).agg(F.min("s").alias("lo"), F.max("s").alias("hi"))
    width = F.col("hi") - F.col("lo")
    b = F.when(width > 0, F.least(F.floor((F.col("s") - F.col("lo")) / width * bins), F.lit(bins - 1))).otherwise(F.lit(0))
    hist = (
        data.join(F.broadcast(span), by)
        .groupBy(*by, b.alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("s").alias("s"), F.sum("y").alias("ysum"))
        .collect()
    )
    per_group: dict = {}
    for r in hist:
        per_group.setdefault(tuple(r[k] for k in by), []).append((r["s"], r["n"], r["ysum"]))
    starts = dict(default)
    for key, rows in per_group.items():
        arr = np.array(rows, dtype=float)
        a, b0 = _newton_on_histogram(arr[:, 0], arr[:, 1], arr[:, 2], *default[key])
        if np.isfinite(a) and np.isfinite(b0):
            starts[key] = (a, b0)
    return starts


def fit_platt(scored: DataFrame, by: Sequence[str], score: str = "p", max_iter: int = 100, tol: float = 1e-12) -> DataFrame:
    """Fit ``q = 1 / (1 + exp(-(a s + b)))`` per group by Newton's method on Platt's smoothed targets.

    Targets are ``(N+ + 1)/(N+ + 2)`` for positives and ``1/(N- + 2)`` for
    negatives.  Iterations start from a fit to a bounded histogram of the
    scores, so few are needed.  Each iteration is one distributed aggregate of the
    gradient and Hessian per group; the driver holds only those few
    numbers per group and the current coefficients.  Steps are damped
    (Levenberg-Marquardt) and rejected when the loss rises, so the fit
    converges on separable data too.  Returns ``by..., slope, intercept``.
    """
    by = list(by)
    spark = scored.sparkSession
    counts = scored.groupBy(*by).agg(
        F.count_if(F.col("label") == 1).alias("n_pos"), F.count_if(F.col("label") == 0).alias("n_neg")
    )
    target = F.when(
        F.col("label") == 1, (F.col("n_pos") + 1.0) / (F.col("n_pos") + 2.0)
    ).otherwise(1.0 / (F.col("n_neg") + 2.0))
    data = scored.join(F.broadcast(counts), by).select(*by, F.col(score).alias("s"), target.alias("y")).persist()
    try:
        init = counts.select(
            *by, F.lit(0.0).alias("a"), F.log((F.col("n_neg") + 1.0) / (F.col("n_pos") + 1.0)).alias("b")
        ).collect()
        starts = _warm_starts(data, by, {tuple(r[k] for k in by): (r["a"], r["b"]) for r in init})
        state = {key: {"a": a, "b": b, "lam": 1e-6, "loss": None, "done": False} for key, (a, b) in starts.items()}

        def evaluate(coefs: dict) -> dict:
            rows = [(*key, v[0], v[1]) for key, v in coefs.items()]
            schema = data.select(*by).schema.add("a", "double").add("b", "double")
            cdf = spark.createDataFrame(rows, schema)
            z = F.col("a") * F.col("s") + F.col("b")
            q = 1.0 / (1.0 + F.exp(-z))
            w = q * (1.0 - q)
            r = q - F.col("y")
            loss = F.col("y") * _softplus(-z) + (1.0 - F.col("y")) * _softplus(z)
            agg = (
                data.join(F.broadcast(cdf), by)
                .groupBy(*by)
                .agg(
                    F.sum(r * F.col("s")).alias("ga"),
                    F.sum(r).alias("gb"),
                    F.sum(w * F.col("s") * F.col("s")).alias("haa"),
                    F.sum(w * F.col("s")).alias("hab"),
                    F.sum(w).alias("hbb"),
                    F.sum(loss).alias("loss"),
                )
                .collect()
            )
            return {tuple(x[k] for k in by): x for x in agg}

        trial = {k: (v["a"], v["b"]) for k, v in state.items()}
        for _ in range(max_iter):
            if not trial:
                break
            stats = evaluate(trial)
            nxt = {}
            for key, (a, b) in trial.items():
                st, g = state[key], stats[key]
                if st["loss"] is not None and g["loss"] > st["loss"]:
                    st["lam"] *= 10.0
                    a0, b0, base = st["a"], st["b"], st["grad"]
                else:
                    improvement = None if st["loss"] is None else st["loss"] - g["loss"]
                    st.update(a=a, b=b, loss=g["loss"], grad=g, lam=max(st["lam"] / 10.0, 1e-12))
                    if improvement is not None and improvement <= tol * max(1.0, abs(g["loss"])):
                        st["done"] = True
                        continue
                    a0, b0, base = a, b, g
                haa, hab, hbb = base["haa"] + st["lam"], base["hab"], base["hbb"] + st["lam"]
                det = haa * hbb - hab * hab
                if det <= 0 or st["lam"] > 1e12:
                    st["done"] = True
                    continue
                da = -(hbb * base["ga"] - hab * base["gb"]) / det
                db = -(-hab * base["ga"] + haa * base["gb"]) / det
                if abs(da) + abs(db) < 1e-14:
                    st["done"] = True
                    continue
                nxt[key] = (a0 + da, b0 + db)
            trial = nxt
    finally:
        data.unpersist()
    rows = [(*key, float(v["a"]), float(v["b"])) for key, v in state.items()]
    schema = scored.select(*by).schema.add("slope", "double").add("intercept", "double")
    return spark.createDataFrame(rows, schema)


def apply_platt(scored: DataFrame, coefs: DataFrame, by: Sequence[str], score: str = "p") -> DataFrame:
    """Adds ``calibrated``, ``slope`` and ``intercept``; the coefficient table has one row per group."""
    z = F.col("slope") * F.col(score) + F.col("intercept")
    return scored.join(F.broadcast(coefs), list(by)).withColumn("calibrated", 1.0 / (1.0 + F.exp(-z)))

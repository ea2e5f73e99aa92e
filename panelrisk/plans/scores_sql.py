"""Reference SQL (DuckDB dialect) for the score queries.

NaN tests cast through text first: DuckDB can otherwise answer ``isnan``
from Parquet column statistics, which do not record NaN.

The exact AUC is written as the pair count it is defined by, grouped by
distinct score so that it stays small.
"""

from __future__ import annotations

ENSEMBLE_CTE = """
clean AS MATERIALIZED (SELECT DISTINCT * FROM window_scores),
valid AS MATERIALIZED (SELECT * FROM clean WHERE p IS NOT NULL AND NOT isnan(p::VARCHAR::DOUBLE)),
ens AS MATERIALIZED (
  SELECT exp_id, split, athlete_id, anchor, max(label) AS label, avg(p) AS p, count(*)::INT AS n_bags
  FROM valid GROUP BY exp_id, split, athlete_id, anchor
)"""

ENSEMBLE_MEAN_SQL = f"WITH {ENSEMBLE_CTE} SELECT * FROM ens"

_COUNTS = """counts AS (
  SELECT exp_id, split,
    count(*) FILTER (WHERE p >= {t} AND label = 1) AS tp, count(*) FILTER (WHERE p >= {t} AND label <> 1) AS fp,
    count(*) FILTER (WHERE p < {t} AND label = 1) AS fn, count(*) FILTER (WHERE p < {t} AND label <> 1) AS tn
  FROM ens GROUP BY exp_id, split
)"""

_RATES = """rates AS (
  SELECT *,
    CASE WHEN tp + fp > 0 AND tp + fn > 0 AND tn + fp > 0 AND tn + fn > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0.0 END AS precision,
    CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0.0 END AS recall,
    CASE WHEN tn + fp > 0 THEN tn::DOUBLE / (tn + fp) ELSE 0.0 END AS specificity,
    CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn)::DOUBLE / (tp + fp + fn + tn) ELSE 0.0 END AS accuracy,
    CASE WHEN tp + fp > 0 AND tp + fn > 0 AND tn + fp > 0 AND tn + fn > 0
         THEN (tp::DOUBLE * tn - fp::DOUBLE * fn) / sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)) ELSE 0.0 END AS mcc
  FROM counts
),
rates_f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM rates)"""

CONFUSION_MATRIX_SQL = f"WITH {ENSEMBLE_CTE}, {_COUNTS.format(t=0.5)} SELECT * FROM counts"

CLASSIFICATION_METRICS_SQL = f"""WITH {ENSEMBLE_CTE}, {_COUNTS.format(t=0.5)}, {_RATES}
SELECT exp_id, split, tp, fp, fn, tn, precision, recall, specificity, f1, accuracy, mcc FROM rates_f"""

F_BETA_SQL = f"""WITH {ENSEMBLE_CTE}, {_COUNTS.format(t=0.5)}, {_RATES}
SELECT exp_id, split, b AS beta, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE (1 + b * b) * precision * recall / (b * b * precision + recall) END AS f
FROM rates_f CROSS JOIN (VALUES (0.5::DOUBLE), (1.0::DOUBLE), (2.0::DOUBLE)) AS betas(b)"""


def _auc(source: str, keys: str) -> str:
    on = " AND ".join(f"n.{k} = q.{k}" for k in keys.split(", "))
    return f"""pts AS (
  SELECT {keys}, p, count(*) FILTER (WHERE label = 1) AS npos, count(*) FILTER (WHERE label = 0) AS nneg
  FROM {source} GROUP BY {keys}, p
),
won AS (
  SELECT {', '.join('q.' + k for k in keys.split(', '))},
         sum(q.npos * (coalesce(lo.neg_below, 0) * 2 + q.nneg))::DOUBLE AS won2
  FROM pts q LEFT JOIN LATERAL (
    SELECT sum(n.nneg) AS neg_below FROM pts n WHERE {on} AND n.p < q.p) lo ON TRUE
  GROUP BY {', '.join('q.' + k for k in keys.split(', '))}
),
tot AS (SELECT {keys}, sum(npos) AS n_pos, sum(nneg) AS n_neg FROM pts GROUP BY {keys})
SELECT {keys}, n_pos, n_neg,
  CASE WHEN n_pos > 0 AND n_neg > 0 THEN won2 / (2.0 * n_pos * n_neg) END AS auc
FROM tot JOIN won USING ({keys})"""


ROC_AUC_SQL = f"WITH {ENSEMBLE_CTE}, {_auc('ens', 'exp_id, split')}"

BAG_ROC_AUC_SQL = f"WITH {ENSEMBLE_CTE}, {_auc('valid', 'exp_id, split, bag')}"

THRESHOLD_SWEEP_SQL = f"""WITH {ENSEMBLE_CTE},
thr AS (SELECT k / 20.0 AS threshold FROM range(21) AS r(k)),
counts AS (
  SELECT exp_id, split, threshold,
    count(*) FILTER (WHERE p >= threshold AND label = 1) AS tp, count(*) FILTER (WHERE p >= threshold AND label <> 1) AS fp,
    count(*) FILTER (WHERE p < threshold AND label = 1) AS fn, count(*) FILTER (WHERE p < threshold AND label <> 1) AS tn
  FROM ens CROSS JOIN thr GROUP BY exp_id, split, threshold
)
SELECT exp_id, split, threshold, tp, fp, fn, tn,
  CASE WHEN tp + fp > 0 AND tp + fn > 0 AND tn + fp > 0 AND tn + fn > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0.0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0.0 END AS recall
FROM counts"""

CALIBRATION_BINS_SQL = f"""WITH {ENSEMBLE_CTE}
SELECT exp_id, split, least(floor(p * 10), 9)::INT AS bin, count(*) AS n_windows, avg(p) AS mean_p,
       avg(label) AS injury_rate
FROM ens GROUP BY ALL"""

EXPERIMENT_SUMMARY_SQL = f"""WITH {ENSEMBLE_CTE}, {_COUNTS.format(t=0.5)}, {_RATES},
aucs AS (WITH {_auc('ens', 'exp_id, split')}),
per_exp AS (SELECT r.exp_id, r.split, r.f1, a.auc FROM rates_f r LEFT JOIN aucs a USING (exp_id, split))
SELECT split, count(DISTINCT exp_id) AS n_experiments, avg(auc) AS mean_auc, min(auc) AS min_auc,
       max(auc) AS max_auc, avg(f1) AS mean_f1
FROM per_exp GROUP BY split"""

SCORE_COVERAGE_SQL = """WITH clean AS (SELECT DISTINCT * FROM window_scores),
per_window AS (
  SELECT exp_id, split, athlete_id, anchor,
         count(DISTINCT bag) FILTER (WHERE p IS NOT NULL AND NOT isnan(p::VARCHAR::DOUBLE)) AS valid_bags,
         count(*) FILTER (WHERE p IS NULL OR isnan(p::VARCHAR::DOUBLE)) AS invalid
  FROM clean GROUP BY ALL
)
SELECT exp_id, split, count(*) AS n_windows, count(*) FILTER (WHERE valid_bags >= 9) AS n_complete,
       count(*) FILTER (WHERE valid_bags BETWEEN 1 AND 8) AS n_partial, count(*) FILTER (WHERE valid_bags = 0) AS n_empty,
       sum(invalid) AS n_invalid_scores
FROM per_window GROUP BY exp_id, split"""

HOLDOUT_SCORES_BY_TEAM_SQL = f"""WITH {ENSEMBLE_CTE},
teams AS (SELECT athlete_id, max(team_id) AS team_id FROM athletes GROUP BY athlete_id),
s AS (SELECT e.exp_id, t.team_id, e.athlete_id, e.label, e.p FROM ens e LEFT JOIN teams t ON e.athlete_id = t.athlete_id WHERE e.split = 'test'),
pairs AS (
  SELECT a.exp_id, a.team_id, avg(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS auc
  FROM s a JOIN s b ON a.exp_id = b.exp_id AND a.team_id IS NOT DISTINCT FROM b.team_id AND a.label = 1 AND b.label = 0
  GROUP BY a.exp_id, a.team_id
),
c AS (
  SELECT exp_id, team_id, count(DISTINCT athlete_id) AS n_athletes, count(*) AS n_windows, count(*) FILTER (label = 1) AS n_pos,
         count(*) FILTER (label = 1 AND p >= 0.5) AS tp, count(*) FILTER (label = 0 AND p >= 0.5) AS fp
  FROM s GROUP BY exp_id, team_id
)
SELECT c.exp_id, c.team_id, n_athletes, n_windows, n_pos, auc,
       CASE WHEN tp = 0 OR n_windows = n_pos OR tp + fp = n_windows THEN 0.0 ELSE 2.0 * tp / (tp + fp + n_pos) END AS f1
FROM c LEFT JOIN pairs p ON c.exp_id = p.exp_id AND c.team_id IS NOT DISTINCT FROM p.team_id"""

AUC_UNCERTAINTY_SQL = f"""WITH {ENSEMBLE_CTE},
pairs AS (
  SELECT a.exp_id, a.split, a.athlete_id AS injured, b.athlete_id AS healthy, count(*) AS n,
         sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS won
  FROM ens a JOIN ens b ON a.exp_id = b.exp_id AND a.split = b.split AND a.label = 1 AND b.label = 0 GROUP BY ALL
),
left_out AS (
  SELECT e.exp_id, e.split, e.athlete_id, sum(won) / sum(n) AS auc,
         sum(won) FILTER (e.athlete_id NOT IN (injured, healthy)) / sum(n) FILTER (e.athlete_id NOT IN (injured, healthy)) AS x
  FROM (SELECT DISTINCT exp_id, split, athlete_id FROM ens) e LEFT JOIN pairs USING (exp_id, split) GROUP BY ALL
)
SELECT exp_id, split, count(*) AS n_athletes, max(auc) AS auc, count(x) AS n_defined, min(x) AS min_auc, max(x) AS max_auc,
       CASE WHEN count(x) >= 2 THEN sqrt((count(x) - 1) * var_pop(x)) END AS std_error
FROM left_out GROUP BY exp_id, split"""


def _f1(tp: str, fp: str, fn: str, tn: str) -> str:
    return (
        f"CASE WHEN {tp} + {fp} > 0 AND {tp} + {fn} > 0 AND {tn} + {fp} > 0 AND {tn} + {fn} > 0 "
        f"THEN 2.0::DOUBLE * {tp} / (2 * {tp} + {fp} + {fn}) ELSE 0.0::DOUBLE END"
    )


ALARM_THRESHOLD_SQL = f"""WITH {ENSEMBLE_CTE},
val AS (SELECT exp_id, p, label FROM ens WHERE split = 'validation'),
cells AS (
  SELECT t.exp_id, t.p AS threshold, count(*) FILTER (v.p >= t.p AND label = 1) AS tp, count(*) FILTER (v.p >= t.p AND label = 0) AS fp,
         count(*) FILTER (v.p < t.p AND label = 1) AS fn, count(*) FILTER (v.p < t.p AND label = 0) AS tn
  FROM (SELECT DISTINCT exp_id, p FROM val) t JOIN val v ON t.exp_id = v.exp_id GROUP BY t.exp_id, t.p
),
rated AS (SELECT exp_id, threshold, {_f1('tp', 'fp', 'fn', 'tn')} AS f1 FROM cells),
best AS (SELECT * FROM rated WHERE f1 > 0 QUALIFY row_number() OVER (PARTITION BY exp_id ORDER BY f1 DESC, threshold DESC) = 1),
chosen AS (
  SELECT exp_id, coalesce(threshold, 0.5) AS threshold, coalesce(f1, 0.0) AS validation_f1
  FROM (SELECT DISTINCT exp_id FROM ens) LEFT JOIN best USING (exp_id)
),
tested AS (
  SELECT c.exp_id, threshold, validation_f1,
         count(*) FILTER (p >= threshold AND label = 1) AS tp, count(*) FILTER (p >= threshold AND label = 0) AS fp,
         count(*) FILTER (p < threshold AND label = 1) AS fn, count(*) FILTER (p < threshold AND label = 0) AS tn,
         count(*) FILTER (p >= 0.5 AND label = 1) AS tp5, count(*) FILTER (p >= 0.5 AND label = 0) AS fp5,
         count(*) FILTER (p < 0.5 AND label = 1) AS fn5, count(*) FILTER (p < 0.5 AND label = 0) AS tn5
  FROM chosen c LEFT JOIN ens e ON c.exp_id = e.exp_id AND e.split = 'test' GROUP BY ALL
)
SELECT exp_id, threshold, validation_f1, tp, fp, fn, tn, {_f1('tp', 'fp', 'fn', 'tn')} AS test_f1,
       {_f1('tp5', 'fp5', 'fn5', 'tn5')} AS test_f1_default
FROM tested"""

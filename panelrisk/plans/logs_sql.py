"""Reference SQL (DuckDB dialect) for the training-log, report, importance and inference queries.

NaN tests cast through text first: DuckDB can otherwise answer ``isnan``
from Parquet column statistics, which do not record NaN.
"""

from __future__ import annotations

from panelrisk.spec import METRICS

RESOLVED_HISTORY_CTE = """
res AS MATERIALIZED (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) AS rn,
              count(*) OVER (PARTITION BY run_id, epoch) AS n_logged
    FROM fit_history) WHERE rn = 1
)"""

FIT_HISTORY_RESOLVED_SQL = f"""WITH {RESOLVED_HISTORY_CTE}
SELECT run_id, epoch, config_id, mode, fold, train_loss, val_loss, logged_at, n_logged FROM res"""

BEST_EPOCH_SQL = f"""WITH {RESOLVED_HISTORY_CTE},
last_row AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY epoch DESC) AS rk FROM res) WHERE rk = 1),
best AS (SELECT run_id, min(val_loss) FILTER (WHERE NOT isnan(val_loss::VARCHAR::DOUBLE)) AS mv, count(*) AS epochs_run FROM res GROUP BY run_id)
SELECT l.run_id, l.config_id, l.mode, l.fold, b.mv AS min_val_loss,
  (SELECT min(r.epoch) FROM res r WHERE r.run_id = l.run_id AND r.val_loss = b.mv) AS best_epoch,
  b.epochs_run, l.epoch AS last_epoch
FROM last_row l JOIN best b USING (run_id)"""

EARLY_STOP_EPOCH_SQL = f"""WITH RECURSIVE {RESOLVED_HISTORY_CTE},
seq AS (SELECT run_id, epoch, val_loss, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS i FROM res),
walk(run_id, i, best, best_epoch, wait, stop) AS (
  SELECT DISTINCT run_id, 0::BIGINT, 'inf'::DOUBLE, NULL::INT, 0, NULL::INT FROM seq
  UNION ALL
  SELECT w.run_id, s.i,
    CASE WHEN NOT isnan(s.val_loss::VARCHAR::DOUBLE) AND s.val_loss < w.best - 1e-7 THEN s.val_loss ELSE w.best END,
    CASE WHEN NOT isnan(s.val_loss::VARCHAR::DOUBLE) AND s.val_loss < w.best - 1e-7 THEN s.epoch ELSE w.best_epoch END,
    CASE WHEN NOT isnan(s.val_loss::VARCHAR::DOUBLE) AND s.val_loss < w.best - 1e-7 THEN 0 ELSE w.wait + 1 END,
    CASE WHEN NOT (NOT isnan(s.val_loss::VARCHAR::DOUBLE) AND s.val_loss < w.best - 1e-7) AND w.wait + 1 >= 300 THEN s.epoch END
  FROM walk w JOIN seq s ON s.run_id = w.run_id AND s.i = w.i + 1
  WHERE w.stop IS NULL
),
final AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY i DESC) AS rk FROM walk) WHERE rk = 1)
SELECT run_id, stop AS stop_epoch, best_epoch, CASE WHEN best_epoch IS NOT NULL THEN best END AS best_val_loss FROM final"""

RUNNING_BEST_LOSS_SQL = f"""WITH {RESOLVED_HISTORY_CTE}
SELECT run_id, epoch, train_loss, val_loss,
  min(CASE WHEN NOT isnan(val_loss::VARCHAR::DOUBLE) THEN val_loss END) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far,
  NOT isnan(val_loss::VARCHAR::DOUBLE) AND coalesce(val_loss < min(CASE WHEN NOT isnan(val_loss::VARCHAR::DOUBLE) THEN val_loss END) OVER (
      PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TRUE) AS is_new_best
FROM res"""

CV_RUNS_CTE = f"""{RESOLVED_HISTORY_CTE},
runs AS (
  SELECT run_id, min(val_loss) FILTER (WHERE NOT isnan(val_loss::VARCHAR::DOUBLE)) AS score, max(epoch) AS last_epoch,
         min(mode) AS mode, min(config_id) AS config_id, min(fold) AS fold
  FROM res WHERE mode IN ('base', 'fine') AND fold IS NOT NULL GROUP BY run_id
),
cv AS (
  SELECT mode, config_id, list(score ORDER BY fold, run_id) AS val_losses,
         round_even(avg(score), 6) AS mean_val_loss, round_even(stddev_pop(score), 6) AS stdv_val_loss,
         list(last_epoch ORDER BY fold, run_id)[-1] AS num_epochs, count(*) AS n_runs
  FROM runs WHERE score IS NOT NULL GROUP BY mode, config_id
)"""

CV_SUMMARY_SQL = f"WITH {CV_RUNS_CTE} SELECT * FROM cv"

CV_REPORT_EXPORT_SQL = f"""WITH {CV_RUNS_CTE}
SELECT cv.mode, 'architecture=' || m.architecture || ', optimiser_params=' || m.optimiser_params AS config,
       val_losses, mean_val_loss, stdv_val_loss, num_epochs
FROM cv JOIN model_configs m USING (config_id)"""

_FILES_CTE = """
files AS (
  SELECT path, body, regexp_extract(path, '([^/]*)$', 1) AS name,
         coalesce(json_valid(body) AND ltrim(body) LIKE '{%', FALSE) AS is_object
  FROM report_files
),
kinds AS (
  SELECT *, CASE
      WHEN regexp_matches(name, '^cross_validation_report_base_[0-9]{8}\\.json$') THEN 'cv_base'
      WHEN regexp_matches(name, '^cross_validation_report_fine_[0-9]{8}\\.json$') THEN 'cv_fine'
      WHEN regexp_matches(name, '^final_training_report_[0-9]{8}\\.json$') THEN 'final' END AS kind,
    regexp_extract(name, '_([0-9]{8})\\.json$', 1) AS stamp
  FROM files
),
cvrows AS MATERIALIZED (
  SELECT f.path, e.key AS config, (i.k)::INT AS fold,
         (json_extract(e.value, '$.val_losses[' || i.k || ']'))::DOUBLE AS val_loss,
         (json_extract(e.value, '$.mean_val_loss'))::DOUBLE AS mean_val_loss,
         (json_extract(e.value, '$.stdv_val_loss'))::DOUBLE AS stdv_val_loss,
         (json_extract(e.value, '$.num_epochs'))::INT AS num_epochs
  FROM files f, json_each(f.body::JSON) AS e,
       (SELECT unnest(range(json_array_length(e.value, '$.val_losses')::BIGINT)) AS k) AS i
  WHERE f.name LIKE 'cross_validation_report_%' AND f.is_object
)"""

LATEST_REPORT_SQL = f"""WITH {_FILES_CTE}
SELECT kind, stamp, path, is_object AS valid_json FROM (
  SELECT *, row_number() OVER (PARTITION BY kind ORDER BY stamp DESC, path) AS rn FROM kinds WHERE kind IS NOT NULL)
WHERE rn = 1"""

READ_CV_REPORT_SQL = f"WITH {_FILES_CTE} SELECT * FROM cvrows"

_FINAL_CTE = """
finals AS (
  SELECT path, regexp_extract(name, '([0-9]{8})\\.json$', 1) AS stamp,
         CAST(json_extract(body, '$.train_losses') AS DOUBLE[]) AS tr,
         CAST(json_extract(body, '$.val_losses') AS DOUBLE[]) AS va,
         json_extract(body, '$.min_val_loss')::DOUBLE AS min_val_loss,
         json_extract(body, '$.test_loss')::DOUBLE AS test_loss,
         json_extract(body, '$.num_epochs')::INT AS num_epochs
  FROM files WHERE name LIKE 'final_training_report_%' AND is_object
)"""

LEARNING_CURVE_SQL = f"""WITH {_FILES_CTE}, {_FINAL_CTE}
SELECT path, (i + 1)::INT AS epoch, tr[i + 1] AS train_loss, va[i + 1] AS val_loss, test_loss, min_val_loss
FROM finals, (SELECT unnest(range(greatest(len(tr), len(va)))) AS i) AS r
WHERE tr IS NOT NULL AND va IS NOT NULL"""

FINAL_REPORT_SUMMARY_SQL = f"""WITH {_FILES_CTE}, {_FINAL_CTE}
SELECT path, stamp, num_epochs, len(va)::INT AS n_val, list_position(va, list_min(va))::INT AS best_epoch,
       list_min(va) AS computed_min_val_loss, min_val_loss, test_loss,
       abs(min_val_loss - list_min(va)) <= 1e-6 AS min_matches
FROM finals"""

RANK_CONFIGS_SQL = f"""WITH {_FILES_CTE},
ranked AS (
  SELECT path, config, row_number() OVER (PARTITION BY path ORDER BY mean_val_loss, config)::INT AS rank
  FROM (SELECT DISTINCT path, config, mean_val_loss FROM cvrows)
)
SELECT c.path, c.config, c.fold, c.val_loss, c.mean_val_loss, r.rank FROM cvrows c JOIN ranked r USING (path, config)"""

_LATEST_CV = """
latest AS (
  SELECT kind, path FROM (
    SELECT *, row_number() OVER (PARTITION BY kind ORDER BY stamp DESC, path) AS rn
    FROM kinds WHERE kind IN ('cv_base', 'cv_fine') AND is_object)
  WHERE rn = 1
),
board AS (
  SELECT l.kind, c.config, c.mean_val_loss, c.stdv_val_loss, c.num_epochs,
         row_number() OVER (PARTITION BY l.kind ORDER BY c.mean_val_loss, c.config)::INT AS rank
  FROM (SELECT DISTINCT path, config, mean_val_loss, stdv_val_loss, num_epochs FROM cvrows) c JOIN latest l USING (path)
)"""

LEADERBOARD_SQL = f"WITH {_FILES_CTE}, {_LATEST_CV} SELECT * FROM board"

TOP_CONFIG_FOLDS_SQL = f"""WITH {_FILES_CTE}, {_LATEST_CV}
SELECT b.kind, b.config, b.rank, c.fold, c.val_loss
FROM board b JOIN latest l USING (kind) JOIN cvrows c ON c.path = l.path AND c.config = b.config
WHERE b.rank <= 5"""

LOSS_DISTRIBUTION_SQL = f"""WITH {_FILES_CTE},
q AS (
  SELECT path, config, count(*) AS n, quantile_cont(val_loss, 0.25) AS q1, quantile_cont(val_loss, 0.5) AS median,
         quantile_cont(val_loss, 0.75) AS q3
  FROM cvrows GROUP BY path, config
)
SELECT q.path, q.config, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
  min(c.val_loss) FILTER (WHERE c.val_loss >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
  max(c.val_loss) FILTER (WHERE c.val_loss <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
  count(*) FILTER (WHERE c.val_loss < q.q1 - 1.5 * (q.q3 - q.q1) OR c.val_loss > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN cvrows c USING (path, config)
GROUP BY q.path, q.config, q.n, q.q1, q.median, q.q3"""

CONFIG_GRID_SQL = """WITH base AS (SELECT DISTINCT mode, architecture, optimiser_params FROM model_configs WHERE mode = 'base'),
fine AS (
  SELECT 'fine' AS mode, a.architecture, p.optimiser_params
  FROM (SELECT DISTINCT architecture FROM model_configs WHERE mode = 'fine') a,
       (SELECT DISTINCT optimiser_params FROM model_configs WHERE mode = 'fine') p
)
SELECT mode, architecture, optimiser_params,
       'architecture=' || architecture || ', optimiser_params=' || optimiser_params AS config
FROM (SELECT * FROM base UNION ALL SELECT * FROM fine)"""

_METRIC_LIST = "[" + ", ".join(f"'{m}'" for m in METRICS) + "]"

IMPORTANCE_CTE = f"""
g AS (SELECT DISTINCT ON (exp_id, bag, feature_index) exp_id, bag, feature_index, gain FROM feature_gains),
t AS (SELECT exp_id, bag, sum(gain) AS total FROM g GROUP BY exp_id, bag),
imp AS MATERIALIZED (
  SELECT t.exp_id, t.bag, r.f::INT AS feature_index, (r.f // 10)::INT AS "offset",
         {_METRIC_LIST}[r.f % 10 + 1] AS metric, coalesce(g.gain / t.total, 0.0) AS importance
  FROM t CROSS JOIN range(70) AS r(f)
  LEFT JOIN g ON g.exp_id = t.exp_id AND g.bag = t.bag AND g.feature_index = r.f
)"""

FEATURE_IMPORTANCE_SQL = f"WITH {IMPORTANCE_CTE} SELECT * FROM imp"

SUM_IMPORTANCES_SQL = f"""WITH {IMPORTANCE_CTE}
SELECT feature_index, bag, sum(importance) AS importance_sum, count(DISTINCT exp_id) AS n_experiments
FROM imp GROUP BY feature_index, bag"""

IMPORTANCE_RANKING_SQL = f"""WITH {IMPORTANCE_CTE},
tot AS (SELECT feature_index, sum(importance) AS total FROM imp GROUP BY feature_index)
SELECT feature_index, total, rank() OVER (ORDER BY total DESC)::INT AS rank FROM tot"""

_USABLE = """u AS (SELECT DISTINCT * FROM inference_results),
ok AS (SELECT * FROM u WHERE prediction IS NOT NULL AND NOT isnan(prediction::VARCHAR::DOUBLE))"""

REGRESSION_LOSS_SQL = """WITH u AS (SELECT DISTINCT * FROM inference_results)
SELECT run_id, count(*) FILTER (WHERE prediction IS NOT NULL AND NOT isnan(prediction::VARCHAR::DOUBLE)) AS n,
       count(*) FILTER (WHERE prediction IS NULL OR isnan(prediction::VARCHAR::DOUBLE)) AS n_invalid,
       avg((prediction - ground_truth) ^ 2) FILTER (WHERE prediction IS NOT NULL AND NOT isnan(prediction::VARCHAR::DOUBLE)) AS mse
FROM u GROUP BY run_id"""

PARITY_TABLE_SQL = f"""WITH {_USABLE},
r AS (SELECT run_id, min(ground_truth) AS truth_min, max(ground_truth) AS truth_max FROM ok GROUP BY run_id)
SELECT ok.run_id, least(floor(ground_truth * 10), 9)::INT AS bin, count(*) AS n, avg(ground_truth) AS mean_truth,
       avg(prediction) AS mean_prediction, avg(prediction - ground_truth) AS mean_residual,
       any_value(r.truth_min) AS truth_min, any_value(r.truth_max) AS truth_max
FROM ok JOIN r USING (run_id) GROUP BY ok.run_id, bin"""

INFERENCE_ERROR_BY_ATHLETE_SQL = f"""WITH {_USABLE}
SELECT athlete_id, count(*) AS n, count(DISTINCT run_id) AS n_runs, avg((prediction - ground_truth) ^ 2) AS mse,
       max(abs(prediction - ground_truth)) AS max_abs_error, avg(ground_truth) AS mean_truth
FROM ok GROUP BY athlete_id"""

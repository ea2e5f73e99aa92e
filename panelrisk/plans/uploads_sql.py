"""Reference SQL (DuckDB dialect) for the upload and cohort queries.

NaN tests cast through text first: DuckDB can otherwise answer ``isnan``
from Parquet column statistics, which do not record NaN.
"""

from __future__ import annotations

from panelrisk.plans.windows_sql import DAILY_PANEL_CTE, RESOLVED_WINDOWS_CTE
from panelrisk.spec import DEFAULT_SPEC, METRICS

_CELLS = DEFAULT_SPEC.wide_columns()
_LIST = "[" + ", ".join(_CELLS) + "]"
_DAY0 = "TIMESTAMPTZ '2019-01-01 00:00:00+00'"

INGEST_WINDOW_UPLOADS_SQL = f"""WITH {RESOLVED_WINDOWS_CTE}
SELECT athlete_id, team_id, anchor, injury, metrics, loaded_at, n_copies FROM resolved"""

WINDOW_UPLOAD_QUALITY_SQL = f"""WITH rows AS MATERIALIZED (
  SELECT source_file, athlete_id, team_id, anchor, injury, loaded_at, {_LIST} AS metrics FROM training_windows
),
cells AS (
  SELECT source_file, count(*) AS n_rows, count(DISTINCT athlete_id) AS n_athletes,
    sum(len(list_filter(metrics, lambda x: x IS NULL))) AS n_null_cells,
    sum(len(list_filter(metrics, lambda x: isnan(x::VARCHAR::DOUBLE)))) AS n_nan_cells,
    sum(len(list_filter(metrics, lambda x: x < 0 AND NOT isnan(x::VARCHAR::DOUBLE)))) AS n_negative_cells
  FROM rows GROUP BY source_file
),
reps AS (
  SELECT source_file, sum(c - 1) AS n_exact_repeats FROM (
    SELECT source_file, count(*) AS c FROM rows
    GROUP BY source_file, athlete_id, team_id, anchor, injury, loaded_at, metrics::VARCHAR) GROUP BY source_file
),
conflicting AS (
  SELECT athlete_id, anchor FROM rows GROUP BY athlete_id, anchor
  HAVING count(DISTINCT injury::VARCHAR || '|' || metrics::VARCHAR) > 1
),
pairs AS (
  SELECT source_file, count(*) AS n_conflicting_pairs FROM (
    SELECT DISTINCT r.source_file, r.athlete_id, r.anchor FROM rows r JOIN conflicting c USING (athlete_id, anchor))
  GROUP BY source_file
)
SELECT c.source_file, c.n_rows, c.n_athletes, coalesce(c.n_null_cells, 0)::BIGINT AS n_null_cells,
       coalesce(c.n_nan_cells, 0)::BIGINT AS n_nan_cells, coalesce(c.n_negative_cells, 0)::BIGINT AS n_negative_cells,
       coalesce(r.n_exact_repeats, 0)::BIGINT AS n_exact_repeats, coalesce(p.n_conflicting_pairs, 0)::BIGINT AS n_conflicting_pairs
FROM cells c LEFT JOIN reps r USING (source_file) LEFT JOIN pairs p USING (source_file)"""

_DELAY = f"(epoch_us(loaded_at) - epoch_us({_DAY0}) - anchor * 86400000000)"

LATE_WINDOW_ARRIVALS_SQL = f"""SELECT athlete_id, team_id, anchor, injury, loaded_at, source_file,
       floor({_DELAY} / 86400000000)::BIGINT AS delay_days
FROM training_windows WHERE {_DELAY} > 30 * 86400000000::BIGINT"""

ARRIVALS_BY_DAY_SQL = f"""SELECT (loaded_at AT TIME ZONE 'UTC')::DATE AS arrival_date, team_id, count(*) AS n_rows,
       count(*) FILTER (WHERE {_DELAY} > 30 * 86400000000::BIGINT) AS n_late, count(DISTINCT athlete_id) AS n_athletes
FROM training_windows GROUP BY ALL"""

TEAM_INJURY_SUMMARY_SQL = f"""WITH {RESOLVED_WINDOWS_CTE},
per AS (SELECT team_id, count(DISTINCT athlete_id) AS n_athletes, count(*) AS n_windows,
               count(*) FILTER (WHERE injury = 1) AS n_injuries FROM resolved GROUP BY team_id)
SELECT t.team_id, regexp_replace(t.team_name, '^\\s+|\\s+$', '', 'g') AS team_name, t.country,
       coalesce(p.n_athletes, 0) AS n_athletes, coalesce(p.n_windows, 0) AS n_windows,
       coalesce(p.n_injuries, 0) AS n_injuries,
       CASE WHEN coalesce(p.n_windows, 0) > 0 THEN p.n_injuries / p.n_windows END AS injury_rate
FROM teams t LEFT JOIN per p USING (team_id)"""

ATHLETE_WINDOW_SUMMARY_SQL = f"""WITH {RESOLVED_WINDOWS_CTE},
per AS (SELECT athlete_id, count(*) AS n_windows, count(*) FILTER (WHERE injury = 1) AS n_pos,
               count(*) FILTER (WHERE injury = 0) AS n_neg, min(anchor) AS first_anchor, max(anchor) AS last_anchor
        FROM resolved GROUP BY athlete_id)
SELECT a.athlete_id, a.team_id, upper(regexp_replace(a.sex, '^\\s+|\\s+$', '', 'g')) AS sex,
       coalesce(p.n_windows, 0) AS n_windows, coalesce(p.n_pos, 0) AS n_pos, coalesce(p.n_neg, 0) AS n_neg,
       p.first_anchor, p.last_anchor,
       coalesce(p.last_anchor - p.first_anchor + 1 - p.n_windows, 0) AS missing_anchors,
       coalesce(p.n_pos, 0) > 0 AND coalesce(p.n_neg, 0) > 0 AS both_classes
FROM athletes a LEFT JOIN per p USING (athlete_id)"""

METRIC_RANGES_SQL = f"""WITH {DAILY_PANEL_CTE}
{' UNION ALL '.join(f"SELECT '{m}' AS metric, count({m}) AS n, min({m}) AS min, max({m}) AS max FROM panel" for m in METRICS)}"""

EXPORT_TRAINING_CSV_SQL = f"""WITH {RESOLVED_WINDOWS_CTE}
SELECT dense_rank() OVER (ORDER BY athlete_id) - 1 AS masked_id, anchor, injury, metrics FROM resolved"""

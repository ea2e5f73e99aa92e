"""Reference SQL (DuckDB dialect) for the window and panel queries.

Each constant is a complete query over the tables registered as views
under their own names.  The tests run them next to the Spark queries and
compare the results; they state what the queries return, written the
plain relational way (explode every window, regroup every day).
"""

from __future__ import annotations

from panelrisk.spec import DEFAULT_SPEC

_M = DEFAULT_SPEC.metrics
_CELLS = DEFAULT_SPEC.wide_columns()
_CELL_LIST = "[" + ", ".join(_CELLS) + "]"
_DAY_COLS = ", ".join(f"metrics[k * 10 + {j + 1}] AS {m}" for j, m in enumerate(_M))
_METRIC_COLS = ", ".join(_M)

# Newest upload per (athlete, anchor); rows tied at the newest time must agree;
# the winner must have clean cells and a 0/1 label.
RESOLVED_WINDOWS_CTE = f"""
tw_top AS MATERIALIZED (
  SELECT * FROM (
    SELECT *, max(loaded_at) OVER (PARTITION BY athlete_id, anchor) AS mx,
              count(*) OVER (PARTITION BY athlete_id, anchor) AS n_copies
    FROM training_windows) WHERE loaded_at = mx
),
tw_distinct AS (SELECT DISTINCT * EXCLUDE (mx) FROM tw_top),
tw_single AS (
  SELECT * FROM tw_distinct
  WHERE (athlete_id, anchor) IN (
    SELECT (athlete_id, anchor) FROM tw_distinct GROUP BY athlete_id, anchor HAVING count(*) = 1)
),
resolved AS MATERIALIZED (
  SELECT * FROM (
    SELECT athlete_id, team_id, anchor, injury, {_CELL_LIST} AS metrics, loaded_at, source_file, n_copies
    FROM tw_single)
  WHERE len(list_filter(metrics, lambda x: x IS NULL OR isnan(x) OR x < 0)) = 0 AND injury IN (0, 1)
)"""

# Daily panel: every day of every window, the smallest covering anchor wins.
DAILY_PANEL_CTE = f"""{RESOLVED_WINDOWS_CTE},
days AS MATERIALIZED (
  SELECT athlete_id, anchor, anchor - 7 + k AS t, injury AS label, {_DAY_COLS}
  FROM resolved CROSS JOIN range(7) AS r(k)
),
cover AS (SELECT athlete_id, t, min(anchor) AS anchor, count(*) AS n_windows FROM days GROUP BY athlete_id, t),
panel AS MATERIALIZED (SELECT d.*, c.n_windows FROM days d JOIN cover c USING (athlete_id, t, anchor))"""

UNPIVOT_WINDOWS_SQL = f"""WITH {RESOLVED_WINDOWS_CTE}
SELECT athlete_id, anchor, k AS offset, anchor - 7 + k AS t, injury AS label, {_DAY_COLS}
FROM resolved CROSS JOIN range(7) AS r(k)"""

DEDUPE_DAYS_SQL = f"""WITH {DAILY_PANEL_CTE}
SELECT athlete_id, t, label, {_METRIC_COLS}, anchor AS source_anchor, n_windows FROM panel"""

_SPINE = """spine AS MATERIALIZED (
  SELECT athlete_id, unnest(range(min(t), max(t) + 1)) AS t FROM panel GROUP BY athlete_id
),
dense AS MATERIALIZED (
  SELECT s.athlete_id, s.t, p.label, {cols}, p.t IS NULL AS is_filled
  FROM spine s LEFT JOIN panel p ON p.athlete_id = s.athlete_id AND p.t = s.t
)""".format(cols=", ".join(f"p.{m}" for m in _M))

FILL_MISSING_DAYS_SQL = f"""WITH {DAILY_PANEL_CTE}, {_SPINE}
SELECT * FROM dense"""

PANEL_GAPS_SQL = f"""WITH {DAILY_PANEL_CTE}, {_SPINE},
missing AS (
  SELECT athlete_id, t, t - row_number() OVER (PARTITION BY athlete_id ORDER BY t) AS grp
  FROM dense WHERE is_filled
)
SELECT athlete_id, min(t) AS gap_start, max(t) AS gap_end, max(t) - min(t) + 1 AS gap_days
FROM missing GROUP BY athlete_id, grp"""

_LAGGED = "lagged AS (SELECT d.athlete_id, d.t, d.label, [{cells}] AS metrics FROM dense d {joins})".format(
    cells=", ".join(f"l{6 - k}.{m}" for k in range(7) for m in _M),
    joins=" ".join(
        f"LEFT JOIN dense l{d} ON l{d}.athlete_id = d.athlete_id AND l{d}.t = d.t - {d}" for d in range(7)
    ),
)

LAG_FEATURES_SQL = f"""WITH {DAILY_PANEL_CTE}, {_SPINE}, {_LAGGED}
SELECT * FROM lagged"""

_WINDOWS_FROM_LAGGED = """SELECT athlete_id, t + 1 AS anchor, label AS injury, metrics FROM lagged
WHERE list_count(metrics) = 70"""

COMPLETE_WINDOWS_SQL = f"""WITH {DAILY_PANEL_CTE}, {_SPINE}, {_LAGGED}
{_WINDOWS_FROM_LAGGED}"""

BUILD_WINDOWS_SQL = COMPLETE_WINDOWS_SQL

ASSEMBLE_FEATURES_SQL = f"""WITH {RESOLVED_WINDOWS_CTE}
SELECT athlete_id, anchor, injury AS label, metrics AS features FROM resolved"""

STACK_SEQUENCES_SQL = f"""WITH {RESOLVED_WINDOWS_CTE}
SELECT athlete_id, anchor, injury AS label,
       [metrics[k * 10 + 1 : k * 10 + 10] FOR k IN range(7)] AS sequence
FROM resolved"""

_HEALTHY_AGGS = ",\n  ".join(
    f"avg({m}) AS {m}__avg, stddev_samp({m}) AS {m}__sd, min({m}) AS {m}__lo, max({m}) AS {m}__hi" for m in _M
)
_BASELINE_COLS = ",\n  ".join(
    [f"CASE WHEN {m}__lo = {m}__hi THEN {m}__lo ELSE {m}__avg END AS {m}_mean" for m in _M]
    + [
        f"CASE WHEN n_healthy < 2 THEN NULL WHEN {m}__lo = {m}__hi THEN 0.01 ELSE {m}__sd END AS {m}_std"
        for m in _M
    ]
)
BASELINE_CTE = f"""{DAILY_PANEL_CTE},
healthy_agg AS (
  SELECT athlete_id, count(*) AS n_healthy,
  {_HEALTHY_AGGS}
  FROM panel WHERE label = 0 GROUP BY athlete_id
),
stats AS MATERIALIZED (SELECT athlete_id, n_healthy,
  {_BASELINE_COLS}
  FROM healthy_agg)"""

BASELINE_STATS_SQL = f"""WITH {BASELINE_CTE}
SELECT * FROM stats"""

_Z_COLS = ", ".join(f"(p.{m} - s.{m}_mean) / s.{m}_std AS {m}" for m in _M)
ZSCORE_CTE = f"""{BASELINE_CTE},
zpanel AS MATERIALIZED (SELECT p.athlete_id, p.t, p.label, {_Z_COLS} FROM panel p JOIN stats s USING (athlete_id))"""

ZSCORE_BY_ENTITY_SQL = f"""WITH {ZSCORE_CTE}
SELECT * FROM zpanel"""


def _minmax_cols(src: str) -> str:
    return ", ".join(
        f"CASE WHEN b.{m}_hi = b.{m}_lo THEN CASE WHEN x.{m} IS NOT NULL THEN 0.0 END "
        f"ELSE (x.{m} - b.{m}_lo) / (b.{m}_hi - b.{m}_lo) END AS {m}"
        for m in _M
    )


_BOUNDS = ", ".join(f"min({m}) AS {m}_lo, max({m}) AS {m}_hi" for m in _M)

MINMAX_SCALE_SQL = f"""WITH {DAILY_PANEL_CTE},
bounds AS (SELECT {_BOUNDS} FROM panel)
SELECT x.athlete_id, x.t, x.label, {_minmax_cols('x')} FROM panel x, bounds b"""



def _windows_of(panel: str) -> str:
    """Windows of seven consecutive days of ``panel``, after days with a null metric are dropped."""
    return f"""SELECT athlete_id, t + 1 AS anchor, label AS injury, metrics FROM (
    SELECT athlete_id, t, label, t - lag(t, 6) OVER w AS span,
           [{', '.join((f'lag({m}, {6 - k}) OVER w' if k < 6 else m) for k in range(7) for m in _M)}] AS metrics
    FROM {panel} WHERE {' AND '.join(f'{m} IS NOT NULL' for m in _M)} WINDOW w AS (PARTITION BY athlete_id ORDER BY t))
  WHERE span = 6"""


NORMALISED_PANEL_CTE = f"""{ZSCORE_CTE},
zbounds AS (SELECT {_BOUNDS} FROM zpanel),
scaled AS MATERIALIZED (SELECT x.athlete_id, x.t, x.label, {_minmax_cols('x')} FROM zpanel x, zbounds b),
nwin AS ({_windows_of('scaled')})"""

TRAIN_SCALED_CTE = f"""{ZSCORE_CTE},
whole AS MATERIALIZED (SELECT DISTINCT athlete_id FROM ({_windows_of('zpanel')})),
tested AS (SELECT athlete_id FROM whole ORDER BY athlete_id DESC LIMIT 10),
zbounds AS (SELECT {_BOUNDS} FROM zpanel WHERE athlete_id IN (FROM whole) AND athlete_id NOT IN (FROM tested)),
scaled AS MATERIALIZED (SELECT x.athlete_id, x.t, x.label, {_minmax_cols('x')} FROM zpanel x, zbounds b),
nwin AS ({_windows_of('scaled')})"""

NORMALISE_WINDOWS_SQL = f"""WITH {NORMALISED_PANEL_CTE}
SELECT * FROM nwin"""

THIN_BASELINES_SQL = f"""WITH {DAILY_PANEL_CTE},
per_day AS (SELECT athlete_id, count(*) AS n_days, count(*) FILTER (WHERE label = 0) AS n_healthy
            FROM panel GROUP BY athlete_id),
per_win AS (SELECT athlete_id, count(*) AS n_windows FROM resolved GROUP BY athlete_id)
SELECT d.athlete_id, d.n_days, d.n_healthy, coalesce(w.n_windows, 0) AS n_windows,
       CASE WHEN d.n_healthy = 0 THEN 'no_healthy_day' ELSE 'one_healthy_day' END AS reason
FROM per_day d LEFT JOIN per_win w USING (athlete_id) WHERE d.n_healthy <= 1"""

CONSTANT_BASELINES_SQL = f"""WITH {DAILY_PANEL_CTE},
healthy AS (SELECT * FROM panel WHERE label = 0),
long AS (
  {' UNION ALL '.join(f"SELECT athlete_id, '{m}' AS metric, {m} AS v FROM healthy" for m in _M)}
)
SELECT athlete_id, metric, min(v) AS value, count(*) AS n_healthy FROM long
GROUP BY athlete_id, metric HAVING count(*) >= 2 AND min(v) = max(v)"""

PANEL_CONFLICTS_SQL = f"""WITH {DAILY_PANEL_CTE}
SELECT athlete_id, t, count(*) AS n_windows, count(DISTINCT [{_METRIC_COLS}]) AS n_value_versions,
       count(DISTINCT label) AS n_label_versions, min(anchor) AS first_anchor
FROM days GROUP BY athlete_id, t
HAVING count(*) >= 2 AND (count(DISTINCT [{_METRIC_COLS}]) > 1 OR count(DISTINCT label) > 1)"""

WINDOW_ROUNDTRIP_CHECK_SQL = f"""WITH {DAILY_PANEL_CTE}, {_SPINE}, {_LAGGED},
rebuilt AS ({_WINDOWS_FROM_LAGGED}),
both_sides AS (
  SELECT coalesce(i.athlete_id, r.athlete_id) AS athlete_id, i.anchor IS NOT NULL AS has_i,
         r.anchor IS NOT NULL AS has_r,
         (i.injury IS DISTINCT FROM r.injury OR i.metrics IS DISTINCT FROM r.metrics) AS differs
  FROM resolved i FULL OUTER JOIN rebuilt r ON i.athlete_id = r.athlete_id AND i.anchor = r.anchor
)
SELECT athlete_id, count(*) FILTER (WHERE has_i) AS n_input, count(*) FILTER (WHERE has_r) AS n_rebuilt,
       count(*) FILTER (WHERE has_r AND NOT has_i) AS n_new, count(*) FILTER (WHERE has_i AND NOT has_r) AS n_lost,
       count(*) FILTER (WHERE has_i AND has_r AND differs) AS n_changed
FROM both_sides GROUP BY athlete_id HAVING count(*) FILTER (WHERE has_i) > 0"""

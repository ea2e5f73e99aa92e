"""Reference SQL (DuckDB dialect) for the training-data queries.

Random choices use the same seeded MD5 hash as the Spark code: the first
15 hex digits of ``md5('42:' || keys)`` as an integer.
"""

from __future__ import annotations

from panelrisk.plans.windows_sql import NORMALISED_PANEL_CTE, RESOLVED_WINDOWS_CTE, TRAIN_SCALED_CTE


def _hash(*cols: str) -> str:
    return "('0x' || substr(md5(concat_ws(':', '42', " + ", ".join(f"{c}::VARCHAR" for c in cols) + ")), 1, 15))::BIGINT"


_PREPARED = f"""{NORMALISED_PANEL_CTE},
held AS (SELECT DISTINCT athlete_id FROM nwin ORDER BY athlete_id DESC LIMIT 10),
prep AS MATERIALIZED (
  SELECT athlete_id, anchor, injury AS label,
         CASE WHEN athlete_id IN (SELECT athlete_id FROM held) THEN 'test' ELSE 'train' END AS split,
         metrics AS features
  FROM nwin
),
train AS (SELECT * FROM prep WHERE split = 'train'),
elig AS (
  SELECT athlete_id, count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg
  FROM train GROUP BY athlete_id HAVING count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0
)"""

PREPARE_TRAINING_DATA_SQL = f"WITH {_PREPARED} SELECT * FROM prep"

LEAK_FREE_TRAINING_DATA_SQL = f"""WITH {TRAIN_SCALED_CTE}
SELECT athlete_id, anchor, injury AS label, CASE WHEN athlete_id IN (FROM tested) THEN 'test' ELSE 'train' END AS split, metrics AS features
FROM nwin"""

ELIGIBLE_ENTITIES_SQL = f"WITH {_PREPARED} SELECT * FROM elig"

BALANCED_BOOTSTRAP_SQL = f"""WITH {_PREPARED},
quota AS (SELECT greatest(floor(2048 / nullif(count(*), 0)), 1)::INT AS q FROM elig),
strata AS (
  SELECT e.athlete_id, l.label, CASE WHEN l.label = 1 THEN e.n_pos ELSE e.n_neg END AS n, b.bag,
         unnest(range(quota.q)) AS draw
  FROM elig e, (VALUES (0), (1)) AS l(label), (VALUES (-1), (1), (2), (3), (4), (5), (6), (7), (8), (9)) AS b(bag), quota
),
numbered AS (
  SELECT athlete_id, label, anchor, row_number() OVER (PARTITION BY athlete_id, label ORDER BY anchor) - 1 AS idx
  FROM train WHERE athlete_id IN (SELECT athlete_id FROM elig)
)
SELECT s.bag, s.athlete_id, s.label, s.draw::INT AS draw, n.anchor
FROM strata s JOIN numbered n
  ON n.athlete_id = s.athlete_id AND n.label = s.label
 AND n.idx = {_hash('s.bag', 's.athlete_id', 's.label', 's.draw::INT')} % s.n"""

_RANKED = f"""ranked AS (
  SELECT athlete_id, anchor, row_number() OVER (ORDER BY {_hash('athlete_id', 'anchor')}, athlete_id, anchor) - 1 AS rk,
         count(*) OVER () AS n
  FROM nwin
)"""

RANDOM_SPLIT_SQL = f"""WITH {NORMALISED_PANEL_CTE}, {_RANKED}
SELECT athlete_id, anchor,
  CASE WHEN rk < ceil(0.15 * n) THEN 'test'
       WHEN rk < ceil(0.15 * n) + ceil((0.15 / 0.85) * (n - ceil(0.15 * n))) THEN 'validation'
       ELSE 'train' END AS split
FROM ranked"""

KFOLD_ASSIGN_SQL = f"""WITH {NORMALISED_PANEL_CTE}, {_RANKED}
SELECT athlete_id, anchor, (rk % 5)::INT AS fold FROM ranked"""

GROUPED_RANDOM_SPLIT_SQL = f"""WITH {NORMALISED_PANEL_CTE},
ath AS (
  SELECT athlete_id, row_number() OVER (ORDER BY {_hash('athlete_id')}, athlete_id) - 1 AS rk, count(*) OVER () AS n
  FROM (SELECT DISTINCT athlete_id FROM nwin)
),
assigned AS (
  SELECT athlete_id,
    CASE WHEN rk < ceil(0.15 * n) THEN 'test'
         WHEN rk < ceil(0.15 * n) + ceil((0.15 / 0.85) * (n - ceil(0.15 * n))) THEN 'validation'
         ELSE 'train' END AS split
  FROM ath
)
SELECT w.athlete_id, w.anchor, a.split FROM nwin w JOIN assigned a USING (athlete_id)"""

_HELD_RESOLVED = f"""{RESOLVED_WINDOWS_CTE},
held AS (SELECT DISTINCT athlete_id FROM resolved ORDER BY athlete_id DESC LIMIT 10),
hr AS (
  SELECT athlete_id, anchor, injury,
         CASE WHEN athlete_id IN (SELECT athlete_id FROM held) THEN 'test' ELSE 'train' END AS split
  FROM resolved
)"""

HOLDOUT_ENTITIES_SQL = f"WITH {_HELD_RESOLVED} SELECT * FROM hr"

CLASS_COUNTS_SQL = f"""WITH {_HELD_RESOLVED}
SELECT split, injury AS label, count(*) AS n_windows, count(DISTINCT athlete_id) AS n_athletes
FROM hr GROUP BY split, injury"""

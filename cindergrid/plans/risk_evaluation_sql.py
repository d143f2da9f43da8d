"""DuckDB queries for the risk evaluations."""

from cindergrid.operators.risk import WEIGHTS
from cindergrid.plans.fire_activity_sql import STATIC_SOURCES
from cindergrid.plans.risk_sql import DAY_SCORES, RISK_ROWS, risk_rows_sql, score_sql
from cindergrid.plans.shared_sql import COUNTY_DAYS, FIRE_DAYS, MEASURE_COLUMNS_SQL
from cindergrid.schemas import MEASURES

BACKTEST = f"""
WITH fires AS MATERIALIZED ({FIRE_DAYS})
SELECT CASE WHEN score IS NULL THEN -1 WHEN score < 0.15 THEN 0 WHEN score < 0.2 THEN 1
            WHEN score < 0.25 THEN 2 WHEN score < 0.3 THEN 3 ELSE 4 END AS band,
       count(*) AS n_county_days, count(fires.geoid) AS n_followed, count(fires.geoid) / count(*) AS followed_share,
       avg(coalesce(fires.num_fires, 0)) AS avg_next_fires
FROM ({DAY_SCORES}) days LEFT JOIN fires ON fires.geoid = days.geoid AND fires.date = days.date + 1
WHERE days.date < (SELECT max(date) FROM fires) GROUP BY ALL
"""

_VARIANTS = " UNION ALL ".join(
    f"""SELECT '{term}' AS term, geoid, date, max(risk_index) AS score,
               max({score_sql(name for name in WEIGHTS if name != term)}) AS variant FROM scored GROUP BY ALL"""
    for term in WEIGHTS
)

WEIGHT_SENSITIVITY = f"""
WITH scored AS MATERIALIZED (FROM ({RISK_ROWS}) WHERE risk_index IS NOT NULL), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY term, date ORDER BY score DESC, geoid) <= 10 AS top,
           row_number() OVER (PARTITION BY term, date ORDER BY variant DESC, geoid) <= 10 AS still_top
    FROM ({_VARIANTS})
)
SELECT term, count(score) AS n_county_days, avg(abs(variant - score)) AS avg_abs_change,
       avg(still_top::INT) FILTER (top) AS top_ten_kept
FROM (SELECT unnest({list(WEIGHTS)}) AS term) LEFT JOIN ranked USING (term) GROUP BY term
"""

LAGGED_CORRELATIONS = f"""
WITH fires AS MATERIALIZED ({FIRE_DAYS}), wanted AS (
    SELECT measure, unnest(range(8))::INT AS lag_days FROM (SELECT unnest({list(MEASURES)}) AS measure)
), pairs AS (
    SELECT measure, lag_days, value, coalesce(num_fires, 0) AS later_fires
    FROM (UNPIVOT ({COUNTY_DAYS}) ON {MEASURE_COLUMNS_SQL} INTO NAME measure VALUE value) days JOIN wanted USING (measure)
    LEFT JOIN fires ON fires.geoid = days.geoid AND fires.date = days.date + lag_days
    WHERE days.date + lag_days <= (SELECT max(date) FROM fires)
)
SELECT measure, lag_days, count(value) AS n_pairs,
       CASE WHEN min(value) < max(value) AND min(later_fires) < max(later_fires)
            THEN corr(value, later_fires) END AS correlation
FROM wanted LEFT JOIN pairs USING (measure, lag_days) GROUP BY ALL
"""

_NON_STATIC_DETECTIONS = f"""(
    FROM fire_detections ANTI JOIN ({STATIC_SOURCES})
    ON cell_x = floor(longitude * 64) AND cell_y = floor(latitude * 64)
)"""

OPEN_FIRE_SCORES = f"""
SELECT geoid, date, score, num_fires AS n_fires, open_fire_score, n_open_fires
FROM ({DAY_SCORES}) LEFT JOIN (
    SELECT geoid, date, max(risk_index) AS open_fire_score, max(num_fires) AS n_open_fires
    FROM ({risk_rows_sql(detections=_NON_STATIC_DETECTIONS)}) WHERE risk_index IS NOT NULL GROUP BY ALL
) USING (geoid, date)
WHERE score IS NOT NULL
"""

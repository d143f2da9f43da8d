"""DuckDB reference queries for the risk reports."""

from cindergrid.plans.counties_sql import NEIGHBORS
from cindergrid.plans.risk_sql import DAY_SCORES

TOP_COUNTIES = f"""
WITH ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY date ORDER BY score DESC, geoid))::INT AS place
    FROM ({DAY_SCORES}) WHERE score IS NOT NULL
)
SELECT today.date, today.place, today.geoid, today.county, today.score, eve.place AS previous_place
FROM ranked today LEFT JOIN ranked eve ON eve.geoid = today.geoid AND eve.date = today.date - 1
WHERE today.place <= 10
"""

STATE_ROLLUP = f"""
SELECT CASE grouping(state, month_start) WHEN 0 THEN 'state_month' WHEN 1 THEN 'state' ELSE 'all' END AS grain,
       state, month_start, count(*) AS n_county_days, count(score) AS n_scored,
       coalesce(sum(num_fires), 0)::BIGINT AS n_fires, avg(score) AS avg_score, max(score) AS max_score
FROM (SELECT *, date_trunc('month', date)::DATE AS month_start FROM ({DAY_SCORES}))
GROUP BY ROLLUP (state, month_start)
"""

HIGH_RISK_STREAKS = f"""
WITH high AS MATERIALIZED (FROM ({DAY_SCORES}) WHERE score >= 0.25), starts AS (
    SELECT geoid, date AS start_date FROM high today
    WHERE NOT EXISTS (FROM high eve WHERE eve.geoid = today.geoid AND eve.date = today.date - 1)
)
SELECT high.geoid, start_date, max(date) AS end_date, count(*)::INT AS n_days, max(score) AS peak_score,
       first(date ORDER BY score DESC, date) AS peak_date
FROM high ASOF JOIN starts ON high.geoid = starts.geoid AND date >= start_date GROUP BY ALL
"""

HIGH_RISK_REGIONS = f"""
WITH RECURSIVE high AS MATERIALIZED (
    SELECT date, geoid, score FROM ({DAY_SCORES}) WHERE score >= 0.25
), neighbors AS MATERIALIZED ({NEIGHBORS}), reached AS (
    SELECT date, geoid, geoid AS origin FROM high
    UNION
    SELECT high.date, high.geoid, origin
    FROM reached JOIN neighbors USING (geoid) JOIN high ON high.geoid = neighbor_geoid AND high.date = reached.date
)
SELECT date, geoid, score, region_geoid, count(*) OVER region AS n_counties, max(score) OVER region AS peak_score
FROM high JOIN (SELECT date, geoid, min(origin) AS region_geoid FROM reached GROUP BY ALL) USING (date, geoid)
WINDOW region AS (PARTITION BY date, region_geoid)
"""

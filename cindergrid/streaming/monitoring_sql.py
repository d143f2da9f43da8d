"""DuckDB reference queries for the final state of the monitoring tables."""

from cindergrid.plans.shared_sql import TIMED_DETECTIONS

SATELLITE_ACTIVITY = f"""
WITH spans AS (
    SELECT satellite, frp, confidence IN ('H', 'h', 'M', 'n') AS confident,
           time_bucket(INTERVAL 6 HOUR, seen_at) - to_hours(unnest([0, 6, 12, 18])) AS span_start
    FROM ({TIMED_DETECTIONS}) WHERE seen_at IS NOT NULL
)
SELECT satellite, span_start, count(*) AS n_rows, count(*) FILTER (confident) AS n_confident,
       sum(frp) FILTER (confident) AS confident_frp
FROM spans GROUP BY ALL
"""

EPISODES = f"""
WITH marked AS (
    SELECT *, county_geoid::BIGINT AS geoid,
           seen_at > lag(seen_at) OVER (PARTITION BY county_geoid::BIGINT ORDER BY seen_at) + INTERVAL 36 HOUR AS opens
    FROM ({TIMED_DETECTIONS})
    WHERE confidence IN ('H', 'h', 'M', 'n') AND seen_at IS NOT NULL AND county_geoid IS NOT NULL
)
SELECT geoid, min(seen_at) AS first_seen, max(seen_at) AS last_seen,
       count(DISTINCT (seen_at, latitude, longitude)) AS n_sightings, max(frp) AS max_frp
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY geoid ORDER BY seen_at) AS episode FROM marked)
GROUP BY geoid, episode
"""

OUTAGES = """
WITH attempts AS MATERIALIZED (
    SELECT source, run_id, started_at, coalesce(http_status >= 400, true) AS down,
           row_number() OVER (PARTITION BY source ORDER BY started_at, run_id, fetch_id) AS turn
    FROM fire_fetches JOIN ingest_runs USING (run_id) WHERE job = 'fire'
)
SELECT failure.source, arg_min(failure.run_id, failure.turn) AS first_run_id, min(failure.started_at) AS down_at,
       count(*) AS n_failures, success.started_at AS recovered_at
FROM (FROM attempts WHERE down) failure
ASOF LEFT JOIN (FROM attempts WHERE NOT down) success ON failure.source = success.source AND failure.turn < success.turn
GROUP BY failure.source, success.turn, success.started_at
"""

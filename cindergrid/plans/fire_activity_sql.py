"""DuckDB reference queries for the fire activity jobs."""

from cindergrid.plans.counties_sql import NEIGHBORS, SHAPE_CATALOG
from cindergrid.plans.shared_sql import (
    GRIDDED_FIRES,
    FIRE_DAYS,
    FIRES,
    TIMED_DETECTIONS,
    haversine_km_sql,
)

HEAT_TILES = f"""
SELECT cells_per_degree, date_trunc('month', date)::DATE AS month_start,
       floor(longitude * cells_per_degree)::INT AS cell_x, floor(latitude * cells_per_degree)::INT AS cell_y,
       count(*) AS n_fires, sum(frp) AS sum_frp, max(bright_ti4) AS max_bright
FROM (SELECT *, unnest([1, 4, 16, 64]) AS cells_per_degree FROM ({GRIDDED_FIRES})) GROUP BY ALL
"""

STATIC_SOURCES = f"""
WITH fires AS (SELECT *, count(geoid) OVER (PARTITION BY x, y, geoid) AS county_fires FROM ({GRIDDED_FIRES}))
SELECT x AS cell_x, y AS cell_y, count(DISTINCT date) AS n_days, count(*) AS n_fires, min(date) AS first_date,
       max(date) AS last_date, avg(frp) AS avg_frp, first(geoid ORDER BY county_fires DESC, geoid) AS geoid
FROM fires GROUP BY x, y HAVING n_days >= 2 AND 4 * n_days >= (SELECT count(DISTINCT date) FROM fires)
"""

CONFIRMATIONS = f"""
WITH sightings AS MATERIALIZED (
    SELECT DISTINCT satellite, seen_at, latitude, longitude, floor(latitude * 100)::INT AS band
    FROM ({TIMED_DETECTIONS}) WHERE satellite IS NOT NULL AND seen_at IS NOT NULL AND latitude + longitude IS NOT NULL
), pairs AS (
    SELECT a.satellite, a.seen_at, a.latitude, a.longitude, b.satellite AS other,
           {haversine_km_sql("a.latitude", "a.longitude", "b.latitude", "b.longitude")} AS km
    FROM (SELECT *, unnest([band - 1, band, band + 1]) AS near_band FROM sightings) a JOIN sightings b
      ON b.band = a.near_band AND a.satellite <> b.satellite AND abs(date_diff('minute', a.seen_at, b.seen_at)) <= 60
)
SELECT satellite, seen_at, latitude, longitude, count(DISTINCT other)::INT AS n_other_satellites, min(km) AS nearest_km
FROM sightings LEFT JOIN (FROM pairs WHERE km <= 1) USING (satellite, seen_at, latitude, longitude) GROUP BY ALL
"""

LOCAL_DAY_COUNTS = f"""
WITH fires AS (
    SELECT county_geoid::BIGINT AS geoid, acq_date,
           coalesce(timezone('America/Los_Angeles', timezone('UTC', min(seen_at)))::DATE, acq_date) AS local_date
    FROM ({TIMED_DETECTIONS})
    WHERE confidence IN ('H', 'h', 'M', 'n') AND bright_ti4 + frp IS NOT NULL AND acq_date IS NOT NULL
      AND county_geoid IS NOT NULL
    GROUP BY geoid, acq_date, bright_ti4, confidence, frp, latitude, longitude
)
SELECT geoid, date, coalesce(n_utc, 0) AS n_utc, coalesce(n_local, 0) AS n_local
FROM (SELECT geoid, acq_date AS date, count(*) AS n_utc FROM fires GROUP BY ALL)
FULL JOIN (SELECT geoid, local_date AS date, count(*) AS n_local FROM fires GROUP BY ALL) USING (geoid, date)
"""

NEIGHBOR_EXPOSURE = f"""
WITH exposure AS (
    SELECT neighbors.geoid, date, count(DISTINCT neighbor_geoid) AS n_burning_neighbors,
           count(*) AS neighbor_fires, sum(frp) AS neighbor_frp
    FROM ({NEIGHBORS}) neighbors JOIN ({FIRES}) fires ON fires.geoid = neighbor_geoid GROUP BY ALL
)
SELECT exposure.*, coalesce(num_fires, 0) AS own_fires FROM exposure LEFT JOIN ({FIRE_DAYS}) USING (geoid, date)
"""

HOPS_TO_FIRE = f"""
WITH RECURSIVE counties AS MATERIALIZED (
    SELECT geoid::BIGINT AS geoid FROM ({SHAPE_CATALOG})
), neighbors AS MATERIALIZED ({NEIGHBORS}), paths(origin, geoid, hops) USING KEY (origin, geoid) AS (
    SELECT geoid, geoid, 0 FROM counties
    UNION ALL
    SELECT DISTINCT origin, neighbor_geoid, hops + 1 FROM paths p JOIN neighbors USING (geoid)
    WHERE NOT EXISTS (FROM recurring.paths known WHERE known.origin = p.origin AND known.geoid = neighbor_geoid)
), burning AS (
    SELECT date, geoid AS origin FROM ({FIRE_DAYS}) JOIN counties USING (geoid) WHERE num_fires >= 10
), nearest AS (
    SELECT date, geoid, min([hops, origin]) AS best FROM burning JOIN paths USING (origin) GROUP BY ALL
)
SELECT date, geoid, best[1]::INT AS hops, best[2] AS burning_geoid
FROM (SELECT geoid, unnest((SELECT list(DISTINCT date) FROM burning)) AS date FROM counties)
LEFT JOIN nearest USING (date, geoid)
"""

HOT_SPOTS = f"""
WITH counties AS (SELECT geoid::BIGINT AS geoid FROM ({SHAPE_CATALOG})), months AS (
    SELECT date_trunc('month', date)::DATE AS month_start, geoid, count(*) AS n FROM ({FIRES}) GROUP BY ALL
), counts AS (
    SELECT month_start, geoid AS neighbor_geoid, coalesce(n, 0) AS x, avg(x) OVER same_month AS mean,
           stddev_pop(x) OVER same_month AS deviation, count(*) OVER same_month AS n_all
    FROM (SELECT geoid, unnest((SELECT list(DISTINCT month_start) FROM months)) AS month_start FROM counties)
    LEFT JOIN months USING (month_start, geoid) WINDOW same_month AS (PARTITION BY month_start)
)
SELECT month_start, geoid, count(*) AS n_counties, sum(x)::BIGINT AS n_fires,
       (n_fires - mean * n_counties)
       / nullif(deviation * sqrt((n_all * n_counties - n_counties ^ 2) / nullif(n_all - 1, 0)), 0) AS gi_z,
       coalesce(gi_z >= 1.96, false) AS is_hot_spot
FROM (({NEIGHBORS}) UNION ALL SELECT geoid, geoid FROM counties) JOIN counts USING (neighbor_geoid)
GROUP BY month_start, geoid, mean, deviation, n_all HAVING n_fires > 0
"""

SEASON_CALENDAR = f"""
WITH days AS (SELECT geoid, year(date)::INT AS fire_year, date, num_fires FROM ({FIRE_DAYS}) WHERE geoid IS NOT NULL),
counted AS (
    SELECT geoid, fire_year, d.date, sum(o.num_fires)::BIGINT AS n_fires,
           sum(o.num_fires) FILTER (o.date <= d.date) AS so_far,
           (sum(o.num_fires) FILTER (o.date BETWEEN d.date - 6 AND d.date))::BIGINT AS in_week
    FROM days d JOIN days o USING (geoid, fire_year) GROUP BY ALL
)
SELECT geoid, fire_year, n_fires, min(date) FILTER (10 * so_far >= n_fires) AS season_start,
       min(date) FILTER (2 * so_far >= n_fires) AS season_middle,
       min(date) FILTER (10 * so_far >= 9 * n_fires) AS season_end,
       first(date ORDER BY in_week DESC, date) AS peak_week_end, max(in_week) AS peak_week_fires
FROM counted GROUP BY geoid, fire_year, n_fires
"""

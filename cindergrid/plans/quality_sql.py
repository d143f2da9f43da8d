"""DuckDB queries for the data quality checks."""

from cindergrid.plans.counties_sql import COUNTY_LIST, SHAPE_CATALOG
from cindergrid.plans.shared_sql import FIRES, MEASURE_COLUMNS_SQL
from cindergrid.schemas import MEASURES

_FILTER_OUTCOMES = (
    "confidence",
    "incomplete",
    "repeated",
    "no_county",
    "no_weather",
    "counted",
)

FILTER_FUNNEL = f"""
WITH fates AS (
    SELECT acq_date, CASE
        WHEN coalesce(confidence, '') NOT IN ('H', 'h', 'M', 'n') THEN 'confidence'
        WHEN bright_ti4 IS NULL OR frp IS NULL OR acq_date IS NULL THEN 'incomplete'
        WHEN row_number() OVER (
            PARTITION BY confidence, bright_ti4, frp, acq_date, latitude, longitude, county_geoid::BIGINT
        ) > 1 THEN 'repeated'
        WHEN county_geoid IS NULL THEN 'no_county'
        WHEN NOT EXISTS (FROM county_weather WHERE geoid = county_geoid::BIGINT AND date = acq_date) THEN 'no_weather'
        ELSE 'counted' END AS fate
    FROM fire_detections
)
SELECT acq_date AS date, count(*) AS n_rows,
       {", ".join(f"count(*) FILTER (fate = '{outcome}') AS n_{outcome}" for outcome in _FILTER_OUTCOMES)}
FROM fates GROUP BY ALL
"""

ARRIVAL_LAGS = """
WITH sightings AS (
    SELECT satellite, (min(run_date) - acq_date)::INT AS lag_days FROM fire_detections
    WHERE acq_date IS NOT NULL GROUP BY satellite, acq_date, acq_time, latitude, longitude
)
SELECT satellite, lag_days, count(*) AS n_sightings, max(share) AS share_arrived
FROM (SELECT *, cume_dist() OVER (PARTITION BY satellite ORDER BY lag_days) AS share FROM sightings) GROUP BY ALL
"""

INVALID_WEATHER = f"""
SELECT *, count(*) AS n_copies FROM (
    SELECT *, [reason FOR reason IN [
        CASE WHEN date IS NULL THEN 'no_date' END,
        CASE WHEN {" + ".join(MEASURES)} IS NULL THEN 'missing_measure' END,
        CASE WHEN rain_sum_in < 0 OR wind_speed_max_mph < 0 OR wind_gusts_max_mph < 0 OR sunshine_duration_s < 0
             THEN 'negative' END,
        CASE WHEN temp_min_f > temp_max_f THEN 'temp_order' END,
        CASE WHEN wind_speed_max_mph > wind_gusts_max_mph THEN 'gust_order' END
    ] IF reason IS NOT NULL] AS reasons
    FROM county_weather
) WHERE len(reasons) > 0 GROUP BY ALL
"""

COVERAGE_GAPS = rf"""
WITH counties AS (
    SELECT DISTINCT TRY_CAST(geoid AS BIGINT) AS geoid FROM ({COUNTY_LIST}) WHERE regexp_full_match(geoid, '\d+')
), missing AS (
    SELECT geoid,
           unnest((SELECT generate_series(min(date), max(date), INTERVAL 1 DAY) FROM county_weather))::DATE AS day
    FROM counties
    EXCEPT SELECT geoid, date FROM county_weather
)
SELECT geoid, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS n_days
FROM (SELECT *, day - (row_number() OVER (PARTITION BY geoid ORDER BY day))::INT AS gap FROM missing)
GROUP BY geoid, gap
"""

FORECAST_CONFLICTS = f"""
SELECT geoid, date, count(*) AS n_rows, count(DISTINCT (county, state, lat, lon, {MEASURE_COLUMNS_SQL})) AS n_versions,
       count(DISTINCT ({MEASURE_COLUMNS_SQL})) AS n_forecasts, max(temp_max_f) - min(temp_max_f) AS temp_max_spread,
       max(wind_gusts_max_mph) - min(wind_gusts_max_mph) AS gust_spread,
       max(rain_sum_in) - min(rain_sum_in) AS rain_spread
FROM county_weather WHERE date IS NOT NULL GROUP BY geoid, date HAVING n_versions > 1
"""

COUNTY_RECONCILIATION = rf"""
WITH listed AS (SELECT geoid::BIGINT AS geoid FROM ({COUNTY_LIST}) WHERE regexp_full_match(geoid, '\d+')),
drawn AS (SELECT geoid::BIGINT AS geoid FROM ({SHAPE_CATALOG})), fires AS ({FIRES}),
lost AS (FROM fires ANTI JOIN county_weather USING (geoid, date)), ids(id) AS (
    FROM listed UNION FROM drawn UNION SELECT geoid FROM county_weather UNION SELECT geoid FROM fires
), counties AS (
    SELECT id AS geoid, id IN (FROM listed) AS is_listed, id IN (FROM drawn) AS has_shape,
           (SELECT count(DISTINCT date) FROM county_weather w WHERE w.geoid = id) AS n_weather_days,
           (SELECT count(*) FROM fires WHERE fires.geoid = id) AS n_fires,
           (SELECT count(*) FROM lost WHERE lost.geoid = id) AS n_lost_fires
    FROM ids WHERE id IS NOT NULL
)
SELECT *, if(NOT is_listed AND n_fires + n_weather_days > 0, ['not_listed'], [])
          || if(NOT has_shape AND (is_listed OR n_fires > 0), ['no_shape'], [])
          || if(n_weather_days = 0 AND (is_listed OR n_fires > 0), ['no_weather'], []) AS issues
FROM counties
"""

"""DuckDB reference queries for the weather jobs."""

from cindergrid.plans.counties_sql import NEIGHBORS
from cindergrid.plans.shared_sql import (
    GRIDDED_FIRES,
    COUNTY_DAYS,
    FIRE_DAYS,
    MEASURE_COLUMNS_SQL,
    haversine_km_sql,
)

DRYNESS = f"""
WITH days AS MATERIALIZED ({COUNTY_DAYS}), pasts AS (
    SELECT today.geoid, today.date, today.date - past.date AS age, past.rain_sum_in AS rain, past.temp_max_f AS heat
    FROM days today JOIN days past ON past.geoid = today.geoid AND past.date <= today.date
)
SELECT geoid, date, (min(age) FILTER (rain >= 0.1))::INT AS days_since_rain,
       round(sum(rain) FILTER (age < 7), 6) AS rain_7d, round(sum(rain) FILTER (age < 30), 6) AS rain_30d,
       max(heat) FILTER (age < 7) AS temp_max_7d, (count(rain) FILTER (age < 30))::INT AS n_days_30d
FROM pasts GROUP BY ALL
"""

ANOMALIES = f"""
WITH days AS MATERIALIZED (SELECT geoid, date, temp_max_f AS heat, wind_gusts_max_mph AS gust FROM ({COUNTY_DAYS}))
SELECT d.geoid, d.date,
       CASE WHEN min(n.heat) < max(n.heat) THEN round((d.heat - avg(n.heat)) / stddev_samp(n.heat), 4) END AS temp_z,
       CASE WHEN min(n.gust) < max(n.gust) THEN round((d.gust - avg(n.gust)) / stddev_samp(n.gust), 4) END AS gust_z,
       avg((n.heat <= d.heat)::INT) AS temp_percentile
FROM days d JOIN days n ON n.geoid = d.geoid AND month(n.date) = month(d.date)
GROUP BY d.geoid, d.date, d.heat, d.gust
"""

FILLED_WEATHER = f"""
WITH RECURSIVE neighbors AS MATERIALIZED ({NEIGHBORS}),
known(geoid, date, measure, filled_value, fill_round) USING KEY (geoid, date, measure) AS (
    SELECT geoid, date, measure, value, 0 FROM (UNPIVOT ({COUNTY_DAYS}) ON {MEASURE_COLUMNS_SQL} INTO NAME measure VALUE value)
    UNION ALL
    SELECT neighbor_geoid, date, measure, avg(filled_value), max(fill_round) + 1
    FROM known giver JOIN neighbors USING (geoid)
    WHERE NOT EXISTS (
        FROM recurring.known k WHERE k.geoid = neighbor_geoid AND k.date = giver.date AND k.measure = giver.measure
    )
    GROUP BY neighbor_geoid, date, measure
)
SELECT * FROM known WHERE fill_round > 0
"""

LATEST_WEATHER = f"""
SELECT fires.geoid, fires.date, num_fires, usable.date AS weather_date, (fires.date - usable.date)::INT AS age_days,
       temp_max_f, wind_gusts_max_mph, rain_sum_in
FROM (FROM ({FIRE_DAYS}) WHERE geoid IS NOT NULL) fires
ASOF LEFT JOIN (FROM ({COUNTY_DAYS}) WHERE temp_max_f + wind_gusts_max_mph + rain_sum_in IS NOT NULL) usable
  ON fires.geoid = usable.geoid AND fires.date >= usable.date
"""

SITE_WEATHER = f"""
WITH positions AS MATERIALIZED (SELECT DISTINCT date, latitude, longitude FROM ({GRIDDED_FIRES})), nearest AS (
    SELECT date, latitude, longitude, geoid, temp_max_f AS heat, wind_gusts_max_mph AS gust,
           {haversine_km_sql("latitude", "longitude", "lat", "lon")} AS km
    FROM positions JOIN ({COUNTY_DAYS}) USING (date) WHERE heat + gust IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY date, latitude, longitude ORDER BY km, geoid) <= 3
)
SELECT date, latitude, longitude, first(geoid ORDER BY km, geoid) AS nearest_geoid,
       sum(heat * weight) / sum(weight) AS temp_max_f, sum(gust * weight) / sum(weight) AS wind_gusts_max_mph
FROM positions LEFT JOIN (SELECT *, 1 / greatest(km, 0.001) ^ 2 AS weight FROM nearest)
USING (date, latitude, longitude)
GROUP BY ALL
"""

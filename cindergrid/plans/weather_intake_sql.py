"""DuckDB reference queries for the weather ingestion jobs."""

from cindergrid.plans.counties_sql import COUNTY_LIST
from cindergrid.plans.fire_intake_sql import LATEST_FILES
from cindergrid.plans.shared_sql import (
    RUNS,
    MEASURE_COLUMNS_SQL,
    parse_field_sql,
    lines_sql,
)
from cindergrid.schemas import WEATHER_SCHEMA

BATCHED_COUNTIES = f"""
SELECT *, ((list_no - 1) // 100 + 1)::INT AS batch_no, ((list_no - 1) % 100 + 1)::INT AS element_no
FROM ({COUNTY_LIST})
"""

REQUEST_BATCHES = f"""
SELECT run_id, batch_no, 'counties ' || min(list_no) || '–' || max(list_no) AS label,
       list(geoid ORDER BY list_no) AS geoids, list(lat ORDER BY list_no) AS latitudes,
       list(lon ORDER BY list_no) AS longitudes
FROM ingest_runs JOIN ({BATCHED_COUNTIES}) ON job = 'weather' GROUP BY run_id, batch_no
"""

PARSED_RESPONSES = """
SELECT response_id, run_id, batch_no,
       CASE WHEN json_type(document) = 'OBJECT' THEN [document] ELSE json_extract(document, '$[*]') END AS elements
FROM (SELECT *, TRY_CAST(body AS JSON) AS document FROM forecast_responses WHERE http_status < 400)
WHERE json_type(document) IN ('ARRAY', 'OBJECT')
"""

PAIRED_FORECASTS = f"""
SELECT response_id, run_id, element_no, list_no, geoid, name AS county, state, lat, lon,
       (element ->> '$.latitude')::DOUBLE AS latitude,
       (element ->> '$.longitude')::DOUBLE AS longitude,
       (element ->> '$.daily.time[0]')::DATE AS date,
       (element ->> '$.daily.temperature_2m_max[0]')::DOUBLE AS temp_max_f,
       (element ->> '$.daily.temperature_2m_min[0]')::DOUBLE AS temp_min_f,
       (element ->> '$.daily.rain_sum[0]')::DOUBLE AS rain_sum_in,
       (element ->> '$.daily.wind_speed_10m_max[0]')::DOUBLE AS wind_speed_max_mph,
       (element ->> '$.daily.wind_gusts_10m_max[0]')::DOUBLE AS wind_gusts_max_mph,
       (element ->> '$.daily.sunshine_duration[0]')::DOUBLE AS sunshine_duration_s
FROM ({BATCHED_COUNTIES}) JOIN (
    SELECT * EXCLUDE (elements), unnest(elements) AS element, generate_subscripts(elements, 1) AS element_no
    FROM ({PARSED_RESPONSES})
) USING (batch_no, element_no)
"""

INGESTED_WEATHER = f"""
SELECT run_day, geoid, county, state, lat, lon, date, {MEASURE_COLUMNS_SQL}
FROM ({PAIRED_FORECASTS}) JOIN ({RUNS}) USING (run_id)
WHERE job = 'weather' AND store_ok
QUALIFY rank() OVER (PARTITION BY run_day ORDER BY started_at DESC, run_id DESC) = 1
"""

WEATHER_RUN_OUTCOMES = f"""
WITH asked AS (
    SELECT run_id, run_day, store_ok, batch_no, size
    FROM ({RUNS}) LEFT JOIN (SELECT batch_no, count(*) AS size FROM ({BATCHED_COUNTIES}) GROUP BY ALL) ON true
    WHERE job = 'weather'
)
SELECT run_id, run_day,
       coalesce(sum(least(len(elements), size)) FILTER (elements IS NOT NULL), 0)::BIGINT AS n_rows,
       coalesce(list(batch_no ORDER BY batch_no) FILTER (elements IS NULL AND size > 0), []) AS failed_batches,
       CASE WHEN n_rows = 0 OR store_ok IS NOT TRUE THEN 500
            WHEN len(failed_batches) > 0 THEN 207 ELSE 200 END AS status
FROM asked LEFT JOIN ({PARSED_RESPONSES}) USING (run_id, batch_no) GROUP BY run_id, run_day, store_ok
"""

MISPLACED_FORECASTS = f"""
SELECT response_id, element_no, geoid, latitude, longitude FROM ({PAIRED_FORECASTS})
WHERE latitude + longitude + lat + lon IS NOT NULL AND (abs(latitude - lat) > 0.1 OR abs(longitude - lon) > 0.1)
"""

REALIGNED_FORECASTS = f"""
SELECT response_id, pair.element_no, pair.geoid AS paired_geoid, fit.geoid, date, {MEASURE_COLUMNS_SQL}
FROM ({PAIRED_FORECASTS}) pair SEMI JOIN ({MISPLACED_FORECASTS}) USING (response_id, element_no)
LEFT JOIN ({BATCHED_COUNTIES}) fit
  ON fit.batch_no = (pair.list_no + 99) // 100 AND abs(latitude - fit.lat) <= 0.1 AND abs(longitude - fit.lon) <= 0.1
QUALIFY row_number() OVER (
    PARTITION BY response_id, pair.element_no ORDER BY (latitude - fit.lat) ^ 2 + (longitude - fit.lon) ^ 2, fit.list_no
) = 1
"""

_TYPED_FIELDS = ", ".join(
    f"{parse_field_sql(f'cells[{index}]', data_type)} AS {name}"
    for index, (name, data_type) in enumerate(WEATHER_SCHEMA.items(), 1)
)
_HAS_INVALID_FIELD = " OR ".join(
    f"(cells[{index}] <> '' AND {name} IS NULL)"
    for index, name in enumerate(WEATHER_SCHEMA, 1)
)

OBJECT_LINES = f"""
WITH lines AS (
    SELECT event_id, unnest({lines_sql("body", skip=1)}) AS line
    FROM bucket_events WHERE object_name LIKE '%.csv' AND object_name NOT LIKE '.%'
), split AS (
    SELECT event_id, [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
                      FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1)] AS cells
    FROM lines
)
SELECT * EXCLUDE (cells), len(cells) <> 12 OR {_HAS_INVALID_FIELD} AS is_bad FROM (SELECT *, {_TYPED_FIELDS} FROM split)
"""

LOAD_AUDIT = f"""
WITH events AS (
    SELECT event_id, bucket_name || '/' || object_name AS object_path, count(*) AS n_deliveries,
           object_name LIKE '%.csv' AND object_name NOT LIKE '.%' AS accepted
    FROM bucket_events GROUP BY ALL
), counts AS (
    SELECT event_id, count(*) AS delivered, count(*) FILTER (is_bad) AS bad FROM ({OBJECT_LINES}) GROUP BY ALL
)
SELECT event_id, object_path, n_deliveries,
       CASE WHEN NOT accepted THEN 'ignored' WHEN bad > 0 THEN 'rejected' ELSE 'loaded' END AS outcome,
       CASE WHEN accepted THEN coalesce(delivered, 0) // n_deliveries END AS n_lines,
       CASE WHEN accepted THEN coalesce(bad, 0) // n_deliveries END AS n_bad_lines,
       CASE WHEN bad = 0 THEN delivered ELSE 0 END AS n_appended
FROM events LEFT JOIN counts USING (event_id)
"""

BACKFILL_PLAN = f"""
WITH days AS (
    SELECT unnest(generate_series(min(started_at::DATE) - 1, max(started_at::DATE) - 1, INTERVAL 1 DAY))::DATE AS day
    FROM ingest_runs
), units AS (
    SELECT day, unnest(['VIIRS_NOAA20_NRT', 'VIIRS_NOAA21_NRT', 'VIIRS_SNPP_NRT', 'weather']) AS unit FROM days
), files AS MATERIALIZED ({LATEST_FILES}), weather AS MATERIALIZED ({INGESTED_WEATHER}), plan AS (
    SELECT day AS run_date, unit,
           CASE WHEN unit = 'weather'
                THEN (SELECT count(*) FROM ({COUNTY_LIST}))
                     - (SELECT count(*) FROM weather WHERE run_day = day::VARCHAR)
                ELSE 1 - (SELECT count(*) FROM files f WHERE f.run_date = day AND source = unit) END AS n_missing,
           (SELECT count(*) FROM ({RUNS}) r
            WHERE r.run_date = day AND job = if(unit = 'weather', 'weather', 'fire')) AS n_runs
    FROM units
)
SELECT * FROM plan WHERE n_missing > 0
"""

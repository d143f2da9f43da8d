"""DuckDB reference queries for the final state of the streaming ingestion tables."""

from cindergrid.plans.enrichment_sql import LANDED_WITH_COUNTY
from cindergrid.plans.shared_sql import MEASURE_COLUMNS_SQL
from cindergrid.plans.weather_intake_sql import OBJECT_LINES, PAIRED_FORECASTS

LOADED_WEATHER = f"""
SELECT * EXCLUDE (event_id, is_bad) FROM ({OBJECT_LINES}) QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY event_id)
"""

ENRICHED_FILE_COUNTS = f"""
SELECT file_path, found AS county_geoid, count(*) AS n_rows, count(distance) AS n_fallback, max(frp) AS max_frp
FROM ({LANDED_WITH_COUNTY}) GROUP BY ALL
"""

CURRENT_FORECASTS = f"""
SELECT geoid, date, run_id, {MEASURE_COLUMNS_SQL}, count(*) OVER (PARTITION BY geoid, date) AS n_forecasts
FROM ({PAIRED_FORECASTS}) JOIN ingest_runs USING (run_id)
WHERE job = 'weather' AND geoid IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY geoid, date ORDER BY started_at DESC, run_id DESC, list_no DESC, response_id DESC
) = 1
"""

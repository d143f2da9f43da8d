"""DuckDB queries for the tables produced by the maintenance jobs."""

from cindergrid.plans.enrichment_sql import ENRICHED_FIRES
from cindergrid.plans.shared_sql import FIRE_DAYS, fire_days_sql
from cindergrid.streaming.loads_sql import LOADED_WEATHER

_LANDED_DAYS = "SELECT file_path[:10]::DATE FROM fire_landed"

LOADED_FIRES = f"""
SELECT * FROM fire_detections WHERE run_date NOT IN ({_LANDED_DAYS}) UNION ALL BY NAME SELECT * FROM ({ENRICHED_FIRES})
"""

LOADED_FIRE_COUNTS = f"""
SELECT *, CASE WHEN run_date NOT IN ({_LANDED_DAYS}) THEN 'kept'
               WHEN run_date IN (SELECT run_date FROM fire_detections) THEN 'replaced' ELSE 'added' END AS day_state
FROM (
    SELECT run_date, county_geoid::BIGINT AS geoid, count(*) AS n_rows, sum(frp) AS sum_frp
    FROM ({LOADED_FIRES}) GROUP BY ALL
)
"""

MERGED_WEATHER = f"""
SELECT DISTINCT *, false AS is_new FROM county_weather
UNION ALL
SELECT *, true FROM (SELECT * FROM ({LOADED_WEATHER}) EXCEPT SELECT * FROM county_weather)
"""

_OLD_FIRE_DAYS = fire_days_sql(
    "(FROM fire_detections WHERE run_date < (SELECT max(run_date) FROM fire_detections))"
)

MERGED_FIRE_DAYS = f"""
SELECT merged.*, CASE WHEN earlier.num_fires IS NULL THEN 'inserted'
                      WHEN merged.num_fires > earlier.num_fires THEN 'updated' ELSE 'kept' END AS row_state
FROM ({FIRE_DAYS}) merged
LEFT JOIN ({_OLD_FIRE_DAYS}) earlier ON merged.geoid IS NOT DISTINCT FROM earlier.geoid AND merged.date = earlier.date
"""

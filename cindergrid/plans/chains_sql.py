"""DuckDB reference queries for the risk tables produced by the end-to-end pipelines."""

from cindergrid.plans.enrichment_sql import ENRICHED_FIRES
from cindergrid.plans.maintenance_sql import LOADED_FIRES
from cindergrid.plans.risk_sql import risk_table_sql
from cindergrid.plans.weather_intake_sql import INGESTED_WEATHER
from cindergrid.streaming.loads_sql import LOADED_WEATHER

RISK_FROM_RAW_DATA = risk_table_sql(
    f"(SELECT * EXCLUDE (run_day) REPLACE (TRY_CAST(geoid AS BIGINT) AS geoid) FROM ({INGESTED_WEATHER}))",
    f"({ENRICHED_FIRES})",
)

RISK_AFTER_CATCH_UP = risk_table_sql(
    f"(SELECT * FROM county_weather UNION ALL SELECT * FROM ({LOADED_WEATHER}))",
    f"({LOADED_FIRES})",
)

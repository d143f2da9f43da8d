"""DuckDB reference queries for the final state of the live county-day tables."""

from cindergrid.plans.risk_sql import risk_table_sql
from cindergrid.plans.shared_sql import FIRES, fire_days_sql

LIVE_FIRE_DAYS = fire_days_sql()

LIVE_RISK = risk_table_sql()

ALERTS = f"""
WITH dangerous AS (
    SELECT geoid, date, max(wind_gusts_max_mph) AS max_gust_mph FROM county_weather
    WHERE wind_gusts_max_mph >= 25 AND rain_sum_in <= 0 GROUP BY ALL
)
SELECT geoid, date, max_gust_mph, count(*) AS num_fires, max(frp) AS max_frp
FROM dangerous JOIN ({FIRES}) USING (geoid, date) GROUP BY ALL
"""

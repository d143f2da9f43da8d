"""DuckDB reference query for the daily ingest status."""

from cindergrid.plans.fire_intake_sql import FIRE_RUN_OUTCOMES
from cindergrid.plans.shared_sql import RUNS
from cindergrid.plans.weather_intake_sql import REQUEST_BATCHES, WEATHER_RUN_OUTCOMES

DAILY_INGEST_STATUS = f"""
WITH outcomes AS (
    SELECT run_id, status, failed_sources AS failed_units FROM ({FIRE_RUN_OUTCOMES})
    UNION ALL
    SELECT run_id, status, coalesce(list(label ORDER BY batch_no) FILTER (list_contains(failed_batches, batch_no)), [])
    FROM ({WEATHER_RUN_OUTCOMES}) LEFT JOIN ({REQUEST_BATCHES}) USING (run_id) GROUP BY run_id, status
)
SELECT job, run_day, count(*) AS n_runs, last(run_id ORDER BY started_at, run_id) AS run_id,
       last(status ORDER BY started_at, run_id) AS status,
       last(failed_units ORDER BY started_at, run_id) AS failed_units,
       last(run_id ORDER BY started_at, run_id) FILTER (status <> 500) AS last_good_run_id,
       last(status ORDER BY started_at, run_id) = 500 AS exit_failure
FROM outcomes JOIN ({RUNS}) USING (run_id) GROUP BY job, run_day
"""

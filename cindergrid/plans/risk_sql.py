"""DuckDB reference queries for the risk jobs. Min-max scaling uses plain window functions."""

from collections.abc import Iterable

from cindergrid.operators.risk import FIRE_INPUTS, WEIGHTS
from cindergrid.plans.shared_sql import MEASURE_COLUMNS_SQL, fire_days_sql


def _normalized_inputs_sql(window: str) -> str:
    input_exprs = {
        name: f"coalesce({name}, 0)" if name in FIRE_INPUTS else name
        for name in WEIGHTS
    }
    return ", ".join(
        f"({x} - min({x}) OVER ({window})) / nullif(max({x}) OVER ({window}) - min({x}) OVER ({window}), 0) AS s_{name}"
        for name, x in input_exprs.items()
    )


def score_sql(inputs: Iterable[str] = WEIGHTS) -> str:
    return f"round({' + '.join(f'{WEIGHTS[name]}::DOUBLE * s_{name}' for name in inputs)}, 4)"


def risk_rows_sql(
    weather: str = "county_weather", detections: str = "fire_detections"
) -> str:
    return f"""
    SELECT *, CASE WHEN num_fires > 0 THEN {score_sql()} END AS risk_index FROM (
        SELECT *, {_normalized_inputs_sql("")}
        FROM (SELECT DISTINCT * FROM {weather}) LEFT JOIN ({fire_days_sql(detections)}) USING (geoid, date)
    )
    """


def risk_table_sql(
    weather: str = "county_weather", detections: str = "fire_detections"
) -> str:
    return f"""
    SELECT date, lpad(geoid::VARCHAR, 5, '0') AS geoid, {MEASURE_COLUMNS_SQL}, num_fires, avg_bright, avg_frp, risk_index
    FROM ({risk_rows_sql(weather, detections)})
    """


RISK_ROWS = risk_rows_sql()
RISK_TABLE = risk_table_sql()

DAY_SCORES = f"""
SELECT geoid, date, max(risk_index) AS score, min(county) AS county, min(state) AS state, max(num_fires) AS num_fires
FROM ({RISK_ROWS}) WHERE date IS NOT NULL GROUP BY ALL
"""

RISK_COMPONENTS = f"""
SELECT geoid, date, s_temp_max_f AS n_temp_max, s_wind_gusts_max_mph AS n_wind_gust,
       s_sunshine_duration_s AS n_sunshine, s_num_fires AS n_fires, s_avg_frp AS n_frp, s_avg_bright AS n_bright,
       s_rain_sum_in AS n_rain, s_temp_min_f AS n_temp_min,
       {score_sql(name for name in WEIGHTS if name not in FIRE_INPUTS)} AS weather_score
FROM ({RISK_ROWS})
"""

POINT_IN_TIME_SCORES = f"""
SELECT geoid, date, risk_index, CASE WHEN num_fires > 0 THEN {score_sql()} END AS risk_to_date
FROM (SELECT geoid, date, risk_index, num_fires, {_normalized_inputs_sql("ORDER BY date")} FROM ({RISK_ROWS}) WHERE date IS NOT NULL)
"""

_PREVIOUS_ROWS = risk_rows_sql(
    "(FROM county_weather WHERE date IS NULL OR date < (SELECT max(date) FROM county_weather))",
    "(FROM fire_detections WHERE run_date < (SELECT max(run_date) FROM fire_detections))",
)

SCORE_CHANGES = f"""
SELECT geoid, date, old_score, score AS new_score,
       CASE WHEN old_score IS NULL THEN 'added' WHEN score IS NULL THEN 'removed' ELSE 'changed' END AS change_kind
FROM (SELECT geoid, date, max(risk_index) AS old_score FROM ({_PREVIOUS_ROWS}) GROUP BY ALL)
FULL JOIN ({DAY_SCORES}) USING (geoid, date)
WHERE old_score IS DISTINCT FROM score
"""

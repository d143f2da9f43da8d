"""DuckDB queries for the models' training examples, each with ``inputs`` and ``label`` columns."""

from cindergrid.operators.risk import WEIGHTS
from cindergrid.plans.risk_sql import RISK_ROWS
from cindergrid.plans.shared_sql import COUNTY_DAYS, FIRE_DAYS, MEASURE_COLUMNS_SQL

_COMPLETE_DAYS = f"""
FROM ({COUNTY_DAYS}) LEFT JOIN ({FIRE_DAYS}) USING (geoid, date) WHERE list_count([{MEASURE_COLUMNS_SQL}]) = 6
"""


def _with_next_day_label(days_sql: str) -> str:
    return f"""
    SELECT *, burns IS NOT NULL AS fire_next_day, fire_next_day::INT AS label
    FROM ({days_sql}) LEFT JOIN (SELECT geoid, date - 1 AS date, true AS burns FROM ({FIRE_DAYS})) USING (geoid, date)
    WHERE date < (SELECT max(date) FROM ({FIRE_DAYS}))
    """


def _with_holdout_flag(examples_sql: str, date: str = "date") -> str:
    return f"""
    SELECT *, dense_rank() OVER (ORDER BY {date} DESC) <= ceil(count(DISTINCT {date}) OVER () / 4) AS held_out
    FROM ({examples_sql})
    """


NEXT_DAY_EXAMPLES = _with_holdout_flag(
    f"SELECT *, [{MEASURE_COLUMNS_SQL}, ln(1 + coalesce(num_fires, 0))] AS inputs FROM ({_with_next_day_label(_COMPLETE_DAYS)})"
)

FIRE_POWER_EXAMPLES = _with_holdout_flag(f"""
    SELECT *, [{MEASURE_COLUMNS_SQL}] AS inputs, ln(avg_frp) AS log_frp, log_frp AS label
    FROM ({_COMPLETE_DAYS}) WHERE avg_frp > 0
    """)

LOW_CONFIDENCE_EXAMPLES = _with_holdout_flag(
    """
    SELECT DISTINCT acq_date, bright_ti4, bright_ti5, frp, daynight,
           CASE WHEN confidence IN ('L', 'l') THEN true
                WHEN confidence IN ('H', 'h', 'M', 'n') THEN false END AS is_low,
           [bright_ti4, bright_ti5, frp, (daynight = 'D')::INT] AS inputs, is_low::INT AS label
    FROM fire_detections
    WHERE daynight IN ('D', 'N') AND acq_date IS NOT NULL AND bright_ti4 + bright_ti5 + frp IS NOT NULL
    """,
    date="acq_date",
)

RISK_WEIGHT_EXAMPLES = f"""
SELECT [{", ".join(f"s_{name}" for name in WEIGHTS)}] AS inputs, label
FROM ({_with_next_day_label(RISK_ROWS)}) WHERE risk_index IS NOT NULL
"""

REGIME_DAYS = f"SELECT *, num_fires IS NOT NULL AS had_fire FROM ({_COMPLETE_DAYS})"

"""Shared DuckDB SQL for the reference queries, using simple brute-force logic."""

from cindergrid.schemas import MEASURES

MEASURE_COLUMNS_SQL = ", ".join(MEASURES)


def number_sql(expr: str) -> str:
    is_numeric = rf"regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    return f"CASE WHEN {is_numeric} AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"


def date_sql(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') THEN TRY_CAST({expr} AS DATE) END"


def parse_field_sql(expr: str, data_type: str) -> str:
    if data_type in ("int", "bigint"):
        return rf"CASE WHEN regexp_full_match({expr}, '[+-]?\d+') THEN TRY_CAST({expr} AS {data_type}) END"
    return {
        "double": number_sql(expr),
        "date": date_sql(expr),
        "string": f"nullif({expr}, '')",
    }[data_type]


def lines_sql(body: str, skip: int = 0) -> str:
    return rf"[line FOR line IN regexp_split_to_array(coalesce({body}, ''), '\r?\n')[{skip + 1}:] IF line <> '']"


def fires_sql(detections: str = "fire_detections") -> str:
    return f"""
    SELECT DISTINCT county_geoid::BIGINT AS geoid, acq_date AS date, bright_ti4, confidence, frp, latitude, longitude
    FROM {detections}
    WHERE confidence IN ('H', 'h', 'M', 'n') AND NOT (bright_ti4 IS NULL OR frp IS NULL OR acq_date IS NULL)
    """


def fire_days_sql(detections: str = "fire_detections") -> str:
    return f"""
    SELECT geoid, date, count(*) AS num_fires, avg(bright_ti4) AS avg_bright, avg(frp) AS avg_frp
    FROM ({fires_sql(detections)}) GROUP BY ALL
    """


FIRES = fires_sql()
FIRE_DAYS = fire_days_sql()

GRIDDED_FIRES = f"""
SELECT *, floor(longitude * 64)::INT AS x, floor(latitude * 64)::INT AS y
FROM ({FIRES}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

COUNTY_DAYS = f"""
SELECT geoid, date, {", ".join(f"max({name}) AS {name}" for name in ("lat", "lon", *MEASURES))}
FROM county_weather WHERE date IS NOT NULL GROUP BY ALL
"""

TIMED_DETECTIONS = """
SELECT *, CASE WHEN acq_time BETWEEN 0 AND 2359 AND acq_time % 100 < 60
               THEN acq_date::TIMESTAMP + to_minutes(acq_time // 100 * 60 + acq_time % 100) END AS seen_at
FROM fire_detections
"""

RUNS = f"""
SELECT *, {date_sql("run_day")} AS run_date
FROM (SELECT *, coalesce(nullif(date_arg, ''), (started_at::DATE - 1)::VARCHAR) AS run_day FROM ingest_runs)
"""


def haversine_km_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return f"""2 * 6371 * asin(least(1, sqrt(sin(radians({lat2} - {lat1}) / 2) ^ 2
        + cos(radians({lat1})) * cos(radians({lat2})) * sin(radians({lon2} - {lon1}) / 2) ^ 2)))"""

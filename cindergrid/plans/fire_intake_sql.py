"""DuckDB reference queries for the fire intake jobs."""

from cindergrid.plans.shared_sql import (
    RUNS,
    parse_field_sql,
    date_sql,
    lines_sql,
    number_sql,
)
from cindergrid.schemas import FIRE_SCHEMA

LANDED_FETCHES = f"""
SELECT run_date || '/' || source || '-raw.csv' AS file_path, run_date, source, fetch_id, started_at, run_id,
       coalesce(body, '') AS body
FROM fire_fetches f JOIN ({RUNS}) r USING (run_id)
WHERE job = 'fire' AND run_date IS NOT NULL AND http_status < 400 AND f.store_ok
"""

LATEST_FILES = f"""
SELECT file_path, run_date, source, fetch_id, count(*) OVER (PARTITION BY file_path) AS n_landings, body
FROM ({LANDED_FETCHES})
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY started_at DESC, run_id DESC, fetch_id DESC) = 1
"""

FIRE_RUN_OUTCOMES = f"""
WITH attempts AS (
    SELECT run_id, run_date, source,
           coalesce(run_date IS NOT NULL AND http_status < 400 AND f.store_ok, false) AS landed
    FROM ({RUNS}) r LEFT JOIN fire_fetches f USING (run_id) WHERE job = 'fire'
)
SELECT run_id, run_date, count(source) FILTER (landed) AS n_landed, count(source) FILTER (NOT landed) AS n_failed,
       coalesce(list(source ORDER BY source) FILTER (NOT landed AND source IS NOT NULL), []) AS failed_sources,
       CASE WHEN run_date IS NULL THEN 500 WHEN n_failed = 0 THEN 200 WHEN n_landed = 0 THEN 500 ELSE 207 END AS status
FROM attempts GROUP BY run_id, run_date
"""

_FIELDS_BY_HEADER = ", ".join(
    parse_field_sql(f"cells[list_position(header, '{name}')]", data_type)
    + f" AS {name}"
    for name, data_type in FIRE_SCHEMA.items()
)

SCANNED_FIRES = f"""
WITH files AS (
    SELECT run_date, source, {lines_sql("body")} AS lines FROM ({LATEST_FILES})
), data AS (
    SELECT run_date, source, string_split(lines[1], ',') AS header, string_split(unnest(lines[2:]), ',') AS cells
    FROM files
)
SELECT run_date, source, {_FIELDS_BY_HEADER}
FROM data
WHERE len(cells) = len(header)
  AND {" AND ".join(f"len([name FOR name IN header IF name = '{name}']) = 1" for name in FIRE_SCHEMA)}
"""

SCHEMA_REPORT = rf"""
WITH files AS (
    SELECT fetch_id, source, {lines_sql("body")} AS lines FROM fire_fetches WHERE http_status < 400
), split AS (
    SELECT fetch_id, source, string_split(lines[1], ',') AS header,
           [string_split(line, ',') FOR line IN lines[2:]] AS data
    FROM files
), places AS (
    SELECT *, generate_subscripts(header, 1) AS column_no FROM split
), cells AS (
    SELECT source, column_no, header[column_no] AS column_name,
           [line[column_no] FOR line IN data IF len(line) = len(header)] AS cells
    FROM places
), filled AS (
    SELECT *, [cell FOR cell IN cells IF cell <> ''] AS filled FROM cells
)
SELECT source, column_no::INT AS column_no, column_name,
       CASE WHEN len(filled) = 0 THEN 'empty'
            WHEN list_bool_and([regexp_full_match(cell, '-?\d+') FOR cell IN filled]) THEN 'integer'
            WHEN list_bool_and([regexp_full_match(cell, '-?\d+(\.\d+)?') FOR cell IN filled]) THEN 'double'
            WHEN list_bool_and([({date_sql("cell")}) IS NOT NULL FOR cell IN filled]) THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(*) AS n_files, sum(len(cells))::BIGINT AS n_cells, sum(len(cells) - len(filled))::BIGINT AS n_empty
FROM filled GROUP BY ALL
"""

REFETCH_CHANGES = f"""
WITH contents AS (
    SELECT *, list_distinct({lines_sql("body", skip=1)}) AS lines FROM ({LANDED_FETCHES})
), pairs AS (
    SELECT fetch_id, file_path, lines, lag(fetch_id) OVER turns AS previous_fetch_id,
           coalesce(lag(lines) OVER turns, []) AS old_lines
    FROM contents WINDOW turns AS (PARTITION BY file_path ORDER BY started_at, run_id, fetch_id)
)
SELECT fetch_id, file_path, previous_fetch_id,
       len([line FOR line IN lines IF NOT list_contains(old_lines, line)]) AS n_added,
       len([line FOR line IN old_lines IF NOT list_contains(lines, line)]) AS n_dropped,
       len([line FOR line IN lines IF list_contains(old_lines, line)]) AS n_kept
FROM pairs
"""

LANDED_WITH_COORDINATES = f"""
SELECT * REPLACE ({number_sql("trim(latitude, ' ')")} AS latitude, {number_sql("trim(longitude, ' ')")} AS longitude)
FROM fire_landed
"""

AREA_COUNTS = f"""
SELECT file_path, count(*) AS n_rows, count(*) FILTER (placed AND inside) AS n_inside,
       count(*) FILTER (placed AND NOT inside) AS n_outside, count(*) FILTER (NOT placed) AS n_unplaced
FROM (
    SELECT file_path, latitude IS NOT NULL AND longitude IS NOT NULL AS placed,
           longitude BETWEEN -124.8 AND -66.9 AND latitude BETWEEN 24.5 AND 49.4 AS inside
    FROM ({LANDED_WITH_COORDINATES})
) GROUP BY file_path
"""

"""DuckDB reference queries for the enrichment jobs. Point-in-polygon tests use full geometries, without a grid index."""

from cindergrid.plans.counties_sql import BORDER_EDGES
from cindergrid.plans.fire_intake_sql import LANDED_WITH_COORDINATES
from cindergrid.schemas import FIRE_SCHEMA


def assign_county_sql(points_sql: str) -> str:
    """Build SQL that adds each point's county as ``found``, plus ``distance`` if it falls back to the nearest one."""
    return f"""
    WITH points AS MATERIALIZED ({points_sql}), edges AS MATERIALIZED ({BORDER_EDGES}), places AS (
        SELECT DISTINCT longitude AS x, latitude AS y FROM points WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    ), boxes AS (
        SELECT feature_id, min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north FROM edges GROUP BY ALL
    ), near AS MATERIALIZED (
        SELECT x, y, feature_id FROM places JOIN boxes ON x BETWEEN west AND east AND y BETWEEN south AND north
    ), inside AS (
        SELECT x, y, geoid FROM near JOIN edges USING (feature_id) GROUP BY x, y, feature_id, geoid
        HAVING count(*) FILTER ((y1 > y) <> (y2 > y) AND x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)) % 2 = 1
           AND NOT bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1) AND (x - x1) * (x - x2) <= 0
                           AND (y - y1) * (y - y2) <= 0)
    ), gaps AS NOT MATERIALIZED (
        SELECT x, y, geoid, least(1, greatest(0, ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / length ^ 2)) AS t,
               sqrt((x - x1 - t * (x2 - x1)) ^ 2 + (y - y1 - t * (y2 - y1)) ^ 2) AS gap
        FROM (FROM places ANTI JOIN inside USING (x, y)) JOIN edges ON true
    ), answers AS (
        SELECT x, y, geoid, NULL AS distance FROM inside
        UNION ALL
        SELECT x, y, geoid, min(gap) AS distance FROM gaps GROUP BY x, y, geoid
        QUALIFY distance <= min(distance) OVER (PARTITION BY x, y) + 1e-9
    )
    SELECT points.*, found, distance FROM points LEFT JOIN (
        SELECT x, y, min(geoid) AS found, min(distance) AS distance FROM answers GROUP BY ALL
    ) ON x = longitude AND y = latitude
    """


LANDED_WITH_COUNTY = assign_county_sql(LANDED_WITH_COORDINATES)

ENRICHED_FIRES = f"""
SELECT file_path[:10]::DATE AS run_date, {", ".join(FIRE_SCHEMA)}, found AS county_geoid FROM ({LANDED_WITH_COUNTY})
"""

FALLBACK_POSITIONS = f"""
SELECT latitude, longitude, found AS county_geoid, if(distance < 1e-9, 0, distance) AS distance_deg, count(*) AS n_rows
FROM ({LANDED_WITH_COUNTY}) WHERE distance IS NOT NULL GROUP BY ALL
"""

COUNTY_REASSIGNMENTS = f"""
SELECT county_geoid::BIGINT AS old_geoid, found::BIGINT AS new_geoid, count(*) AS n_rows,
       min(run_date) AS first_run_date, max(run_date) AS last_run_date
FROM ({assign_county_sql("SELECT * FROM fire_detections")})
WHERE old_geoid IS DISTINCT FROM new_geoid GROUP BY ALL
"""

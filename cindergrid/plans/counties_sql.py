"""DuckDB reference queries for the county jobs."""

from cindergrid.plans.shared_sql import number_sql

COUNTY_LIST = rf"""
WITH header AS (
    SELECT line_no AS header_no, [trim(name, E' \r') FOR name IN string_split(line_text, E'\t')] AS names
    FROM gazetteer_lines ORDER BY line_no LIMIT 1
), cells AS (
    SELECT line_no, string_split(line_text, E'\t') AS cell,
           nullif(cell[list_position(names, 'GEOID')], '') AS geoid,
           nullif(cell[list_position(names, 'NAME')], '') AS name,
           nullif(cell[list_position(names, 'USPS')], '') AS state,
           trim(cell[list_position(names, 'INTPTLAT')], E' \r') AS lat_text,
           trim(cell[list_position(names, 'INTPTLONG')], E' \r') AS lon_text
    FROM gazetteer_lines JOIN header ON line_no > header_no
    WHERE regexp_matches(line_text, '\S')
)
SELECT row_number() OVER (ORDER BY line_no) AS list_no, geoid, name, state,
       round(({number_sql("lat_text")})::DECIMAL(38, 10), 4)::DOUBLE AS lat,
       round(({number_sql("lon_text")})::DECIMAL(38, 10), 4)::DOUBLE AS lon
FROM cells WHERE coalesce(state, '') NOT IN ('AK', 'HI', 'PR', 'GU', 'VI', 'MP', 'AS')
"""

BORDER_EDGES = """
WITH rings AS (
    SELECT feature_id, coalesce(nullif(geoid_upper, ''), nullif(geoid_lower, '')) AS geoid,
           unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_no
    FROM county_shapes
), ends AS (
    SELECT feature_id, geoid, ring_no, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b
    FROM rings WHERE geoid IS NOT NULL
)
SELECT feature_id, geoid, ring_no, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2,
       sqrt((b.x - a.x) ^ 2 + (b.y - a.y) ^ 2) AS length
FROM ends WHERE a <> b
"""

SHAPE_CATALOG = f"""
SELECT geoid, count(DISTINCT feature_id) AS n_features, count(DISTINCT (feature_id, ring_no)) AS n_rings,
       count(*) AS n_edges, min(x1) AS x_min, min(y1) AS y_min, max(x1) AS x_max, max(y1) AS y_max,
       sum(length) AS perimeter_deg, fsum((x2 - x1) * (y1 + y2)) / 2 AS area_deg2
FROM ({BORDER_EDGES}) GROUP BY geoid
"""

ADJACENCY = f"""
WITH sides AS (
    SELECT DISTINCT geoid, list_sort([[x1, y1], [x2, y2]]) AS ends, length FROM ({BORDER_EDGES})
)
SELECT a.geoid, b.geoid AS neighbor_geoid, count(*) AS n_edges, sum(a.length) AS border_deg
FROM sides a JOIN sides b ON a.ends = b.ends AND a.geoid <> b.geoid GROUP BY ALL
"""

NEIGHBORS = f"SELECT geoid::BIGINT AS geoid, neighbor_geoid::BIGINT AS neighbor_geoid FROM ({ADJACENCY})"

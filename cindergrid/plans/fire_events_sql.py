"""DuckDB reference queries for fire events, using minimum-label propagation to find connected components."""

from cindergrid.plans.shared_sql import GRIDDED_FIRES

EVENT_FIRES = f"""
WITH RECURSIVE fires AS MATERIALIZED ({GRIDDED_FIRES}), nodes AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY date, x, y) AS node FROM (SELECT DISTINCT date, x, y FROM fires)
), links AS MATERIALIZED (
    SELECT a.node, b.node AS other
    FROM (SELECT *, unnest([y - 1, y, y + 1]) AS near_y
          FROM (SELECT *, unnest([x - 1, x, x + 1]) AS near_x FROM nodes)) a
    JOIN nodes b ON b.x = near_x AND b.y = near_y AND abs(a.date - b.date) <= 2
), labels(node, label) USING KEY (node) AS (
    SELECT node, node FROM nodes
    UNION ALL
    SELECT other, min(labels.label)
    FROM labels JOIN links USING (node) JOIN recurring.labels known ON known.node = other
    WHERE labels.label < known.label GROUP BY other
)
SELECT origin.date AS start_date, origin.x AS origin_x, origin.y AS origin_y, fires.*
FROM fires JOIN nodes USING (date, x, y) JOIN labels USING (node) JOIN nodes origin ON origin.node = label
"""

EVENTS = f"""
SELECT start_date, origin_x, origin_y, max(date) AS end_date, count(*) AS n_fires, count(DISTINCT (x, y)) AS n_cells,
       count(DISTINCT geoid) AS n_counties, sum(frp) AS sum_frp
FROM ({EVENT_FIRES}) GROUP BY ALL
"""

"""Point-in-polygon as an equi-join on grid cells.

A shape contains a point if an eastward ray from the point crosses its rings an odd number of
times. Edges east of the point's cell need not be tested individually: their crossing parity is known
at the cell's lower boundary, and flips at each y coordinate where a ring passes from the cell's edges
to those further east. A point is therefore tested only against the edges in its own cell, and against
none in a county's interior. The result is identical to a full ray cast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    expr,
    first,
    inline,
    isnull,
    lead,
    row_number,
    when,
)

from cindergrid.execution import repartition_by_row_count
from cindergrid.functions.geometry import EDGE_COLUMNS, grid_cell, ray_crossing, upward

# Cell indices are clamped to this magnitude, far beyond any border, so that two fit in one bigint.
MAX_CELL_INDEX = 2**30


def cell_key() -> Column:
    """Pack ``grid_x`` and ``grid_y`` into one join key, which is faster than two. Null if either is null."""
    x, y = (
        f"least(greatest({name}, -{MAX_CELL_INDEX}L), {MAX_CELL_INDEX}L)"
        for name in ("grid_x", "grid_y")
    )
    return expr(f"if(grid_x IS NULL OR grid_y IS NULL, NULL, shiftleft({y}, 32) + {x})")


def _explode_edges_to_cells(row_edges: DataFrame) -> DataFrame:
    """Explode each edge to its bounding box's cells. ``exit_y`` is the y of an endpoint due east of the cell."""
    return row_edges.selectExpr(
        "*", "explode(sequence(col1, col2)) AS grid_x"
    ).selectExpr(
        "grid_x",
        "grid_y",
        "feature_id",
        "geoid",
        *EDGE_COLUMNS,
        "CASE WHEN col1 > grid_x AND row1 = grid_y THEN y1 WHEN col2 > grid_x AND row2 = grid_y THEN y2 END AS exit_y",
    )


def _find_odd_parity_cells(row_edges: DataFrame) -> DataFrame:
    """Find the cells east of which a feature crosses the grid row's lower boundary an odd number of times."""
    crossing_window = Window.partitionBy("grid_y", "feature_id").orderBy("start")
    return (
        row_edges.filter("grid_y > row1")
        .selectExpr("grid_y", "feature_id", "geoid", "least(col1, col2) AS start")
        .withColumns(
            {
                "turn": row_number().over(crossing_window),
                "stop": lead("start").over(crossing_window),
            }
        )
        .filter("turn % 2 = 1 AND start < stop")
        .selectExpr(
            "explode(sequence(start, stop - 1)) AS grid_x",
            "grid_y",
            "feature_id",
            "geoid",
        )
    )


def build_containment_index(edges: DataFrame, cells_per_degree: float) -> DataFrame:
    """Build a point-in-polygon index over every ``cell`` that a feature touches.

    A cell with no edges is flagged ``is_interior`` and has a single row with its county. Other cells have
    one row per edge, plus a row with a null edge for each feature whose initial crossing parity is odd.
    """
    endpoint_cells = {
        name: grid_cell(coord, cells_per_degree)
        for name, coord in zip(("col1", "row1", "col2", "row2"), EDGE_COLUMNS)
    }
    row_edges = (
        edges.select("feature_id", "geoid", inline(array(upward(edges))))
        .withColumns(endpoint_cells)
        .selectExpr("*", "explode(sequence(row1, row2)) AS grid_y")
    )
    entries = _explode_edges_to_cells(row_edges).unionByName(
        _find_odd_parity_cells(row_edges), allowMissingColumns=True
    )
    entries = repartition_by_row_count(
        entries.withColumn("cell", cell_key()).drop("grid_x", "grid_y"), "cell"
    )
    cell_window = Window.partitionBy("cell").orderBy(isnull("x1"), "geoid")
    return (
        entries.withColumn("is_interior", first("x1").over(cell_window).isNull())
        .withColumn("place", row_number().over(cell_window))
        .filter("NOT is_interior OR place = 1")
        .drop("place")
    )


def find_containing_counties(
    candidates: DataFrame, position_cols: Sequence[str]
) -> DataFrame:
    """Return the smallest ``county_geoid`` that strictly contains each distinct position.

    ``candidates`` holds each position joined to every index row of its cell. The county is null for a
    position on a border or outside all shapes.
    """
    x, y = col("longitude"), col("latitude")
    parity_flip = expr("if(latitude >= exit_y, 1, 0)")
    crossings = when(isnull("x1"), 1).otherwise(
        ray_crossing(candidates, x, y) + parity_flip
    )
    return (
        candidates.withColumn("crossings", crossings)
        .groupBy(*position_cols, "feature_id", "geoid")
        .agg(
            expr("sum(crossings) % 2 = 1 AND count(crossings) = count(*) AS is_inside")
        )
        .groupBy(*position_cols)
        .agg(expr("min(geoid) FILTER (WHERE is_inside) AS county_geoid"))
    )

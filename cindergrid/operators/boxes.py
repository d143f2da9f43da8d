"""Operations on axis-aligned bounding boxes, with ``west``, ``south``, ``east`` and ``north`` in degrees."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    radians,
    sequence,
    sin,
    sort_array,
    when,
)

from cindergrid.execution import repartition_by_row_count
from cindergrid.functions.geometry import EARTH_RADIUS_KM, snap_to_grid

BOX_COLUMNS = ["west", "south", "east", "north"]

# Box unions are computed on this lattice (about 27 m spacing), within tiles of 128 by 128 lattice cells.
LATTICE_PER_DEGREE = 4096
TILES_PER_DEGREE = 32


def box_area_km2() -> Column:
    height = sin(radians("north")) - sin(radians("south"))
    return EARTH_RADIUS_KM**2 * radians(col("east") - col("west")) * height


def clip_to_grid(boxes: DataFrame, cells_per_degree: float | Column) -> DataFrame:
    """Return one row per box and overlapping grid cell, clipped to that cell, with ``grid_x`` and ``grid_y``."""
    scale = lit(cells_per_degree).cast("double")
    for cell_col, low, high in (
        ("grid_x", "west", "east"),
        ("grid_y", "south", "north"),
    ):
        cells = sequence(floor(col(low) * scale), ceil(col(high) * scale) - 1)
        clipped = {
            low: greatest(low, col(cell_col) / scale),
            high: least(high, (col(cell_col) + 1) / scale),
        }
        boxes = boxes.withColumn(cell_col, explode(cells)).withColumns(clipped)
    return boxes


def _snap_bounds(low: str, high: str) -> dict[str, Column]:
    """Snap two opposite bounds to the nearest lattice lines, rounding outward if they would coincide."""
    nearest_low = snap_to_grid(low, LATTICE_PER_DEGREE)
    nearest_high = snap_to_grid(high, LATTICE_PER_DEGREE)
    floor_index = floor(col(low) * LATTICE_PER_DEGREE)
    ceil_index = greatest(ceil(col(high) * LATTICE_PER_DEGREE), floor_index + 1)
    has_width = nearest_low < nearest_high
    return {
        low: when(has_width, nearest_low).otherwise(floor_index / LATTICE_PER_DEGREE),
        high: when(has_width, nearest_high).otherwise(ceil_index / LATTICE_PER_DEGREE),
    }


def union_boxes(boxes: DataFrame, key: str, n_boxes: int) -> DataFrame:
    """Compute the geometric union of the boxes per ``key``, as non-overlapping boxes snapped to the lattice.

    Each tile is split into slabs at its boxes' south and north bounds, and touching boxes within a slab are
    merged. Only the widest of the boxes sharing three sides is kept, so the lattice bounds the work per tile.
    ``n_boxes`` may be an estimate: it only sets the number of partitions.
    """
    snapped = boxes.withColumns(
        _snap_bounds("west", "east") | _snap_bounds("south", "north")
    )
    tile_key = [key, "grid_x", "grid_y"]
    slab_bounds = array_union(
        *(
            collect_set(side).over(Window.partitionBy(*tile_key))
            for side in ("south", "north")
        )
    )
    slabs = (
        repartition_by_row_count(
            clip_to_grid(snapped, TILES_PER_DEGREE), *tile_key, n_rows=n_boxes
        )
        .groupBy(*tile_key, "west", "south", "north")
        .agg(F.max("east").alias("east"))
        .withColumn("lines", sort_array(slab_bounds))
        .withColumn(
            "slab",
            expr(
                "explode(sequence(array_position(lines, south), array_position(lines, north) - 1))"
            ),
        )
        .selectExpr(
            *tile_key,
            "west",
            "east",
            "lines[slab - 1] AS south",
            "lines[slab] AS north"
        )
    )
    slab_window = Window.partitionBy(*tile_key, "south").orderBy("west", "east")
    prev_max_east = F.max("east").over(
        slab_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        slabs.withColumn("after_gap", col("west") > prev_max_east)
        .withColumn("run", count_if("after_gap").over(slab_window))
        .groupBy(*tile_key, "south", "north", "run")
        .agg(F.min("west").alias("west"), F.max("east").alias("east"))
        .select(key, *BOX_COLUMNS)
    )

"""Compute the exact overlap area between pairs of counties, in square degrees.

The map is divided into latitude strips. Within a strip, each pair of counties with overlapping extents is split
at every vertex and edge intersection into slabs with no crossing edges. A slab's overlap is a sum of trapezoids.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    sequence,
)

from cindergrid.execution import broadcast_if_small, repartition_by_row_count
from cindergrid.functions.geometry import (
    EDGE_COLUMNS,
    POSITION_COLUMNS,
    grid_cell,
    ray_crossing,
    upward,
)
from cindergrid.sources.scratch import materialize, materialize_with_count

STRIPS_PER_DEGREE = 1

# Point-in-polygon tests use only the edges in the point's row of this finer grid.
ROWS_PER_DEGREE = 64

# Edges closer than this many degrees count as touching, not as crossing.
TOUCH_TOLERANCE = 1e-11


def _rows(edges: DataFrame, rows_per_degree: int, output_col: str) -> DataFrame:
    """Orient each edge upward and explode it into one record per grid row it touches."""
    oriented = edges.select("feature_id", "geoid", inline(array(upward(edges))))
    return oriented.withColumn(
        output_col,
        explode(
            sequence(grid_cell("y1", rows_per_degree), grid_cell("y2", rows_per_degree))
        ),
    )


def _split_into_slabs(
    endpoints: list[np.ndarray], south: float, north: float
) -> tuple[np.ndarray, ...]:
    """Split upward-oriented edges at the y coordinate of every vertex and intersection.

    Returns each segment's edge index, slab index, height, and bottom and top x, ordered by slab, then west to east.
    """
    x1, y1, x2, y2 = endpoints
    y_min = y1.clip(south, north)
    y_max = y2.clip(south, north)
    levels = np.union1d(y_min, y_max)
    while True:
        first_slab = levels.searchsorted(y_min)
        slab_counts = levels.searchsorted(y_max) - first_slab
        edge = np.repeat(np.arange(len(y_min)), slab_counts)
        slab = (
            np.arange(len(edge))
            + (first_slab + slab_counts - np.cumsum(slab_counts))[edge]
        )
        xs = (
            x1[edge]
            + (levels[[slab, slab + 1]] - y1[edge]) / (y2 - y1)[edge] * (x2 - x1)[edge]
        )
        order = np.lexsort((xs.sum(axis=0), slab))
        edge = edge[order]
        slab = slab[order]
        xs = xs[:, order]
        heights, gaps = np.diff(levels)[slab], np.diff(xs)
        # Checking neighbors is enough: if any segments in a slab cross, so do two that are adjacent at its midline.
        crossing = np.flatnonzero(
            (np.diff(slab) == 0) & (gaps.min(axis=0) < -TOUCH_TOLERANCE)
        )
        bottom_gap, top_gap = gaps[:, crossing]
        refined = np.union1d(
            levels,
            levels[slab[crossing]]
            + heights[crossing] * bottom_gap / (bottom_gap - top_gap),
        )
        if len(refined) == len(levels):
            return edge, slab, heights, xs
        levels = refined


def _compute_strip_overlaps(key: tuple, edges: pa.Table) -> pa.Table:
    geoid, other_geoid, strip = (value.as_py() for value in key)
    endpoints = [edges[name].to_numpy() for name in EDGE_COLUMNS]
    edge, slab, heights, xs = _split_into_slabs(
        endpoints, strip / STRIPS_PER_DEGREE, (strip + 1) / STRIPS_PER_DEGREE
    )
    # Even-odd rule: a feature has an even number of segments in a slab, alternating between entry and exit.
    signs = np.empty(len(edge), int)
    signs[np.argsort(edges["feature_id"].to_numpy()[edge], stable=True)] = (
        1 - np.arange(len(edge)) % 2 * 2
    )
    owners = edges["owner"].to_numpy()
    is_inside = [
        np.cumsum(signs * (owners == county)[edge])[:-1] > 0
        for county in (geoid, other_geoid)
    ]
    widths = np.diff(xs.mean(axis=0))
    overlap_idx = np.flatnonzero(
        is_inside[0] & is_inside[1] & (widths > TOUCH_TOLERANCE)
    )
    record = {
        "geoid": geoid,
        "other_geoid": other_geoid,
        "strip": strip,
        "area": float(widths[overlap_idx] @ heights[overlap_idx]),
        "west": xs[:, overlap_idx].min(initial=np.inf),
        "east": xs[:, overlap_idx + 1].max(initial=-np.inf),
    }
    return pa.Table.from_pylist([record])


def compute_overlap_areas(edges: DataFrame) -> DataFrame:
    """Return the overlap ``area`` of ``geoid`` and ``other_geoid`` per ``strip``, with ``west`` and ``east`` bounds.

    Each county is also paired with itself, which gives its own area with overlapping features counted once.
    """
    strip_edges = materialize(
        _rows(edges, STRIPS_PER_DEGREE, "strip").filter("y1 < y2"), "strip-edges"
    )
    extents = strip_edges.groupBy("strip", "geoid", "feature_id").agg(
        F.min(least("x1", "x2")).alias("west"),
        F.max(greatest("x1", "x2")).alias("east"),
    )
    grid_columns = explode(
        sequence(
            grid_cell("west", STRIPS_PER_DEGREE), grid_cell("east", STRIPS_PER_DEGREE)
        )
    )
    cells = extents.select(
        "strip", grid_columns.alias("column"), "geoid", "west", "east"
    )
    pairs = (
        cells.join(
            cells.toDF("strip", "column", "other_geoid", "other_west", "other_east"),
            ["strip", "column"],
        )
        .filter("geoid <= other_geoid AND west < other_east AND other_west < east")
        .selectExpr(
            "geoid",
            "other_geoid",
            "strip",
            "explode(array(geoid, other_geoid)) AS owner",
        )
        .distinct()
    )
    keys = ("geoid", "other_geoid", "strip")
    pair_edges = repartition_by_row_count(
        pairs.join(strip_edges.withColumnRenamed("geoid", "owner"), ["owner", "strip"]),
        *keys
    )
    schema = "geoid string, other_geoid string, strip bigint, area double, west double, east double"
    return (
        pair_edges.groupBy(*keys)
        .applyInArrow(_compute_strip_overlaps, schema)
        .filter("area > 0")
    )


def count_points_in_overlaps(
    points: DataFrame, overlaps: DataFrame, edges: DataFrame
) -> DataFrame:
    """Count the points (``n_rows``) strictly inside both ``geoid`` and ``other_geoid`` for each overlapping pair."""
    pair_keys = ["geoid", "other_geoid"]
    candidates = (
        points.withColumn("strip", grid_cell("latitude", STRIPS_PER_DEGREE))
        .join(
            broadcast_if_small(*materialize_with_count(overlaps, "overlaps")), "strip"
        )
        .filter(
            col("longitude").between(
                col("west") - TOUCH_TOLERANCE, col("east") + TOUCH_TOLERANCE
            )
        )
        .groupBy(*pair_keys, *POSITION_COLUMNS)
        .agg(count("*").alias("n_rows"))
    )
    probes = candidates.withColumn(
        "row", grid_cell("latitude", ROWS_PER_DEGREE)
    ).withColumn("owner", explode(array(*pair_keys)))
    county_edges = edges.join(
        overlaps.select(explode(array(*pair_keys)).alias("geoid")), "geoid", "left_semi"
    )
    borders = _rows(county_edges, ROWS_PER_DEGREE, "row").withColumnRenamed(
        "geoid", "owner"
    )
    joined = probes.join(
        broadcast_if_small(*materialize_with_count(borders, "overlap-borders")),
        ["owner", "row"],
    )
    return (
        joined.withColumn(
            "crossings", ray_crossing(joined, col("longitude"), col("latitude"))
        )
        .groupBy(*candidates.columns, "owner", "feature_id")
        .agg(
            expr("sum(crossings) % 2 = 1 AND count(crossings) = count(*) AS is_inside")
        )
        .filter("is_inside")
        .groupBy(*candidates.columns)
        .agg(expr("min(owner) != max(owner) AS is_in_both"))
        .filter("is_in_both")
        .groupBy(*pair_keys)
        .agg(F.sum("n_rows").alias("n_rows"))
    )

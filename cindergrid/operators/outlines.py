"""Trace the outlines of regions made of non-overlapping boxes on the lattice.

Box corners carry alternating signs, so a single aggregation cancels those in the interior or along a straight
boundary. The remaining corners are joined into segments along lattice lines, and the segments into rings by
pointer doubling. Small outlines are batched into tasks based on row count and processed entirely within a task.
Larger outlines are shuffled at every stage, so no task has to hold a whole outline.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    cos,
    count,
    count_if,
    expr,
    flatten,
    lag,
    lead,
    lit,
    max_by,
    pmod,
    radians,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from cindergrid.execution import (
    broadcast_if_small,
    repartition_by_row_count,
    get_num_partitions,
)
from cindergrid.functions.geometry import KM_PER_DEGREE
from cindergrid.operators.boxes import BOX_COLUMNS, LATTICE_PER_DEGREE
from cindergrid.settings import TASK_ROWS
from cindergrid.sources.scratch import materialize_with_count, materialize_with_metrics

# Maximum number of segments per LineString. Longer rings are split into several lines.
STEPS_PER_LINE = 4096

# Outline batches are hash partitioned, so each task needs several batches for the load to be balanced.
BATCHES_PER_TASK = 16


def _dispatch_by_group_size(
    df: DataFrame,
    key: str,
    process_small: Callable[[DataFrame, int], DataFrame],
    process_large: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``process_small`` to groups that fit in a task and ``process_large`` to the rest, then union the results.

    ``df`` should be materialized. ``process_small`` also receives its total row count.
    """
    n_rows = df.count()
    task_rows = TASK_ROWS.get(df.sparkSession)
    if n_rows > task_rows:
        large_keys, n_large = materialize_with_count(
            df.groupBy(key).count().filter(col("count") > task_rows), "large-keys"
        )
        if n_large:
            large_keys = broadcast_if_small(large_keys, n_large)
            small_groups, large_groups = (
                df.join(large_keys, key, how) for how in ("left_anti", "left_semi")
            )
            return process_small(small_groups, n_rows).unionByName(
                process_large(large_groups)
            )
    return process_small(df, n_rows)


def _find_corners(boxes: DataFrame, key: str) -> DataFrame:
    """Return the lattice points where the outline turns. A ``sign`` of 2 or -2 marks two touching corners."""
    scaled = boxes.select(
        key,
        *(
            (col(side) * LATTICE_PER_DEGREE).cast("bigint").alias(side)
            for side in BOX_COLUMNS
        ),
    )
    signed_corners = scaled.selectExpr(
        key,
        "stack(4, west, south, 1, east, south, -1, east, north, 1, west, north, -1) AS (x, y, sign)",
    )
    return (
        signed_corners.groupBy(key, "x", "y")
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )


def _segment_id_expr(x: str, y: str, direction: str) -> str:
    """Return a SQL expression encoding a segment's start as an ID that sorts south to north, then west to east."""
    return f"({y} * {720 * LATTICE_PER_DEGREE} + {x}) * 3 + {direction}"


def _build_boundary_segments(boxes: DataFrame, key: str) -> DataFrame:
    """Build directed boundary segments with the region's interior on their left.

    The running sum of signs along a lattice line determines whether an edge follows a corner, and its direction.
    Each corner is first annotated with its vertical neighbors, so a horizontal edge can be linked to the next edge.
    """
    vertical, horizontal = (
        Window.partitionBy(key, fixed).orderBy(varying)
        for fixed, varying in ("xy", "yx")
    )
    neighbor = struct("y", "touches")
    corner = struct("x", "touches", "rises", "above", "below")
    corners = _find_corners(boxes, key).withColumn("touches", F.abs("sign") - 1)
    corners = corners.withColumns(
        {
            "rises": F.sum("sign").over(vertical) < 0,
            "above": lead(neighbor).over(vertical),
            "below": lag(neighbor).over(vertical),
        }
    )
    edges = corners.select(
        key,
        "y",
        F.sum("sign").over(horizontal).alias("way"),
        corner.alias("west"),
        lead(corner).over(horizontal).alias("east"),
    )
    return (
        edges.filter("way != 0")
        .selectExpr(
            key,
            "y",
            "way",
            "if(way > 0, west, east) AS start",
            "if(way > 0, east, west) AS stop",
        )
        .withColumn("rises", expr("if(stop.touches = 1, way > 0, stop.rises)"))
        .withColumn("next", expr("if(rises, stop.above, stop.below)"))
        .selectExpr(
            key,
            f"{_segment_id_expr('start.x', 'y', 'way * start.touches')} AS step",
            "start.x AS x",
            "y",
            "stop.x AS next_x",
            "next.y AS next_y",
            f"{_segment_id_expr('stop.x', 'next.y', 'if(rises, -1, 1) * next.touches')} AS next_step",
        )
    )


def outline_steps(boxes: DataFrame, key: str) -> DataFrame:
    """Return the outline per ``key`` as segments from (x, y) horizontally to ``next_x``, then vertically to ``next_y``.

    ``step`` is the segment's ID and ``next_step`` is its successor's. The outline turns left where two corners
    touch. ``boxes`` is read several times, so it should be materialized.
    """
    return _dispatch_by_group_size(
        boxes,
        key,
        lambda df, n_boxes: _build_boundary_segments(
            repartition_by_row_count(df, key, n_rows=n_boxes), key
        ),
        lambda df: _build_boundary_segments(df, key),
    )


def segment_length_km() -> Column:
    east_west = F.abs(col("next_x") - col("x")) * cos(
        radians(col("y") / LATTICE_PER_DEGREE)
    )
    return (east_west + F.abs(col("next_y") - col("y"))) * (
        KM_PER_DEGREE / LATTICE_PER_DEGREE
    )


def _rank_ring_segments(segments: DataFrame, key: str) -> DataFrame:
    """Label each segment with its ring's minimum segment ID (``ring``) and the number of hops to it (``ahead``).

    Uses pointer doubling: each segment tracks the minimum ID over the next 1, 2, 4, ... segments and combines it
    with the minimum over the following span. Once the two are equal, the whole ring has been covered. Segments of
    the same ring converge at most one iteration apart.
    """
    pending = segments.selectExpr(
        key, "step", "next_step AS beyond", "step AS ring", "0L AS ahead"
    )
    lookup, finished, span = pending, [], 1
    while True:
        successors = lookup.selectExpr(
            key, "step AS beyond", "struct(beyond, ring, ahead) AS further"
        )
        doubled = pending.join(successors, [key, "beyond"]).selectExpr(
            key,
            "step",
            "further.beyond",
            "least(ring, further.ring) AS ring",
            f"if(further.ring < ring, {span}L + further.ahead, ahead) AS ahead",
            "further.ring = ring AS is_done",
        )
        doubled, metrics = materialize_with_metrics(
            doubled, "ring-places", n_rows=count("*"), n_done=count_if("is_done")
        )
        finished.append(doubled.filter("is_done").select(key, "step", "ring", "ahead"))
        if metrics["n_done"] == metrics["n_rows"]:
            return reduce(DataFrame.union, finished)
        pending = doubled.filter("NOT is_done")
        lookup = broadcast_if_small(doubled, metrics["n_rows"])
        span = 2 * span


def _rank_ring_segments_locally(
    segments: DataFrame, key: str, n_segments: int
) -> DataFrame:
    """Add ``ring`` and ``ahead`` as in ``_rank_ring_segments``, for outlines known to fit in one task.

    The result is partitioned by ``key``.
    """

    def rank_batch(batch: pa.Table) -> pa.Table:
        batch = batch.drop_columns("batch").sort_by(
            [(key, "ascending"), ("step", "ascending")]
        )
        ring = np.arange(len(batch))
        hops = np.zeros(len(batch), np.int64)
        span = 1
        # Every segment has exactly one predecessor, so step and next_step sort into the same sequence.
        successor = np.empty_like(ring)
        successor[
            pc.sort_indices(
                batch, [(key, "ascending"), ("next_step", "ascending")]
            ).to_numpy()
        ] = ring
        while (is_new_min := ring[successor] < ring).any():
            ring = np.where(is_new_min, ring[successor], ring)
            hops = np.where(is_new_min, span + hops[successor], hops)
            successor, span = successor[successor], 2 * span
        return batch.append_column("ring", batch["step"].take(ring)).append_column(
            "ahead", pa.array(hops)
        )

    schema = segments.selectExpr("*", "step AS ring", "step AS ahead").schema
    n_batches = BATCHES_PER_TASK * get_num_partitions(segments.sparkSession, n_segments)
    batches = segments.withColumn("batch", pmod(xxhash64(key), n_batches))
    ranked = (
        repartition_by_row_count(batches, "batch", n_rows=n_segments)
        .groupBy("batch")
        .applyInArrow(rank_batch, schema)
    )
    return repartition_by_row_count(ranked, key, n_rows=n_segments)


def _lines(ranked: DataFrame, key: str) -> DataFrame:
    """Build GeoJSON LineStrings from segments ranked within their ``ring``."""

    def to_point(x: str, y: str) -> Column:
        return array(col(x) / LATTICE_PER_DEGREE, col(y) / LATTICE_PER_DEGREE)

    # Count backwards from the ring's minimum segment ID, so it can be split into lines without knowing its length.
    ranked = ranked.withColumn("from_end", expr(f"ahead DIV {STEPS_PER_LINE}"))
    vertices = struct(
        "ahead",
        array(to_point("next_x", "y"), to_point("next_x", "next_y")).alias("points"),
    )
    points = concat(
        array(max_by(to_point("x", "y"), "ahead")),
        flatten(sort_array(collect_list(vertices), asc=False)["points"]),
    )
    lines = ranked.groupBy(key, "ring", "from_end").agg(
        to_json(
            struct(lit("LineString").alias("type"), points.alias("coordinates"))
        ).alias("line"),
        expr("bool_or(ahead = 0 AND next_x < x) AS is_hole"),
    )
    window = Window.partitionBy(key, "ring")
    line_no = F.max("from_end").over(window) - col("from_end") + 1
    return lines.select(
        key,
        "ring",
        F.max("is_hole").over(window).alias("is_hole"),
        line_no.alias("line_no"),
        "line",
    )


def build_geojson_rings(segments: DataFrame, key: str) -> DataFrame:
    """Convert materialized segments to GeoJSON LineStrings that form each closed ``ring`` in ``line_no`` order.

    Most rings are a single closed ``line``. Exterior rings run counter-clockwise and holes (``is_hole``) clockwise.
    """
    return _dispatch_by_group_size(
        segments,
        key,
        lambda df, n_segments: _lines(
            _rank_ring_segments_locally(df, key, n_segments), key
        ),
        lambda df: _lines(df.join(_rank_ring_segments(df, key), [key, "step"]), key),
    )

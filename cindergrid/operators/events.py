"""Fire events: clusters of fires connected through neighboring cells and days.

Fires are first deduplicated to *nodes*, one per cell and day. Connected components are computed within
spatiotemporal blocks, whose size is bounded by the grid regardless of the number of fires. Only the
components that touch a block boundary go through a global connected components pass.
"""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    date_from_unix_date,
    explode,
    lit,
    sequence,
    shiftright,
    unix_date,
)

from cindergrid.operators.components import connected_components, label_components
from cindergrid.operators.joins import skewed_join
from cindergrid.sources.scratch import materialize, materialize_with_count

# Fires are linked if they are in the same or adjacent cells of this grid, at most this many days apart.
CELLS_PER_DEGREE = 64
MAX_GAP_DAYS = 2

EVENT_KEY = ["start_date", "origin_x", "origin_y"]

# A node id is packed as (day * AXIS_SIZE + x) * AXIS_SIZE + y, with x and y offset by half of AXIS_SIZE,
# so that nodes sort by day, x and y, and a neighbor's id is found by adding a constant.
AXIS_BITS = 16
AXIS_SIZE = 1 << AXIS_BITS

# A block holds at most 256 * 256 * 32 nodes, about two million.
BLOCK_CELL_BITS = 8
BLOCK_DAY_BITS = 5

FORWARD_NEIGHBOR_OFFSETS = [
    step
    for days, dx, dy in product(range(MAX_GAP_DAYS + 1), (-1, 0, 1), (-1, 0, 1))
    if (step := (days * AXIS_SIZE + dx) * AXIS_SIZE + dy) > 0
]


def node_id() -> Column:
    """Pack ``date``, ``cell_x`` and ``cell_y`` into a node id."""
    day = unix_date("date").cast("bigint")
    return (
        (day * AXIS_SIZE + col("cell_x") + AXIS_SIZE // 2) * AXIS_SIZE
        + col("cell_y")
        + AXIS_SIZE // 2
    )


def _unpack_node_id(node_col: str) -> list[Column]:
    x, y = (
        shiftright(node_col, bits).bitwiseAND(AXIS_SIZE - 1) - AXIS_SIZE // 2
        for bits in (AXIS_BITS, 0)
    )
    return [part.cast("int") for part in (shiftright(node_col, 2 * AXIS_BITS), x, y)]


def event_key(
    event_col: str = "event", aliases: Sequence[str] = tuple(EVENT_KEY)
) -> list[Column]:
    """Unpack an event id (the id of its first node) into its start date and origin cell."""
    day, x, y = _unpack_node_id(event_col)
    return [
        part.alias(name)
        for part, name in zip((date_from_unix_date(day), x, y), aliases)
    ]


def find_node_links(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each link's lower and higher endpoint. ``nodes`` must be sorted and distinct."""
    src_indices, dst_indices = [], []
    for offset in FORWARD_NEIGHBOR_OFFSETS:
        candidates = np.searchsorted(nodes[:-1], nodes + offset)
        linked = np.flatnonzero(nodes[candidates] == nodes + offset)
        src_indices.append(linked)
        dst_indices.append(candidates[linked])
    return np.concatenate(src_indices), np.concatenate(dst_indices)


def _label_block_components(block: pa.Table) -> pa.Table:
    """Label each node with ``piece``, the smallest node id in its block-local component."""
    block = block.sort_by("node")
    nodes = block["node"].to_numpy()
    roots = label_components(len(nodes), *find_node_links(nodes))
    return pa.table(
        {
            "node": nodes,
            "piece": nodes[roots],
            "at_home": block["at_home"],
            "shared": block["shared"],
        }
    )


def group_nodes_by_block(nodes: DataFrame) -> GroupedData:
    """Replicate each node to every block that its range overlaps, and group by block.

    ``at_home`` flags a node's primary block, and ``shared`` flags nodes in more than one block. The range
    extends forward by the link distance on each axis. Two nodes are linked if and only if their ranges
    overlap, so every link lies within some block.
    """
    axes = zip(
        ("block_day", "block_x", "block_y"),
        _unpack_node_id("node"),
        (MAX_GAP_DAYS, 1, 1),
        (BLOCK_DAY_BITS, BLOCK_CELL_BITS, BLOCK_CELL_BITS),
    )
    is_primary, is_shared = lit(True), lit(False)
    for name, coord, link_distance, bits in axes:
        first_block = shiftright(coord, bits)
        last_block = shiftright(coord + link_distance, bits)
        nodes = nodes.withColumn(name, explode(sequence(first_block, last_block)))
        is_primary &= col(name) == first_block
        is_shared |= first_block != last_block
    return nodes.withColumns({"at_home": is_primary, "shared": is_shared}).groupBy(
        "block_day", "block_x", "block_y"
    )


def assign_nodes_to_events(nodes: DataFrame) -> DataFrame:
    """Return the ``event`` id for each ``node``. Input nodes must be distinct."""
    blocks = group_nodes_by_block(nodes.select("node"))
    local_components = blocks.applyInArrow(
        _label_block_components,
        "node bigint, piece bigint, at_home boolean, shared boolean",
    )
    local_components = materialize(local_components, "event-pieces")
    # A node belongs to at most eight blocks and connects its local components across them.
    boundary_nodes = (
        local_components.filter("shared")
        .groupBy("node")
        .agg(collect_set("piece").alias("pieces"))
    )
    global_components = connected_components(
        boundary_nodes.select(
            array_min("pieces").alias("a"), explode("pieces").alias("b")
        )
    )
    return (
        local_components.filter("at_home")
        .join(global_components.withColumnRenamed("node", "piece"), "piece", "left")
        .select("node", coalesce("component", "piece").alias("event"))
    )


def with_events(fires: DataFrame) -> DataFrame:
    """Add the ``event`` id to rows with ``date``, ``cell_x`` and ``cell_y``."""
    fires, n_fires = materialize_with_count(
        fires.withColumn("node", node_id()), "fire-nodes"
    )
    return skewed_join(
        fires,
        n_fires,
        assign_nodes_to_events(fires.select("node").distinct()),
        ["node"],
    ).drop("node")

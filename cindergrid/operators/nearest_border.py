"""Find the nearest border to a point, at any distance, without comparing the point with every edge.

Edges are indexed in a tile hierarchy. Each occupied grid cell descends the hierarchy through equi-joins,
pruning tiles that cannot contain the nearest edge of any of its points. Search cost therefore scales with
the occupied area, and each point is compared only with its cell's candidate edges.
"""

import math
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from cindergrid.execution import broadcast_if_small, repartition_by_row_count
from cindergrid.functions.geometry import EDGE_COLUMNS, edge_distance
from cindergrid.operators.joins import skewed_join
from cindergrid.sources.scratch import materialize_with_count

# Distances within this many degrees of each other are tied. Ties are broken by lowest geoid.
TIE_TOLERANCE_DEGREES = 1e-9

# Tile sizes in degrees. Four root quadrants cover the globe, the next level has the largest regular
# tiles, and each further level splits a tile into 8 by 8 children.
QUADRANT_DEGREES = 2.0**64
MAX_TILE_DEGREES = 16.0
TILE_SPLIT_FACTOR = 8

PROBE_COLUMNS = ["cell", "west", "south", "east", "north"]
EDGE_BBOX_EXPRS = [
    "least(x1, x2) AS x_min",
    "least(y1, y2) AS y_min",
    "greatest(x1, x2) AS x_max",
    "greatest(y1, y2) AS y_max",
]

# Bounds on the distance from any point in a cell to an index entry. The lower bound uses the entry's
# bounding box, and the upper bound uses its vertex (x1, y1).
DISTANCE_LOWER_BOUND_EXPR = "hypot(greatest(x_min - east, west - x_max, 0D), greatest(y_min - north, south - y_max, 0D))"
DISTANCE_UPPER_BOUND_EXPR = (
    "hypot(greatest(x1 - west, east - x1), greatest(y1 - south, north - y1))"
)


def _tile_id_expr(tile_size: float, x: str = "x1", y: str = "y1") -> str:
    """Return a SQL expression for a tile ID. Hash collisions are harmless: colliding tiles are expanded together."""
    return (
        f"xxhash64({tile_size}D, floor({x} / {tile_size}D), floor({y} / {tile_size}D))"
    )


def _tiles(edges: DataFrame, tile_sizes: list[float]) -> DataFrame:
    """Return each child tile (``inner``) with its parent ``tile``, bounding box and one border vertex (x1, y1)."""
    id_pairs = ", ".join(
        f"{_tile_id_expr(parent)}, {_tile_id_expr(child)}"
        for parent, child in pairwise(tile_sizes)
    )
    return (
        edges.selectExpr(
            "x1",
            "y1",
            *EDGE_BBOX_EXPRS,
            f"stack({len(tile_sizes) - 1}, {id_pairs}) AS (tile, inner)",
        )
        .groupBy("tile", "inner")
        .agg(
            *(F.min(name).alias(name) for name in ("x_min", "y_min", "x1")),
            *(F.max(name).alias(name) for name in ("x_max", "y_max")),
            min_by("y1", "x1").alias("y1"),
        )
    )


def _expand_and_prune_tiles(probes: DataFrame, entries: DataFrame) -> DataFrame:
    """Expand each cell's tiles and prune entries whose distance lower bound exceeds the cell's best upper bound."""
    expanded = probes.join(entries, "tile").selectExpr(
        "*", f"min({DISTANCE_UPPER_BOUND_EXPR}) OVER (PARTITION BY cell) AS bound"
    )
    # The margin preserves ties, including any that floating-point rounding could produce.
    return expanded.filter(
        f"{DISTANCE_LOWER_BOUND_EXPR} <= bound * (1 + 1e-12) + {2 * TIE_TOLERANCE_DEGREES}D"
    )


class BorderTileIndex:
    """A hierarchical spatial index of border edges, with leaf tiles about the size of a grid cell."""

    def __init__(self, edges: DataFrame, n_edges: int, cells_per_degree: float):
        n_splits = max(
            0,
            math.floor(
                math.log2(MAX_TILE_DEGREES * cells_per_degree)
                / math.log2(TILE_SPLIT_FACTOR)
            ),
        )
        self._sides = [
            MAX_TILE_DEGREES / TILE_SPLIT_FACTOR**depth for depth in range(n_splits + 1)
        ]
        tiles = _tiles(edges, [QUADRANT_DEGREES, *self._sides])
        self._tiles = broadcast_if_small(*materialize_with_count(tiles, "border-tiles"))
        leaves = edges.selectExpr(
            "geoid",
            *EDGE_COLUMNS,
            *EDGE_BBOX_EXPRS,
            f"{_tile_id_expr(self._sides[-1])} AS tile",
        )
        self._leaves = broadcast_if_small(leaves, n_edges)

    def nearest(self, positions: DataFrame, n_positions: int) -> DataFrame:
        """Add the nearest border's ``county_geoid`` and ``distance_deg`` to distinct positions that have a ``cell``."""
        candidates = skewed_join(
            positions,
            n_positions,
            self._candidate_edges(positions, n_positions),
            ["cell"],
        )
        return (
            candidates.groupBy(*positions.columns, "geoid")
            .agg(
                F.min(
                    edge_distance(candidates, col("longitude"), col("latitude"))
                ).alias("gap")
            )
            .withColumn(
                "least_gap", F.min("gap").over(Window.partitionBy(*positions.columns))
            )
            .filter(f"gap <= least_gap + {TIE_TOLERANCE_DEGREES}D")
            .groupBy(*positions.columns)
            .agg(
                F.min("geoid").alias("county_geoid"), F.min("gap").alias("distance_deg")
            )
        )

    def _candidate_edges(self, positions: DataFrame, n_positions: int) -> DataFrame:
        """Return candidate edges per ``cell``, guaranteed to include the nearest edges of every position in it."""
        quadrants = ", ".join(
            _tile_id_expr(QUADRANT_DEGREES, x, y)
            for x in ("-1", "1")
            for y in ("-1", "1")
        )
        probes = (
            positions.selectExpr("*", f"explode(array({quadrants})) AS tile")
            .groupBy("cell", "tile")
            .agg(
                F.min("longitude").alias("west"),
                F.min("latitude").alias("south"),
                F.max("longitude").alias("east"),
                F.max("latitude").alias("north"),
            )
        )
        # All later steps operate per cell, so they can reuse this partitioning.
        probes = repartition_by_row_count(probes, "cell", n_rows=4 * n_positions)
        for _ in self._sides:
            probes = _expand_and_prune_tiles(probes, self._tiles).selectExpr(
                *PROBE_COLUMNS, "inner AS tile"
            )
        return _expand_and_prune_tiles(probes, self._leaves).select(
            "cell", "geoid", *EDGE_COLUMNS
        )

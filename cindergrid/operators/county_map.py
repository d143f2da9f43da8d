"""Assign each position to its containing county, falling back to the county with the nearest border."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cindergrid.execution import (
    broadcast_if_small,
    has_small_input,
    run_concurrently,
    repartition_by_row_count,
)
from cindergrid.functions.geometry import (
    EDGE_COLUMNS,
    POSITION_COLUMNS,
    grid_cell,
    snap_to_grid,
)
from cindergrid.operators.boxes import clip_to_grid
from cindergrid.operators.containment import (
    cell_key,
    find_containing_counties,
    build_containment_index,
)
from cindergrid.operators.joins import Lookup
from cindergrid.operators.nearest_border import BorderTileIndex
from cindergrid.operators.shapes import explode_edges, has_length, get_valid_features
from cindergrid.settings import BROADCAST_BYTES
from cindergrid.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Approximate number of lookups needed for a finer grid to offset the cost of indexing one more cell.
LOOKUPS_PER_CELL = 8

# Broadcast size of one index cell.
CELL_BYTES = 64

# Boxes are hashed into this many batches. Each fragment stays in the same batch as its box.
BOX_BATCHES = 2**20


def _choose_grid_resolution(
    max_cells: int, area: float, squared_lengths: float
) -> float:
    """Choose cells per degree, a power of two, so neither shapes nor edge bounding boxes exceed ``max_cells``."""
    cell_size = math.sqrt(max(abs(area), 4 * squared_lengths) / max_cells)
    return 2.0 ** -math.ceil(math.log2(max(cell_size, 1e-6)))


def _materialize_index(
    edges: DataFrame, cells_per_degree: float
) -> tuple[Lookup, Lookup]:
    """Build the interior and border lookups. The interior lookup stays small regardless of border detail."""
    index, metrics = materialize_with_metrics(
        build_containment_index(edges, cells_per_degree),
        "cover-index",
        n_interior=count_if("is_interior"),
        n_border=expr("count_if(NOT is_interior)"),
    )
    interior = index.filter("is_interior").selectExpr("cell", "geoid AS interior_geoid")
    border = index.filter("NOT is_interior").drop("is_interior")
    return Lookup(interior, metrics["n_interior"], ["cell"]), Lookup(
        border, metrics["n_border"], ["cell"]
    )


class CountyMap:
    """A spatial index of county borders, built once and reused across lookups.

    Lookups take a DataFrame with numeric ``latitude`` and ``longitude`` and preserve all its columns.
    Rows in interior cells are resolved with one join and no shuffle. The remaining rows are resolved
    once per distinct position. A higher ``expected_lookups`` gives a finer grid, which leaves fewer
    such rows. If ``lattice`` is set, vertices snap to that many points per degree, which removes
    most edges of a detailed border and moves none by more than half a lattice diagonal.
    """

    def __init__(
        self, shapes: DataFrame, expected_lookups: int = 0, lattice: int | None = None
    ):
        edges = explode_edges(get_valid_features(shapes))
        if lattice:
            edges = edges.withColumns(
                {name: snap_to_grid(name, lattice) for name in EDGE_COLUMNS}
            )
        # Keep each ring's first edge, so a small island snapped to a point can still be the nearest border.
        edges, metrics = materialize_with_metrics(
            edges.filter(has_length() | (col("edge_no") == 0)).select(
                "feature_id", "geoid", *EDGE_COLUMNS
            ),
            "border-edges",
            n_edges=count("*"),
            area=expr("sum((x2 - x1) * (y1 + y2) / 2)"),
            squared_lengths=expr("sum(pow(x2 - x1, 2) + pow(y2 - y1, 2))"),
        )
        n_edges = metrics.pop("n_edges")
        if not n_edges:
            raise ValueError("no county shape has both an id and vertices")
        cell_budget = min(
            expected_lookups // LOOKUPS_PER_CELL,
            BROADCAST_BYTES.get(shapes.sparkSession) // CELL_BYTES,
        )
        self.cells_per_degree = _choose_grid_resolution(
            max(n_edges // 2 + 1, cell_budget), **metrics
        )

        (self._interior, self._border), self._tiles = run_concurrently(
            shapes.sparkSession,
            lambda: _materialize_index(edges, self.cells_per_degree),
            lambda: BorderTileIndex(edges, n_edges, self.cells_per_degree),
        )

    def assign(self, points: DataFrame) -> DataFrame:
        """Add ``county_geoid`` to every row. ``distance_deg`` is set only for nearest-border matches."""
        flagged = self._marked(points)
        contained, nearest_matches, n_positions = self._resolve(flagged)
        assignments = contained.unionByName(
            materialize(nearest_matches, "nearest-counties"), allowMissingColumns=True
        )
        assignments = Lookup(
            assignments.drop("cell", "n_rows"), n_positions, POSITION_COLUMNS
        )
        if assignments.is_broadcast:
            joined = assignments.join(flagged)
        else:
            resolved = flagged.filter("NOT is_open")
            joined = assignments.join(flagged.filter("is_open")).unionByName(
                resolved, allowMissingColumns=True
            )
        county = coalesce("interior_geoid", "county_geoid").alias("county_geoid")
        return joined.select(*points.columns, county, "distance_deg")

    def uncontained(self, points: DataFrame) -> DataFrame:
        """Return positions inside no county, with the nearest ``county_geoid``, ``distance_deg`` and ``n_rows``."""
        _, nearest_matches, _ = self._resolve(self._marked(points))
        return nearest_matches.select(
            *POSITION_COLUMNS, "county_geoid", "distance_deg", "n_rows"
        )

    def assign_boxes(self, boxes: DataFrame, parts_per_degree: int) -> DataFrame:
        """Split boxes into fragments and assign each the ``county_geoid`` of its center.

        Only boxes that may intersect a border are split at ``parts_per_degree`` resolution. ``boxes`` is read
        several times, so it should be materialized.
        """
        boxes, columns = (
            boxes.withColumn("batch", pmod(xxhash64(*boxes.columns), BOX_BATCHES)),
            boxes.columns,
        )
        flagged = self._marked(self._pieces(boxes, parts_per_degree))
        resolved = flagged.filter("NOT is_open").select(
            *columns, col("interior_geoid").alias("county_geoid")
        )
        # There are fewer boxes than fragments, so shuffle the boxes, then split and test them in the same task.
        n_unresolved = flagged.filter("is_open").count()
        repartitioned = self._marked(
            self._pieces(
                repartition_by_row_count(boxes, "batch", n_rows=n_unresolved),
                parts_per_degree,
            )
        )
        fragments = (
            repartitioned.filter("is_open")
            .groupBy(*boxes.columns, *POSITION_COLUMNS, "cell")
            .agg(count("*").alias("n_rows"))
        )
        contained, nearest_matches, _ = self._decide(
            self._tested(fragments, n_unresolved).drop("batch")
        )
        assigned = contained.unionByName(nearest_matches, allowMissingColumns=True)
        expanded = assigned.withColumn("copy", explode(sequence(lit(1), "n_rows")))
        return resolved.unionByName(expanded.select(*resolved.columns))

    def _pieces(self, boxes: DataFrame, parts_per_degree: int) -> DataFrame:
        """Split boxes along the grid, more finely where a border may cross, and add each fragment's center."""
        clipped = clip_to_grid(boxes, self.cells_per_degree).select(
            *boxes.columns, cell_key().alias("box_cell")
        )
        border = broadcast_if_small(self._border.table, self._border.n_rows)
        bbox_overlaps = expr(
            "least(x1, x2) < east AND greatest(x1, x2) > west AND y1 < north AND y2 > south"
        )
        is_crossed = border.filter(
            (col("cell") == col("box_cell").outer()) & bbox_overlaps
        ).exists()
        scaled = clipped.withColumn(
            "scale", when(is_crossed, parts_per_degree).otherwise(self.cells_per_degree)
        )
        fragments = clip_to_grid(scaled, col("scale"))
        return fragments.selectExpr(
            *boxes.columns,
            "(west + east) / 2 AS longitude",
            "(south + north) / 2 AS latitude"
        )

    def _marked(self, points: DataFrame) -> DataFrame:
        """Add ``cell``, ``interior_geoid`` and ``is_open``, which flags rows with a cell but no interior match."""
        axes = {"grid_x": "longitude", "grid_y": "latitude"}
        gridded = points.withColumns(
            {
                name: grid_cell(axis, self.cells_per_degree)
                for name, axis in axes.items()
            }
        )
        joined = self._interior.join(
            gridded.select(*points.columns, cell_key().alias("cell"))
        )
        return joined.withColumn(
            "is_open", expr("interior_geoid IS NULL AND cell IS NOT NULL")
        )

    def _resolve(self, flagged: DataFrame) -> tuple[DataFrame, DataFrame, int]:
        """Resolve ``is_open`` positions, returning containment matches, nearest-border matches and the total count."""
        unresolved = flagged.filter("is_open")
        positions = unresolved.groupBy(*POSITION_COLUMNS, "cell").agg(
            count("*").alias("n_rows")
        )
        if has_small_input(unresolved):
            return self._decide(
                find_containing_counties(
                    self._border.join(positions, source=unresolved), positions.columns
                )
            )
        positions, n_positions = materialize_with_count(positions, "open-positions")
        if self._border.is_broadcast:
            positions = repartition_by_row_count(
                positions, *POSITION_COLUMNS, n_rows=n_positions
            )
        return self._decide(self._tested(positions, n_positions))

    def _tested(self, positions: DataFrame, n_positions: int) -> DataFrame:
        """Add the containing ``county_geoid`` to distinct rows. Partitioning is preserved unless the join shuffles."""
        candidates = self._border.join(positions)
        if not self._border.is_broadcast:
            candidates = repartition_by_row_count(
                candidates, *positions.columns, n_rows=n_positions
            )
        return find_containing_counties(candidates, positions.columns)

    def _decide(self, positions: DataFrame) -> tuple[DataFrame, DataFrame, int]:
        """Return the matched rows, the unmatched rows with their nearest county, and the total count."""
        positions, metrics = materialize_with_metrics(
            positions,
            "tested-positions",
            n_positions=count("*"),
            n_strays=expr("count_if(county_geoid IS NULL)"),
        )
        nearest_matches = self._tiles.nearest(
            positions.filter("county_geoid IS NULL").drop("county_geoid"),
            metrics["n_strays"],
        )
        return (
            positions.filter("county_geoid IS NOT NULL"),
            nearest_matches,
            metrics["n_positions"],
        )

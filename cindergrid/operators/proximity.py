"""Spatiotemporal nearest-neighbor search between observations from different satellites.

Each observation appears on both sides of the search: as a *target* in one space-time cell, and as a
*probe* replicated to every cell within its radius and time window. Spark subdivides skewed cells and
routes each probe only to the subcells that could contain its nearest neighbor. Tasks then bisect the
remaining bounded cells with the same pruning, which avoids an all-pairs comparison in dense areas.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    greatest,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cindergrid.execution import broadcast_if_small
from cindergrid.functions.dates import epoch_minute
from cindergrid.functions.geometry import (
    POSITION_COLUMNS,
    to_cartesian,
    great_circle_km,
)
from cindergrid.functions.neighbors import find_nearest_in_groups
from cindergrid.operators.joins import apply_salted_cogroup
from cindergrid.settings import CELL_POINTS
from cindergrid.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

OBSERVATION_COLUMNS = ["satellite", "seen_at", *POSITION_COLUMNS]
AXES = ("x", "y", "z")

# Top-level cell size in search radii and time windows, and the number of subcells per axis in a split.
CELL_SIZE_IN_RADII = 32
CELL_SIZE_IN_WINDOWS = 8
SPLIT_FACTOR = 4

# Most cells contain few observations, so cells are batched into blocks of roughly this many points.
BLOCK_POINTS = 10_000

# Tolerance for floating-point error in Cartesian positions. Smaller cells are not subdivided.
TOLERANCE_KM = 1e-11


class _ProximitySearch:
    """Nearest-neighbor search steps for a fixed radius and time window."""

    def __init__(self, radius_km: float, minutes: int):
        self.reach_km = radius_km + TOLERANCE_KM
        self.minutes = minutes
        self.top_side_km = CELL_SIZE_IN_RADII * radius_km
        # A period is as long as a probe's time window, so any overlap includes one of the period's endpoints.
        # Checking its earliest and latest targets is therefore enough to tell whether any is in the window.
        self.period = 2 * minutes + 1

    def targets(self, points: DataFrame) -> DataFrame:
        grid_indices = (floor(col(axis) / self.top_side_km) for axis in AXES)
        return points.withColumn(
            "cell",
            xxhash64(
                floor(col("minute") / (self.period * CELL_SIZE_IN_WINDOWS)),
                *grid_indices,
            ),
        )

    def probes(self, points: DataFrame) -> DataFrame:
        """Replicate each point to every top-level cell that overlaps its radius and time window."""
        dimensions = {"minute": (self.minutes, self.period * CELL_SIZE_IN_WINDOWS)}
        dimensions |= dict.fromkeys(AXES, (self.reach_km, self.top_side_km))
        exploded = points
        for name, (radius, cell_size) in dimensions.items():
            first, last = (
                floor((col(name) + offset) / cell_size) for offset in (-radius, radius)
            )
            exploded = exploded.withColumn(f"in_{name}", explode(sequence(first, last)))
        return exploded.select(
            *points.columns,
            xxhash64(*(f"in_{name}" for name in dimensions)).alias("cell"),
        )

    def part(self, cell_size_km: float) -> Column:
        """Return a target's subcell key. Each subcell covers a single satellite and period."""
        grid_indices = (floor(col(axis) / cell_size_km) for axis in AXES)
        return xxhash64(
            "cell", "satellite", floor(col("minute") / self.period), *grid_indices
        )

    def follow(self, probes: DataFrame, subcells: DataFrame) -> DataFrame:
        """Route probes to the subcells that could contain another satellite's nearest observation."""
        min_distance = (
            "sqrt("
            + " + ".join(
                f"pow(greatest(min_{a} - {a}, {a} - max_{a}, 0D), 2)" for a in AXES
            )
            + ")"
        )
        max_distance = (
            "sqrt("
            + " + ".join(
                f"pow(greatest({a} - min_{a}, max_{a} - {a}), 2)" for a in AXES
            )
            + ")"
        )
        in_time_window = f"minute BETWEEN min_minute - {self.minutes} AND max_minute + {self.minutes}"
        candidate_window = Window.partitionBy(
            *POSITION_COLUMNS, "seen_at", "satellite", "other_satellite"
        )
        return (
            probes.join(subcells, "cell")
            .filter(f"satellite != other_satellite AND {in_time_window}")
            .withColumn("nearest", expr(min_distance))
            .filter(col("nearest") <= self.reach_km)
            .withColumn("sure", F.min(expr(max_distance)).over(candidate_window))
            .filter(col("nearest") <= col("sure") + TOLERANCE_KM)
            .withColumn("cell", col("part"))
            .select(*probes.columns)
        )

    def match(self, probes: pa.Table, targets: pa.Table) -> pa.Table:
        """Match each probe to the nearest target in its cell for each other satellite and period."""
        targets = targets.sort_by(
            [(name, "ascending") for name in ("cell", "satellite", "minute")]
        )
        cells = targets["cell"].to_numpy()
        satellites = targets["satellite"].to_numpy()
        is_group_start = np.arange(len(cells)) == 0
        for values in (cells, satellites, targets["minute"].to_numpy() // self.period):
            is_group_start[1:] |= values[1:] != values[:-1]
        group_starts = np.flatnonzero(is_group_start)

        start, stop = (
            np.searchsorted(cells[group_starts], probes["cell"].to_numpy(), side)
            for side in ("left", "right")
        )
        probe_idx = np.repeat(np.arange(len(start)), stop - start)
        group_idx = (
            np.arange(len(probe_idx)) + (stop - np.cumsum(stop - start))[probe_idx]
        )
        is_other_satellite = (
            probes["satellite"].to_numpy()[probe_idx]
            != satellites[group_starts[group_idx]]
        )
        probe_idx = probe_idx[is_other_satellite]
        group_idx = group_idx[is_other_satellite]

        probe_coords, target_coords = (
            np.column_stack([table[name] for name in (*AXES, "minute")])
            for table in (probes, targets)
        )
        nearest_idx = find_nearest_in_groups(
            probe_coords[probe_idx],
            group_idx,
            target_coords,
            group_starts,
            self.reach_km,
            self.minutes,
        )
        pairs = probes.select(OBSERVATION_COLUMNS).take(probe_idx[nearest_idx >= 0])
        for name in ("satellite", *POSITION_COLUMNS):
            pairs = pairs.append_column(
                f"other_{name}", targets[name].take(nearest_idx[nearest_idx >= 0])
            )
        return pairs


def _split_skewed_cells(
    search: _ProximitySearch, probes: DataFrame, targets: DataFrame, max_targets: int
) -> tuple[DataFrame, DataFrame]:
    """Subdivide cells until none exceeds ``max_targets`` targets, materializing each iteration."""
    bounds = [
        expr(f"{agg}({name}) AS {agg}_{name}")
        for name in (*AXES, "minute")
        for agg in ("min", "max")
    ]
    width = greatest(*(F.max(axis) - F.min(axis) for axis in AXES))
    skewed_width_km = when(
        (count("*") > max_targets) & (width > TOLERANCE_KM), width
    ).alias("crowd_km")

    skewed_cells = (
        targets.groupBy("cell")
        .count()
        .filter(col("count") > max_targets)
        .select("cell")
    )
    skewed_cells, n_skewed = materialize_with_count(skewed_cells, "crowded-cells")
    final_probes = []
    final_targets = []
    cell_size_km = search.top_side_km
    while n_skewed:
        skewed_cells = broadcast_if_small(skewed_cells, n_skewed)
        cell_size_km = cell_size_km / SPLIT_FACTOR
        final_probes.append(probes.join(skewed_cells, "cell", "left_anti"))
        final_targets.append(targets.join(skewed_cells, "cell", "left_anti"))
        targets = targets.join(skewed_cells, "cell", "left_semi").withColumn(
            "part", search.part(cell_size_km)
        )
        targets = materialize(targets, "crowd-targets")
        subcells = targets.groupBy(
            "cell", "part", col("satellite").alias("other_satellite")
        ).agg(skewed_width_km, *bounds)
        subcells, metrics = materialize_with_metrics(
            subcells,
            "crowd-parts",
            parts=count("*"),
            crowds=count("crowd_km"),
            widest=F.max("crowd_km"),
        )
        probes = materialize(
            search.follow(probes, broadcast_if_small(subcells, metrics["parts"])),
            "crowd-probes",
        )
        targets = targets.withColumn("cell", col("part")).drop("part")
        skewed_cells = subcells.filter("crowd_km IS NOT NULL").selectExpr(
            "part AS cell"
        )
        n_skewed = metrics["crowds"]
        cell_size_km = metrics["widest"]
    return (
        reduce(DataFrame.unionByName, final_probes, probes),
        reduce(DataFrame.unionByName, final_targets, targets),
    )


def with_nearby_satellites(
    observations: DataFrame, radius_km: float, minutes: int
) -> DataFrame:
    """Add ``n_other_satellites`` and ``nearest_km`` for matches within the radius and time window.

    The input must contain distinct rows of ``OBSERVATION_COLUMNS`` with no nulls.
    """
    spark = observations.sparkSession
    search = _ProximitySearch(radius_km, minutes)
    max_targets = CELL_POINTS.get(spark)
    observations, n_observations = materialize_with_count(observations, "sightings")

    def build_points() -> DataFrame:
        # The two sides of a cogroup must not share attribute IDs, so re-alias the columns with toDF.
        coordinates = {
            "minute": epoch_minute("seen_at"),
            **to_cartesian(*POSITION_COLUMNS),
        }
        return observations.toDF(*observations.columns).withColumns(coordinates)

    block = pmod(
        "cell",
        max(n_observations // BLOCK_POINTS, spark.sparkContext.defaultParallelism),
    )
    cogroup_inputs = _split_skewed_cells(
        search,
        search.probes(build_points()),
        search.targets(build_points()),
        max_targets,
    )
    probes, targets = (df.withColumn("block", block) for df in cogroup_inputs)
    schema = f"{observations.schema.toDDL()}, other_satellite string, other_latitude double, other_longitude double"
    distance_km = great_circle_km(
        *map(col, ("latitude", "longitude", "other_latitude", "other_longitude"))
    )
    matches = (
        apply_salted_cogroup(probes, targets, "block", search.match, schema)
        .select(*OBSERVATION_COLUMNS, "other_satellite", distance_km.alias("km"))
        .filter(col("km") <= radius_km)
    )
    return (
        matches.unionByName(observations, allowMissingColumns=True)
        # Each observation has few matches, and partitioning by it avoids an extra shuffle for the distinct count.
        .repartition(*OBSERVATION_COLUMNS)
        .groupBy(*OBSERVATION_COLUMNS)
        .agg(
            count_distinct("other_satellite").cast("int").alias("n_other_satellites"),
            F.min("km").alias("nearest_km"),
        )
    )

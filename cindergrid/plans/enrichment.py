"""Jobs that assign fire detections to counties."""

import logging
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, struct, when

from cindergrid.execution import (
    estimate_input_bytes,
    run_concurrently,
    with_columns_no_pushdown,
)
from cindergrid.functions.dates import ALL_DAYS, Day, resolve_day
from cindergrid.functions.geometry import POSITION_COLUMNS, snap_to_grid
from cindergrid.functions.parsing import parse_coordinate
from cindergrid.operators.county_map import CountyMap
from cindergrid.operators.fires import parse_county_id
from cindergrid.operators.nearest_border import TIE_TOLERANCE_DEGREES
from cindergrid.operators.overlaps import (
    count_points_in_overlaps,
    compute_overlap_areas,
)
from cindergrid.operators.shapes import explode_edges, get_valid_features
from cindergrid.schemas import FIRE_SCHEMA, LANDED_FIRE_SCHEMA
from cindergrid.settings import BROADCAST_BYTES
from cindergrid.sources.files import get_files_fingerprint
from cindergrid.sources.fire_files import FireFiles, path_day
from cindergrid.sources.scratch import materialize, output_folder, outside_any_scope
from cindergrid.sources.sinks import (
    read_with_schema_of,
    replace_day,
    replace_partitions,
    write_report,
    write_table,
)
from cindergrid.sources.tables import read_table

# Grid resolutions, in points per degree, for snapping positions and border vertices in the approximate lookup.
# The combined error is at most 0.0042 degrees per distance, so at most 0.01 for the difference of two distances.
POSITION_LATTICE = 256
BORDER_LATTICE = 512

# Approximate size of one detection in a Parquet file.
BYTES_PER_DETECTION = 20

# Intersections up to this area, in square degrees, count as touching rather than overlapping.
MIN_OVERLAP_AREA = 1e-9

ENRICHED_FIRES = "enriched_fires"

log = logging.getLogger(__name__)


@lru_cache(maxsize=8)
def _build_border_index(
    spark: SparkSession,
    data_dir: str,
    n_lookups: int,
    lattice: int | None,
    edition: tuple,
) -> CountyMap:
    with outside_any_scope():
        return CountyMap(
            read_table(spark, data_dir, "county_shapes"), n_lookups, lattice
        )


def get_county_map(
    data_dir: str, detections: DataFrame, lattice: int | None = None
) -> CountyMap:
    """Return a spatial index of the borders in ``data_dir``, sized for the estimated detection count.

    The index is cached for all jobs in the session until the border files or broadcast threshold change.
    """
    spark = detections.sparkSession
    n_lookups = (
        1 << (estimate_input_bytes(detections) // BYTES_PER_DETECTION).bit_length()
    )
    cache_key = get_files_fingerprint(
        spark, read_table(spark, data_dir, "county_shapes").inputFiles()
    ), BROADCAST_BYTES.get(spark)
    return _build_border_index(spark, str(data_dir), n_lookups, lattice, cache_key)


def parse_coordinates(landed: DataFrame) -> DataFrame:
    """Parse the coordinate strings of landed rows as numbers."""
    return with_columns_no_pushdown(
        landed, {name: parse_coordinate(name) for name in POSITION_COLUMNS}
    )


def read_landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read unenriched detections, deriving ``run_date`` from the directory name."""
    return read_table(spark, data_dir, "fire_landed").withColumn("run_date", path_day())


def enriched_rows(data_dir: str, landed: DataFrame) -> DataFrame:
    """Assign counties to landed rows and conform them to the stored fire table's schema."""
    return (
        get_county_map(data_dir, landed)
        .assign(parse_coordinates(landed.select("run_date", *FIRE_SCHEMA)))
        .drop("distance_deg")
    )


def _read_landed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_coordinates(
        read_table(spark, data_dir, "fire_landed").select(*POSITION_COLUMNS)
    )


def fire_enrich(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: Day = ALL_DAYS,
    csv_dir: str | None = None,
) -> DataFrame:
    """Assign each landed detection to its containing county, falling back to the nearest one.

    Points on a border, in a lake or at sea use the nearest border at any distance; ties go to the
    smaller ID. Reads ``fire_landed``, or the daily CSV directories under ``csv_dir``. Overwrites each
    date's partition in ``enriched_fires``, even if the date has no rows, and returns the data read
    back after the write. ``day=None`` means yesterday in UTC.
    """
    run_date = resolve_day(day)
    output_root = output_folder(spark, out_dir)
    path = f"{output_root}/{ENRICHED_FIRES}"
    empty_days = set()
    if csv_dir:
        files = FireFiles(spark, csv_dir, run_date)
        write_report(
            files.rejected(), f"{output_root}/fire_enrich_quarantine", run_date
        )
        landed = files.rows(LANDED_FIRE_SCHEMA)
        if not run_date:
            empty_days = set(files.days) - set(
                landed.agg(collect_set("run_date")).first()[0]
            )
    else:
        landed = read_landed_rows(spark, data_dir)
        if run_date:
            landed = landed.filter(col("file_path").startswith(f"{run_date}/"))
    log.info("input schema: %s", landed.schema.simpleString())

    enriched = enriched_rows(data_dir, landed)
    if run_date:
        return replace_day(enriched, path, run_date)
    replace_partitions(enriched, path, ["run_date"])
    for empty_day in empty_days:
        replace_day(enriched.limit(0), path, empty_day)
    return read_with_schema_of(enriched, path)


def fire_fallback_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List landed positions not contained in any county, with the nearest county and its distance.

    A distance of zero means the point is on a border; a large distance suggests a bad coordinate.
    """
    positions = _read_landed_positions(spark, data_dir)
    distance = when(col("distance_deg") < TIE_TOLERANCE_DEGREES, 0.0).otherwise(
        col("distance_deg")
    )
    return (
        get_county_map(data_dir, positions)
        .uncontained(positions)
        .withColumn("distance_deg", distance)
    )


def fire_county_restate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reassign the stored fire history using current borders and count changes by old and new county.

    Overwrites ``restated_fires`` with the full table, in which only ``county_geoid`` changes.
    """
    stored = read_table(spark, data_dir, "fire_detections")
    restated = get_county_map(data_dir, stored).assign(
        stored.withColumnRenamed("county_geoid", "stored_geoid")
    )
    write_table(
        restated.select(*stored.columns),
        f"{output_folder(spark, out_dir)}/restated_fires",
        ["run_date"],
    )
    old_geoid = parse_county_id("stored_geoid")
    new_geoid = parse_county_id("county_geoid")
    return (
        restated.filter(~old_geoid.eqNullSafe(new_geoid))
        .groupBy(old_geoid.alias("old_geoid"), new_geoid.alias("new_geoid"))
        .agg(
            count("*").alias("n_rows"),
            F.min("run_date").alias("first_run_date"),
            F.max("run_date").alias("last_run_date"),
        )
    )


def approx_county_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the county of each distinct landed position. Points very near a border may match either side.

    Positions and borders are snapped to grids, so the geometry cost is bounded by the map extent,
    regardless of row count or border resolution. The assigned county is at most 0.01 degrees
    farther away than the exact match.
    """
    landed = _read_landed_positions(spark, data_dir)
    position_counts = (
        landed.dropna().groupBy(*POSITION_COLUMNS).agg(count("*").alias("n_rows"))
    )
    positions, county_map = run_concurrently(
        spark,
        lambda: materialize(position_counts, "positions"),
        lambda: get_county_map(data_dir, landed, BORDER_LATTICE),
    )
    snapped_columns = {
        "exact": struct(*POSITION_COLUMNS),
        **{name: snap_to_grid(name, POSITION_LATTICE) for name in POSITION_COLUMNS},
    }
    return county_map.assign(positions.withColumns(snapped_columns)).select(
        "exact.*", "county_geoid", "n_rows"
    )


def county_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping county pairs and count the landed detections in each overlap.

    The lookup assigns these detections to the smaller ID. ``overlap_deg2`` is the area in square degrees;
    ``share`` and ``other_share`` are its fraction of each county's area. A shared border is not an overlap.
    """
    pair_key = ["geoid", "other_geoid"]
    edges = explode_edges(
        get_valid_features(read_table(spark, data_dir, "county_shapes"))
    )
    strips = materialize(compute_overlap_areas(edges), "shared-ground")
    overlap_areas = strips.groupBy(*pair_key).agg(F.sum("area").alias("overlap_deg2"))
    county_areas = overlap_areas.filter("geoid = other_geoid").drop("other_geoid")
    detection_counts = count_points_in_overlaps(
        _read_landed_positions(spark, data_dir),
        strips.filter("geoid != other_geoid"),
        edges,
    )
    return (
        overlap_areas.filter(
            (col("geoid") != col("other_geoid"))
            & (col("overlap_deg2") > MIN_OVERLAP_AREA)
        )
        .join(county_areas.toDF("geoid", "area"), "geoid")
        .join(county_areas.toDF("other_geoid", "other_area"), "other_geoid")
        .join(detection_counts, pair_key, "left")
        .selectExpr(
            *pair_key,
            "overlap_deg2",
            "overlap_deg2 / area AS share",
            "overlap_deg2 / other_area AS other_share",
            "coalesce(n_rows, 0) AS n_rows",
        )
    )

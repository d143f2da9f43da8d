"""Cluster fires into events that span days and county borders.

An event is a connected component of fires, linked when their cells touch and they are at most two
days apart. Its key is the date and cell of its first fire.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    cos,
    count,
    count_distinct,
    count_if,
    greatest,
    hypot,
    least,
    lit,
    radians,
    try_divide,
    when,
)

from cindergrid.execution import run_concurrently
from cindergrid.functions.geometry import KM_PER_DEGREE
from cindergrid.operators.boxes import box_area_km2, union_boxes
from cindergrid.operators.events import (
    CELLS_PER_DEGREE,
    EVENT_KEY,
    event_key,
    with_events,
)
from cindergrid.operators.fires import (
    FIRE_DEDUP_KEY,
    get_valid_detections,
    get_gridded_fires,
    with_grid_cells,
)
from cindergrid.operators.hulls import compute_hull_areas
from cindergrid.operators.ignitions import find_ignitions
from cindergrid.operators.outlines import (
    build_geojson_rings,
    outline_steps,
    segment_length_km,
)
from cindergrid.plans.enrichment import get_county_map
from cindergrid.sources.scratch import materialize, output_folder, scratch_scope
from cindergrid.sources.sinks import publish_table, write_table
from cindergrid.sources.tables import read_table

# Pixel size at nadir, used as the default when a size is missing or not positive.
NOMINAL_PIXEL_KM = 0.375

# Burned areas that cross a county border are split at a resolution of about 50 m.
BORDER_PARTS_PER_DEGREE = 2048


def _read_gridded_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_gridded_fires(
        read_table(spark, data_dir, "fire_detections"), CELLS_PER_DEGREE
    )


def fire_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group fires into events and aggregate each event's date range, size, county count and radiative power.

    Also writes every fire with its event key to ``event_fires``.
    """
    path = f"{output_folder(spark, out_dir)}/event_fires"
    with scratch_scope(spark):
        fires = publish_table(
            with_events(_read_gridded_fires(spark, data_dir))
            .select(*event_key(), "*")
            .drop("event"),
            path,
        )
    return fires.groupBy(*EVENT_KEY).agg(
        F.max("date").alias("end_date"),
        count("*").alias("n_fires"),
        count_distinct("cell_x", "cell_y").alias("n_cells"),
        # The set of county IDs is small, and a second count_distinct would triple the shuffle size.
        F.size(collect_set("geoid")).cast("bigint").alias("n_counties"),
        F.sum("frp").alias("sum_frp"),
    )


def fire_ignitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where and when each new fire started, and when it merged into an older one.

    An ignition is a connected group of same-day fires with no link to an earlier fire, keyed like an event.
    ``merged_on`` is the first date it connects to a fire with a smaller key, and ``into_date``, ``into_x`` and
    ``into_y`` hold the smallest key as of that date. Ignitions that never merge are the events of ``fire_events``.
    """
    return find_ignitions(_read_gridded_fires(spark, data_dir)).select(
        *event_key("ignition"),
        "n_first_fires",
        "geoid",
        "merged_on",
        *event_key("into", ["into_date", "into_x", "into_y"]),
    )


def fire_event_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily growth per event: new cells, cumulative cells, convex hull area and reach.

    Lengths and areas are in cell units; reach is the maximum distance from the event's origin cell.
    """
    cell_days = (
        _read_gridded_fires(spark, data_dir)
        .groupBy("date", "cell_x", "cell_y")
        .agg(count("*").alias("n_fires"))
    )
    is_new = col("date") == F.min("date").over(
        Window.partitionBy("event", "cell_x", "cell_y")
    )
    cell_days = materialize(
        with_events(cell_days).withColumn("is_new", is_new), "event-cell-days"
    )

    distance = hypot(col("cell_x") - col("origin_x"), col("cell_y") - col("origin_y"))
    daily_stats = (
        cell_days.select("*", *event_key())
        .groupBy("event", "date")
        .agg(
            F.sum("n_fires").alias("n_fires"),
            count_if("is_new").alias("n_new_cells"),
            F.max(distance).alias("reach"),
        )
        .join(compute_hull_areas(cell_days.filter("is_new")), ["event", "date"], "left")
    )
    cumulative_window = (
        Window.partitionBy("event")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily_stats.select(
        *event_key(),
        "date",
        "n_fires",
        "n_new_cells",
        F.sum("n_new_cells").over(cumulative_window).alias("n_cells_so_far"),
        F.max("hull_cells").over(cumulative_window).alias("hull_cells"),
        F.max("reach").over(cumulative_window).alias("reach_cells"),
    )


def _build_footprints(detections: DataFrame) -> DataFrame:
    """Return each fire's pixel as a bounding box, ``scan`` km wide and ``track`` km high, with its date and cell."""
    size_columns = ["scan", "track"]
    valid_sizes = (when(col(name) > 0, col(name)) for name in size_columns)
    max_sizes = (
        F.max(size).alias(name) for size, name in zip(valid_sizes, size_columns)
    )
    fires = (
        get_valid_detections(detections, *size_columns)
        .groupBy(*FIRE_DEDUP_KEY)
        .agg(*max_sizes)
    )
    x, y = col("longitude"), col("latitude")
    half_width = col("scan") / (2 * KM_PER_DEGREE * cos(radians(y)))
    half_height = col("track") / (2 * KM_PER_DEGREE)
    return with_grid_cells(
        fires.fillna(NOMINAL_PIXEL_KM, size_columns), CELLS_PER_DEGREE
    ).select(
        "date",
        "cell_x",
        "cell_y",
        greatest(x - half_width, lit(-180.0)).alias("west"),
        greatest(y - half_height, lit(-90.0)).alias("south"),
        least(x + half_width, lit(180.0)).alias("east"),
        least(y + half_height, lit(90.0)).alias("north"),
    )


def fire_event_perimeters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build each event's perimeter from its pixel footprints, and split its burned area by county.

    Overlapping footprints are counted once. Counties use the current borders, and areas over water are assigned
    to the nearest county. ``burned_areas`` has one row per event and county, with that county's ``burned_km2``
    and ``share``, plus the event's total area and perimeter. ``event_outlines`` has every ring of every outline,
    including holes for unburned islands, as GeoJSON lines.
    """
    output_root = output_folder(spark, out_dir)
    detections = read_table(spark, data_dir, "fire_detections")

    def build_burned_geometry() -> tuple[DataFrame, DataFrame]:
        footprints = with_events(_build_footprints(detections))
        boxes = materialize(
            union_boxes(footprints, "event", detections.count()), "burned-ground"
        )
        return boxes, materialize(outline_steps(boxes, "event"), "outline-steps")

    def compute_burned_areas() -> DataFrame:
        return (
            county_map.assign_boxes(burned_boxes, BORDER_PARTS_PER_DEGREE)
            .groupBy("event", "county_geoid")
            .agg(F.sum(box_area_km2()).alias("burned_km2"))
            .withColumn(
                "event_km2", F.sum("burned_km2").over(Window.partitionBy("event"))
            )
            .withColumn("share", try_divide("burned_km2", "event_km2"))
            .join(
                segments.groupBy("event").agg(
                    F.sum(segment_length_km()).alias("perimeter_km")
                ),
                "event",
            )
            .select(
                *event_key(),
                "county_geoid",
                "burned_km2",
                "share",
                "event_km2",
                "perimeter_km",
            )
        )

    with scratch_scope(spark):
        (burned_boxes, segments), county_map = run_concurrently(
            spark, build_burned_geometry, lambda: get_county_map(data_dir, detections)
        )
        areas, _ = run_concurrently(
            spark,
            lambda: publish_table(
                compute_burned_areas(), f"{output_root}/burned_areas"
            ),
            lambda: write_table(
                build_geojson_rings(segments, "event")
                .select(*event_key(), "*")
                .drop("event"),
                f"{output_root}/event_outlines",
            ),
        )
    return areas

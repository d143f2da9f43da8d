"""Jobs that build the county list and border catalog used by all other jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_remove,
    col,
    count,
    count_if,
    lit,
    size,
    transform,
)

from cindergrid.functions.geometry import edge_length, signed_ring_area, ring_edges
from cindergrid.operators.counties import CountyList
from cindergrid.operators.shapes import (
    validate_features,
    explode_rings,
    find_shared_borders,
    get_valid_features,
)
from cindergrid.sources.gazetteer import write_county_list
from cindergrid.sources.scratch import output_folder
from cindergrid.sources.sinks import publish_table, write_table
from cindergrid.sources.tables import read_table

COUNTY_LIST = "county_list"


def read_county_list(spark: SparkSession, data_dir: str) -> CountyList:
    return CountyList.from_gazetteer(read_table(spark, data_dir, "gazetteer_lines"))


def county_list_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the counties of the contiguous states, in gazetteer order.

    IDs keep their leading zeros and coordinates are rounded to four decimal places. Overwrites
    ``county_list/json`` and ``county_list/csv``.
    """
    counties = read_county_list(spark, data_dir).rows
    write_county_list(counties, f"{output_folder(spark, out_dir)}/{COUNTY_LIST}")
    return counties


def county_shape_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each county's bounding box, perimeter and area in planar degrees.

    Features with the same ID form one county. Valid features are written to ``usable_shapes``; those
    missing an ID or vertices are written to ``skipped_shapes`` with a skip reason.
    """
    output_root = output_folder(spark, out_dir)
    shapes = read_table(spark, data_dir, "county_shapes")
    write_table(
        validate_features(shapes).filter("skip_reason IS NOT NULL"),
        f"{output_root}/skipped_shapes",
    )
    features = publish_table(get_valid_features(shapes), f"{output_root}/usable_shapes")

    ring = col("ring")
    edge_lengths = array_remove(transform(ring_edges(ring), edge_length), 0.0)
    return (
        explode_rings(features)
        .withColumn("lengths", edge_lengths)
        .groupBy("geoid")
        .agg(
            count_if(col("ring_no") == 0).alias("n_features"),
            count("*").alias("n_rings"),
            F.sum(size("lengths")).alias("n_edges"),
            *(F.min(array_min(ring[axis])).alias(f"{axis}_min") for axis in "xy"),
            *(F.max(array_max(ring[axis])).alias(f"{axis}_max") for axis in "xy"),
            F.sum(
                aggregate("lengths", lit(0.0), lambda acc, length: acc + length)
            ).alias("perimeter_deg"),
            F.sum(signed_ring_area(ring)).alias("area_deg2"),
        )
    )


def county_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find adjacent counties and the length of their shared border.

    Adjacent counties share at least one full edge; touching at a vertex or overlapping is not enough.
    Every pair appears in both directions.
    """
    return find_shared_borders(
        get_valid_features(read_table(spark, data_dir, "county_shapes"))
    )

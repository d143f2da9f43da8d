"""Validation, edge extraction, adjacency and polygon assembly for county border features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    explode,
    forall,
    get,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from cindergrid.functions.geometry import (
    EDGE_COLUMNS,
    edge_length,
    ray_crossing,
    signed_ring_area,
    ring_edges,
    upward,
)
from cindergrid.functions.parsing import non_empty


def validate_features(shapes: DataFrame) -> DataFrame:
    """Add each feature's ``geoid`` and a ``skip_reason``, which is null for valid features."""
    geoid = coalesce(non_empty(col("geoid_upper")), non_empty(col("geoid_lower")))
    has_vertices = coalesce(exists("rings", lambda ring: size(ring) > 0), lit(False))
    skip_reason = when(geoid.isNull(), "no_id").when(~has_vertices, "no_vertices")
    return shapes.withColumns({"geoid": geoid, "skip_reason": skip_reason})


def get_valid_features(shapes: DataFrame) -> DataFrame:
    """Return ``feature_id``, ``geoid``, ``county_name`` and ``rings`` for features with an ID and vertices."""
    valid_features = validate_features(shapes).filter(col("skip_reason").isNull())
    return valid_features.select("feature_id", "geoid", "county_name", "rings")


def explode_rings(features: DataFrame) -> DataFrame:
    return features.select(
        "feature_id", "geoid", posexplode("rings").alias("ring_no", "ring")
    )


def explode_edges(features: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive vertices, including zero-length edges."""
    ring_key = ["feature_id", "geoid", "ring_no"]
    edges = explode_rings(features).select(
        *ring_key, posexplode(ring_edges(col("ring"))).alias("edge_no", "edge")
    )
    return edges.select(*ring_key, "edge_no", "edge.*")


def has_length() -> Column:
    return (col("x1") != col("x2")) | (col("y1") != col("y2"))


def find_shared_borders(features: DataFrame) -> DataFrame:
    """Return county pairs, in both directions, that share edges with identical endpoints."""
    start = array("x1", "y1")
    end = array("x2", "y2")
    low = least(start, end)
    high = greatest(start, end)
    undirected_edge = [
        value.alias(name)
        for value, name in zip((low[0], low[1], high[0], high[1]), EDGE_COLUMNS)
    ]
    shared_edges = (
        explode_edges(features)
        .filter(has_length())
        .select("geoid", *undirected_edge)
        .groupBy(*EDGE_COLUMNS)
        .agg(collect_set("geoid").alias("sides"))
        .filter(size("sides") > 1)
    )
    return (
        shared_edges.select(
            edge_length(shared_edges).alias("length"),
            "sides",
            explode("sides").alias("geoid"),
        )
        .select(
            "length",
            "geoid",
            explode(array_remove("sides", col("geoid"))).alias("neighbor_geoid"),
        )
        .groupBy("geoid", "neighbor_geoid")
        .agg(count("*").alias("n_edges"), F.sum("length").alias("border_deg"))
    )


def neighbor_pairs(shapes: DataFrame) -> DataFrame:
    """Return ``geoid`` and ``neighbor_geoid`` as integers, matching the fire and weather join keys."""
    pairs = find_shared_borders(get_valid_features(shapes))
    return pairs.select(
        *(col(name).cast("bigint").alias(name) for name in ("geoid", "neighbor_geoid"))
    )


def neighbor_pairs_with_self(shapes: DataFrame) -> DataFrame:
    """Return ``neighbor_pairs`` plus a self-pair for every county."""
    counties = (
        get_valid_features(shapes)
        .select(col("geoid").cast("bigint").alias("geoid"))
        .distinct()
    )
    return neighbor_pairs(shapes).unionByName(
        counties.withColumn("neighbor_geoid", col("geoid"))
    )


def _encloses(outer: Column, hole: Column) -> Column:
    """Return whether a clockwise ring contains a counter-clockwise ring. Their boundaries may touch."""

    def is_inside(vertex: Column) -> Column:
        crossings = aggregate(
            outer["edges"],
            lit(0),
            lambda acc, edge: acc + ray_crossing(edge, vertex["x"], vertex["y"]),
        )
        return crossings % 2 == 1

    # Rings of the same feature never cross, so the first vertex not on the outer ring determines containment.
    null_boolean = lit(None).cast("boolean")
    first_vertex_inside = aggregate(
        hole["ring"], null_boolean, lambda acc, vertex: coalesce(acc, is_inside(vertex))
    )
    same_feature = outer["feature_id"] == hole["feature_id"]
    is_contained = when(same_feature, first_vertex_inside).otherwise(
        forall(hole["ring"], is_inside)
    )
    return (outer["area"] >= -hole["area"]) & coalesce(is_contained, lit(True))


def build_county_polygons(features: DataFrame) -> DataFrame:
    """Group each county's rings into ``polygons``, each an outer ring followed by its holes.

    A hole is assigned to the smallest enclosing outer ring, so a pond on an island in a lake belongs
    to the island. Returns one row per county, with ``n_polygons`` and ``n_holes``.
    """
    ring, rings = col("ring"), col("rings")
    edges = transform(ring_edges(ring), upward)
    ring_struct = struct(
        signed_ring_area(ring).alias("area"), "feature_id", "ring", edges.alias("edges")
    )
    counties = (
        explode_rings(features)
        .groupBy("geoid")
        .agg(sort_array(collect_list(ring_struct)).alias("rings"))
    )

    def find_outer_index(ring_info: Column, index: Column) -> Column:
        # Rings are sorted by area, so the first one that encloses a hole is the smallest.
        enclosing_indices = transform(
            rings,
            lambda outer, outer_index: when(_encloses(outer, ring_info), outer_index),
        )
        return coalesce(
            when(ring_info["area"] < 0, array_min(enclosing_indices)), index
        )

    def build_polygon(outer_index: Column) -> Column:
        holes = F.filter(
            rings,
            lambda _, index: (get("owners", index) == outer_index)
            & (index != outer_index),
        )
        return concat(array(get(rings, outer_index)), holes)["ring"]

    return counties.withColumn("owners", transform(rings, find_outer_index)).select(
        "geoid",
        size(F.filter(rings, lambda ring_info: ring_info["area"] > 0)).alias(
            "n_polygons"
        ),
        size(F.filter(rings, lambda ring_info: ring_info["area"] < 0)).alias("n_holes"),
        transform(array_distinct("owners"), build_polygon).alias("polygons"),
    )

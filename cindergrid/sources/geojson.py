"""Convert between GeoJSON features and rings of ``struct<x, y>`` vertices."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    flatten,
    from_json,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    reverse,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)

from cindergrid.functions.geometry import signed_ring_area

FEATURE_SCHEMA = (
    "properties map<string, string>, geometry struct<type: string, coordinates: string>"
)
COLLECTION_SCHEMA = f"{FEATURE_SCHEMA}, features array<struct<{FEATURE_SCHEMA}>>"
POLYGON_TYPE = "array<array<array<double>>>"


def read_county_shapes(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read Polygon and MultiPolygon features into the ``county_shapes`` schema.

    Expects one Feature or FeatureCollection per line, or one per file if ``multi_line`` is set. Winding
    order is normalized to clockwise for exterior rings and counter-clockwise for holes.
    """

    def to_vertices(positions: Column) -> Column:
        return transform(
            positions,
            lambda position: struct(position[0].alias("x"), position[1].alias("y")),
        )

    def orient_ring(ring: Column, index: Column) -> Column:
        return when((signed_ring_area(ring) > 0) == (index == 0), ring).otherwise(
            reverse(ring)
        )

    def to_rings(polygon: Column) -> Column:
        return transform(transform(polygon, to_vertices), orient_ring)

    documents = spark.read.schema(COLLECTION_SCHEMA).json(
        path, multiLine=multi_line, mode="FAILFAST"
    )
    features = documents.select(
        inline(coalesce("features", array(struct("properties", "geometry"))))
    )
    geometry_type = col("geometry.type")
    coordinates = col("geometry.coordinates")
    polygons = when(
        geometry_type == "Polygon", array(from_json(coordinates, POLYGON_TYPE))
    ).when(
        geometry_type == "MultiPolygon",
        from_json(coordinates, f"array<{POLYGON_TYPE}>"),
    )
    return features.select(
        monotonically_increasing_id().alias("feature_id"),
        col("properties")["GEOID"].alias("geoid_upper"),
        col("properties")["geoid"].alias("geoid_lower"),
        coalesce(col("properties")["NAME"], col("properties")["name"]).alias(
            "county_name"
        ),
        flatten(transform(polygons, to_rings)).alias("rings"),
    )


def feature_json(polygons: Column, **properties: Column) -> Column:
    """Serialize polygons as a MultiPolygon Feature. Rings are closed and reversed to match GeoJSON winding order."""

    def to_positions(ring: Column) -> Column:
        first = get(ring, 0)
        closed = when(first == try_element_at(ring, lit(-1)), ring).otherwise(
            array_append(ring, first)
        )
        return transform(
            reverse(closed), lambda vertex: array(vertex["x"], vertex["y"])
        )

    coordinates = transform(polygons, lambda polygon: transform(polygon, to_positions))
    feature = struct(
        lit("Feature").alias("type"),
        struct(*(value.alias(name) for name, value in properties.items())).alias(
            "properties"
        ),
        struct(
            lit("MultiPolygon").alias("type"), coordinates.alias("coordinates")
        ).alias("geometry"),
    )
    return to_json(feature, {"ignoreNullFields": "false"})

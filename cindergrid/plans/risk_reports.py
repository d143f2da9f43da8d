"""Rankings, summaries and maps of risk scores.

A county-day with several forecasts has several risk rows; its *score* is the maximum across them.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    lag,
    lit,
    max_by,
    min_by,
    percentile_approx,
    posexplode,
    row_number,
    struct,
    unix_date,
    when,
)

from cindergrid.functions.dates import month_start
from cindergrid.operators.components import connected_components_by_key
from cindergrid.operators.fires import parse_county_id
from cindergrid.operators.shapes import (
    build_county_polygons,
    neighbor_pairs,
    get_valid_features,
)
from cindergrid.operators.subtotals import compute_subtotals
from cindergrid.plans.risk import load_risk_scoring
from cindergrid.sources.geojson import feature_json
from cindergrid.sources.scratch import materialize, output_folder
from cindergrid.sources.sinks import publish_table, table_writer
from cindergrid.sources.tables import read_table

HIGH_RISK_THRESHOLD = 0.25
TOP_N_COUNTIES = 10
N_CLASSES = 5


def _read_high_risk_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        load_risk_scoring(spark, data_dir)
        .scores()
        .filter(col("score") >= HIGH_RISK_THRESHOLD)
    )


def risk_top_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-risk counties per day, with their rank on the previous day.

    Ties are broken by the smaller geoid. The previous rank is among all scored counties and may exceed ten.
    """
    scores = load_risk_scoring(spark, data_dir).scores(F.min("county").alias("county"))
    rank = row_number().over(Window.partitionBy("date").orderBy(desc("score"), "geoid"))
    county_window = Window.partitionBy("geoid").orderBy("date")
    previous_rank = when(
        lag("date").over(county_window) == date_sub("date", 1),
        lag("place").over(county_window),
    )
    return (
        scores.withColumn("place", rank)
        .select(
            "date",
            "place",
            "geoid",
            "county",
            "score",
            previous_rank.alias("previous_place"),
        )
        .filter(col("place") <= TOP_N_COUNTIES)
    )


def risk_state_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fire counts and scores by state and month, by state, and nationally.

    Each county-day counts once, regardless of how many forecasts it has.
    """
    county_days = load_risk_scoring(spark, data_dir).county_days(
        F.min("state").alias("state"), F.max("num_fires").alias("fires")
    )
    return compute_subtotals(
        county_days.withColumn("month_start", month_start("date")),
        {"state_month": ["state", "month_start"], "state": ["state"], "all": []},
        count("geoid").alias("n_county_days"),
        count("score").alias("n_scored"),
        coalesce(F.sum("fires"), lit(0)).alias("n_fires"),
        avg("score").alias("avg_score"),
        F.max("score").alias("max_score"),
    )


def risk_high_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each county's streaks of consecutive days scoring at least 0.25, with their length and peak."""
    # Gaps and islands: date minus row number is constant over consecutive days, so it identifies the streak.
    streak_id = unix_date("date") - row_number().over(
        Window.partitionBy("geoid").orderBy("date")
    )
    return (
        _read_high_risk_days(spark, data_dir)
        .withColumn("spell", streak_id)
        .groupBy("geoid", "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").cast("int").alias("n_days"),
            F.max("score").alias("peak_score"),
            min_by("date", struct(-col("score"), "date")).alias("peak_date"),
        )
        .drop("spell")
    )


def risk_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each day's adjacent high-risk counties into regions, identified by their smallest geoid."""
    high_risk_days = materialize(_read_high_risk_days(spark, data_dir), "high-days")
    neighbors = neighbor_pairs(read_table(spark, data_dir, "county_shapes")).filter(
        "geoid < neighbor_geoid"
    )
    edges = (
        high_risk_days.join(neighbors, "geoid")
        .join(
            high_risk_days.selectExpr("date", "geoid AS neighbor_geoid"),
            ["date", "neighbor_geoid"],
            "left_semi",
        )
        .selectExpr("date", "geoid AS a", "neighbor_geoid AS b")
    )
    # Each day's edges are a subset of the county adjacency graph, so they fit in one task at any data volume.
    regions = connected_components_by_key(edges, "date").withColumnRenamed(
        "node", "geoid"
    )
    region_window = Window.partitionBy("date", "region_geoid")
    return (
        high_risk_days.join(regions, ["date", "geoid"], "left")
        .select(
            "date",
            "geoid",
            "score",
            coalesce("component", "geoid").alias("region_geoid"),
        )
        .withColumns(
            {
                "n_counties": count("*").over(region_window),
                "peak_score": F.max("score").over(region_window),
            }
        )
    )


def risk_map_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each county's boundaries and latest score to ``risk_map`` as newline-delimited GeoJSON."""
    latest_scores = (
        load_risk_scoring(spark, data_dir)
        .scores()
        .groupBy(col("geoid").alias("county"))
        .agg(F.max("date").alias("score_date"), max_by("score", "date").alias("score"))
    )
    counties = build_county_polygons(
        get_valid_features(read_table(spark, data_dir, "county_shapes"))
    )
    properties = {name: col(name) for name in ("geoid", "score_date", "score")}
    layer = counties.join(
        latest_scores, parse_county_id("geoid") == col("county"), "left"
    ).select(
        *properties,
        "n_polygons",
        "n_holes",
        feature_json(col("polygons"), **properties).alias("geojson"),
    )
    layer = materialize(layer, "map-layer")
    table_writer(layer.select("geojson")).text(
        f"{output_folder(spark, out_dir)}/risk_map"
    )
    return layer


def approx_risk_classes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bin all scored risk rows into five classes by approximate quantile, for map legends.

    Equal scores share a class. The rows are written to ``classified_risk`` with their class.
    """
    scored = materialize(
        load_risk_scoring(spark, data_dir).table().filter("risk_index IS NOT NULL"),
        "scored-rows",
    )
    probabilities = [k / N_CLASSES for k in range(1, N_CLASSES)]
    quantiles, max_score = scored.agg(
        percentile_approx("risk_index", probabilities), F.max("risk_index")
    ).first()
    upper_bounds = [] if max_score is None else [*quantiles, max_score]

    risk_class = sum(
        ((col("risk_index") > bound).cast("int") for bound in upper_bounds), lit(1)
    )
    path = f"{output_folder(spark, out_dir)}/classified_risk"
    classified = publish_table(scored.withColumn("risk_class", risk_class), path)
    counts = (count_if(col("risk_class") == k + 1) for k in range(N_CLASSES))
    return (
        classified.agg(array(*counts).alias("counts"))
        .select(
            "counts",
            posexplode(lit(upper_bounds).cast("array<double>")).alias(
                "place", "upper_score"
            ),
        )
        .selectExpr("place + 1 AS risk_class", "upper_score", "counts[place] AS n_rows")
    )

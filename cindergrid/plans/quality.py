"""Data quality checks for the stored fire and weather tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lit,
    when,
)

from cindergrid.execution import run_concurrently
from cindergrid.functions.parsing import is_full_match
from cindergrid.operators.counties import get_tracked_counties
from cindergrid.operators.fires import (
    COUNTY_DAY_KEY,
    get_distinct_fires,
    aggregate_fires_by_county_day,
    parse_county_id,
    has_readings,
    is_confident,
)
from cindergrid.operators.shapes import get_valid_features
from cindergrid.schemas import MEASURES, WEATHER_SCHEMA
from cindergrid.sources.scratch import output_folder
from cindergrid.sources.sinks import publish_table, write_table
from cindergrid.sources.tables import read_table

# Violation predicate for each weather rule, in the order the reasons are reported.
WEATHER_RULES = {
    "no_date": "date IS NULL",
    "missing_measure": " OR ".join(f"{name} IS NULL" for name in MEASURES),
    "negative": "least(rain_sum_in, wind_speed_max_mph, wind_gusts_max_mph, sunshine_duration_s) < 0",
    "temp_order": "temp_min_f > temp_max_f",
    "gust_order": "wind_speed_max_mph > wind_gusts_max_mph",
}

# Referential integrity violations across the four tables that contain county IDs.
COUNTY_ISSUES = {
    "not_listed": "NOT is_listed AND (n_fires > 0 OR n_weather_days > 0)",
    "no_shape": "NOT has_shape AND (is_listed OR n_fires > 0)",
    "no_weather": "n_weather_days = 0 AND (is_listed OR n_fires > 0)",
}


def _violated_rules(rules: Mapping[str, str]) -> Column:
    """Return an array of the violated rules' names, in rule order."""
    return array_compact(
        array(*(when(F.expr(predicate), name) for name, predicate in rules.items()))
    )


def _read_listed_geoids(spark: SparkSession, data_dir: str) -> DataFrame:
    counties = get_tracked_counties(read_table(spark, data_dir, "gazetteer_lines"))
    return counties.filter(is_full_match(col("geoid"), r"\d+")).select(
        parse_county_id("geoid").alias("geoid")
    )


def fire_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day, the stored detections dropped by each filter upstream of the risk table.

    Each dropped row is attributed to the first filter it fails, so the six outcome counts sum to ``n_rows``.
    """
    stage = (
        when(is_confident() & has_readings(), "fire")
        .when(is_confident(), "incomplete")
        .otherwise("confidence")
    )
    detections = read_table(spark, data_dir, "fire_detections").withColumns(
        {"stage": stage, "geoid": parse_county_id(), "date": col("acq_date")}
    )
    # Only valid detections need deduplication; null keys let the other rows aggregate before the shuffle.
    dedup_cols = [
        when(col("stage") == "fire", col(name)).alias(name)
        for name in (
            "geoid",
            "bright_ti4",
            "confidence",
            "frp",
            "latitude",
            "longitude",
        )
    ]
    stage_counts = (
        detections.groupBy("date", "stage", *dedup_cols)
        .count()
        .groupBy(*COUNTY_DAY_KEY, "stage")
        .agg(
            F.sum("count").alias("copies"),
            count_if(col("stage") == "fire").alias("fires"),
        )
    )
    weather_keys = (
        read_table(spark, data_dir, "county_weather")
        .select(*COUNTY_DAY_KEY, lit(True).alias("covered"))
        .distinct()
    )
    count_exprs = {
        "n_rows": "copies",
        "n_confidence": "if(stage = 'confidence', copies, 0)",
        "n_incomplete": "if(stage = 'incomplete', copies, 0)",
        "n_repeated": "if(stage = 'fire', copies - fires, 0)",
        "n_no_county": "if(geoid IS NULL, fires, 0)",
        "n_no_weather": "if(geoid IS NOT NULL AND covered IS NULL, fires, 0)",
        "n_counted": "if(covered, fires, 0)",
    }
    totals = (F.sum(F.expr(expr)).alias(name) for name, expr in count_exprs.items())
    return (
        stage_counts.join(weather_keys, COUNTY_DAY_KEY, "left")
        .groupBy("date")
        .agg(*totals)
    )


def fire_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of days from acquisition to first arrival for each satellite's detections.

    ``share_arrived`` is cumulative and shows how long to wait for late data before treating a day as complete.
    """
    lags = (
        read_table(spark, data_dir, "fire_detections")
        .filter("acq_date IS NOT NULL")
        .groupBy("satellite", "acq_date", "acq_time", "latitude", "longitude")
        .agg(datediff(F.min("run_date"), "acq_date").alias("lag_days"))
        .groupBy("satellite", "lag_days")
        .agg(count("*").alias("n_sightings"))
    )
    satellite_window = Window.partitionBy("satellite")
    cumulative_count = F.sum("n_sightings").over(satellite_window.orderBy("lag_days"))
    return lags.withColumn(
        "share_arrived", cumulative_count / F.sum("n_sightings").over(satellite_window)
    )


def weather_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine incomplete or physically impossible weather rows, with their failure reasons.

    A single bad value can distort the normalization of every score. Deduplicated valid rows overwrite
    ``clean_weather``; invalid rows overwrite ``weather_quarantine`` and are returned.
    """
    out = output_folder(spark, out_dir)
    weather = read_table(spark, data_dir, "county_weather")
    is_invalid = F.expr(" OR ".join(WEATHER_RULES.values())).eqNullSafe(True)
    reasons = _violated_rules(WEATHER_RULES)
    invalid_weather = (
        weather.filter(is_invalid)
        .groupBy(*WEATHER_SCHEMA)
        .agg(count("*").alias("n_copies"))
    )
    quarantined, _ = run_concurrently(
        spark,
        lambda: publish_table(
            invalid_weather.select(
                *WEATHER_SCHEMA, reasons.alias("reasons"), "n_copies"
            ),
            f"{out}/weather_quarantine",
        ),
        lambda: write_table(
            weather.filter(~is_invalid).distinct(), f"{out}/clean_weather"
        ),
    )
    return quarantined


def weather_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive days without weather for each tracked county, within the table's date range."""
    weather = (
        read_table(spark, data_dir, "county_weather")
        .select(*COUNTY_DAY_KEY)
        .filter("date IS NOT NULL")
    )
    counties = _read_listed_geoids(spark, data_dir)
    # Add a sentinel date just outside each end of the range so lag() also finds leading and trailing gaps.
    sentinel_dates = weather.agg(
        array(date_sub(F.min("date"), 1), date_add(F.max("date"), 1))
    ).scalar()
    sentinel_rows = counties.withColumn("ends", sentinel_dates).select(
        "geoid", explode("ends").alias("date")
    )
    covered_days = (
        weather.join(counties, "geoid", "left_semi")
        .unionByName(sentinel_rows)
        .distinct()
    )
    previous_date = lag("date").over(Window.partitionBy("geoid").orderBy("date"))
    return covered_days.select(
        "geoid",
        date_add(previous_date, 1).alias("gap_start"),
        date_sub("date", 1).alias("gap_end"),
        (datediff("date", previous_date) - 1).alias("n_days"),
    ).filter("n_days > 0")


def weather_forecast_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List county-days with conflicting weather rows, which produce duplicate keys in the risk table.

    ``n_forecasts`` is 1 where only names or coordinates differ.
    """
    spreads = {
        "temp_max_spread": "temp_max_f",
        "gust_spread": "wind_gusts_max_mph",
        "rain_spread": "rain_sum_in",
    }
    return (
        read_table(spark, data_dir, "county_weather")
        .filter("date IS NOT NULL")
        .groupBy(*WEATHER_SCHEMA)
        .count()
        .groupBy(*COUNTY_DAY_KEY, *MEASURES)
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_versions"))
        .groupBy(*COUNTY_DAY_KEY)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_versions").alias("n_versions"),
            count("*").alias("n_forecasts"),
            *(
                (F.max(measure) - F.min(measure)).alias(name)
                for name, measure in spreads.items()
            ),
        )
        .filter("n_versions > 1")
    )


def county_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile county IDs across the county list, boundaries, weather and fire detections.

    These sources have different publishers and vintages. A county without a shape is never assigned a fire,
    and one without weather has all its fires dropped: ``n_lost_fires`` counts fires on days without
    weather. Returns one row per county ID found in any source, with its ``issues``.
    """
    shapes = get_valid_features(read_table(spark, data_dir, "county_shapes"))
    weather = read_table(spark, data_dir, "county_weather")
    fire_days = aggregate_fires_by_county_day(
        get_distinct_fires(read_table(spark, data_dir, "fire_detections"))
    )
    county_refs = fire_days.select(*COUNTY_DAY_KEY, "num_fires")
    for source in (
        _read_listed_geoids(spark, data_dir).withColumn("listed", lit(True)),
        shapes.select(
            parse_county_id("geoid").alias("geoid"), lit(True).alias("drawn")
        ),
        weather.select(*COUNTY_DAY_KEY, col("date").isNotNull().alias("forecast")),
    ):
        county_refs = county_refs.unionByName(source, allowMissingColumns=True)
    return (
        county_refs.filter("geoid IS NOT NULL")
        .fillna({"num_fires": 0, "listed": False, "drawn": False, "forecast": False})
        .groupBy(*COUNTY_DAY_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("listed", "drawn", "forecast", "num_fires")
            )
        )
        .groupBy("geoid")
        .agg(
            F.max("listed").alias("is_listed"),
            F.max("drawn").alias("has_shape"),
            count_if("forecast").alias("n_weather_days"),
            F.sum("num_fires").alias("n_fires"),
            F.sum(F.expr("if(forecast, 0, num_fires)")).alias("n_lost_fires"),
        )
        .withColumn("issues", _violated_rules(COUNTY_ISSUES))
    )

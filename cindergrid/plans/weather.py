"""Fire weather metrics: dryness, anomalies, and estimates where no forecast exists.

Multiple forecasts for one county-day are aggregated by taking the maximum of each measure.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    col,
    count,
    datediff,
    last,
    month,
    stddev_samp,
    try_divide,
    unix_date,
    when,
)

from cindergrid.operators.drought import drought_index
from cindergrid.operators.fires import (
    COUNTY_DAY_KEY,
    get_distinct_fires,
    aggregate_fires_by_county_day,
    get_valid_detections,
)
from cindergrid.operators.interpolation import interpolate
from cindergrid.operators.shapes import neighbor_pairs
from cindergrid.operators.wavefront import fill_from_neighbors
from cindergrid.operators.weather import complete_county_days, county_days
from cindergrid.plans.risk import read_history
from cindergrid.schemas import MEASURES
from cindergrid.sources.tables import read_table

# Minimum daily rainfall, in inches, that ends a dry spell.
WET_DAY_INCHES = 0.1


def _read_county_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return county_days(read_table(spark, data_dir, "county_weather"))


def weather_dryness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's days since the last wet day, rolling 7- and 30-day rainfall, and 7-day max temperature.

    Window frames are ranges of calendar days, so missing days never extend them.
    """
    county_window = Window.partitionBy("geoid").orderBy("day")
    window_7d = county_window.rangeBetween(-6, 0)
    window_30d = county_window.rangeBetween(-29, 0)
    last_rain_date = F.max(
        when(col("rain_sum_in") >= WET_DAY_INCHES, col("date"))
    ).over(county_window)
    return (
        _read_county_days(spark, data_dir)
        .withColumn("day", unix_date("date"))
        .select(
            *COUNTY_DAY_KEY,
            datediff("date", last_rain_date).alias("days_since_rain"),
            F.round(F.sum("rain_sum_in").over(window_7d), 6).alias("rain_7d"),
            F.round(F.sum("rain_sum_in").over(window_30d), 6).alias("rain_30d"),
            F.max("temp_max_f").over(window_7d).alias("temp_max_7d"),
            count("rain_sum_in").over(window_30d).cast("int").alias("n_days_30d"),
        )
    )


def weather_drought_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's daily Keetch-Byram drought index, from 0 (saturated soil) to 800 (extreme drought).

    Unlike the single-day risk score, the index accumulates heat and rainfall over all prior days. A county starts
    saturated on its first date, so the first months are biased low. Its annual rainfall comes from
    ``county_rain_normals``, falling back to its history to date; later days never change an earlier index.
    Missing days and values neither add nor remove soil moisture.
    """
    return drought_index(
        _read_county_days(spark, data_dir),
        read_table(spark, data_dir, "county_rain_normals"),
    )


def weather_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily temperature and gust anomalies relative to the same county and calendar month across all years."""
    baseline_window = Window.partitionBy("geoid", "month")

    def z_score(measure: str) -> Column:
        has_variance = F.min(measure).over(baseline_window) < F.max(measure).over(
            baseline_window
        )
        z = try_divide(
            col(measure) - avg(measure).over(baseline_window),
            stddev_samp(measure).over(baseline_window),
        )
        return when(has_variance, F.round(z, 4))

    cumulative_count = count("temp_max_f").over(baseline_window.orderBy("temp_max_f"))
    percentile = try_divide(cumulative_count, count("temp_max_f").over(baseline_window))
    return (
        _read_county_days(spark, data_dir)
        .withColumn("month", month("date"))
        .select(
            *COUNTY_DAY_KEY,
            z_score("temp_max_f").alias("temp_z"),
            z_score("wind_gusts_max_mph").alias("gust_z"),
            when(col("temp_max_f").isNotNull(), percentile).alias("temp_percentile"),
        )
    )


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing weather with the mean of neighboring counties, from the edge of each gap inward.

    Returns only the imputed values. ``fill_round`` is the number of county hops to the nearest observed
    value, so it indicates how reliable the estimate is.
    """
    neighbors = neighbor_pairs(read_table(spark, data_dir, "county_shapes"))
    filled = fill_from_neighbors(
        _read_county_days(spark, data_dir), neighbors, MEASURES, "mean"
    )
    stack_args = ", ".join(f"'{name}', {name}, {name}_step" for name in MEASURES)
    unpivot_expr = (
        f"stack({len(MEASURES)}, {stack_args}) AS (measure, filled_value, fill_round)"
    )
    return filled.selectExpr(*COUNTY_DAY_KEY, unpivot_expr).filter("fill_round > 0")


def fire_weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each county-day with fires to the county's latest complete weather on or before that day.

    The risk table drops fires on days whose weather download failed; this keeps them and reports
    the age of the fallback weather.
    """
    weather, detections = read_history(spark, data_dir)
    measures = ["temp_max_f", "wind_gusts_max_mph", "rain_sum_in"]
    complete_weather = complete_county_days(weather, measures).withColumn(
        "weather_date", col("date")
    )
    fire_days = (
        aggregate_fires_by_county_day(get_distinct_fires(detections))
        .filter("geoid IS NOT NULL")
        .select(*COUNTY_DAY_KEY, "num_fires")
    )

    # Forward-fill over each county's weather and fire rows; weather sorts before fires on the same date.
    county_window = Window.partitionBy("geoid").orderBy(
        "date", asc_nulls_first("num_fires")
    )
    forward_filled = {
        name: last(name, ignorenulls=True).over(county_window)
        for name in ("weather_date", *measures)
    }
    return (
        fire_days.unionByName(complete_weather, allowMissingColumns=True)
        .withColumns(forward_filled)
        .filter("num_fires IS NOT NULL")
        .withColumn("age_days", datediff("date", "weather_date"))
        .select(*COUNTY_DAY_KEY, "num_fires", "weather_date", "age_days", *measures)
    )


def fire_site_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate temperature and gusts at each fire location from that day's three nearest forecasts."""
    weather, detections = read_history(spark, data_dir)
    measures = ["temp_max_f", "wind_gusts_max_mph"]
    fire_locations = (
        get_valid_detections(detections)
        .select("date", "latitude", "longitude")
        .dropna()
        .distinct()
    )
    return interpolate(
        fire_locations,
        complete_county_days(weather, ["lat", "lon", *measures]),
        measures,
    )

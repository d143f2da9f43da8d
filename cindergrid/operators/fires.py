"""Filter and deduplicate satellite detections into fires, and aggregate them by county and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    date_sub,
    lit,
    raise_error,
    when,
)

from cindergrid.functions.geometry import grid_cell

# Accepted confidence codes (case-sensitive).
CONFIDENT_CODES = ("H", "h", "M", "n")

# Detections that match on these columns are duplicates, regardless of satellite, time or source file.
FIRE_DEDUP_KEY = (
    "geoid",
    "date",
    "bright_ti4",
    "confidence",
    "frp",
    "latitude",
    "longitude",
)

COUNTY_DAY_KEY = ["geoid", "date"]


def is_confident() -> Column:
    return col("confidence").isin(*CONFIDENT_CODES)


def has_readings() -> Column:
    return (
        col("bright_ti4").isNotNull()
        & col("frp").isNotNull()
        & col("acq_date").isNotNull()
    )


def parse_county_id(col_name: str = "county_geoid") -> Column:
    """Parse a county id as an integer, so that ids match with or without a leading zero."""
    return col(col_name).try_cast("bigint")


def get_valid_detections(detections: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``FIRE_DEDUP_KEY`` and ``extra_cols`` from confident, complete detections, keeping duplicates.

    A non-integer county id fails the job, since the fire would otherwise be silently dropped from its county.
    """
    is_valid = is_confident() & has_readings()
    has_malformed_id = (
        parse_county_id().isNull() & col("county_geoid").isNotNull() & is_valid
    )
    parse_error = raise_error(
        concat(lit("county id is not an integer: "), "county_geoid")
    )
    return (
        detections.filter(is_valid)
        .withColumns(
            {
                "geoid": when(has_malformed_id, parse_error).otherwise(
                    parse_county_id()
                ),
                "date": col("acq_date"),
            }
        )
        .select(*FIRE_DEDUP_KEY, *extra_cols)
    )


def get_distinct_fires(detections: DataFrame) -> DataFrame:
    """Deduplicate valid detections to one row per fire. Shuffling on all columns avoids skew by county."""
    return get_valid_detections(detections).distinct()


def get_gridded_fires(detections: DataFrame, cells_per_degree: int) -> DataFrame:
    """Return the distinct fires that have coordinates, with their ``cell_x`` and ``cell_y``."""
    return with_grid_cells(get_distinct_fires(detections), cells_per_degree)


def with_grid_cells(fires: DataFrame, cells_per_degree: int) -> DataFrame:
    """Drop rows with null coordinates and add ``cell_x`` and ``cell_y``."""
    return fires.filter(
        col("latitude").isNotNull() & col("longitude").isNotNull()
    ).withColumns(
        {
            "cell_x": grid_cell("longitude", cells_per_degree).cast("int"),
            "cell_y": grid_cell("latitude", cells_per_degree).cast("int"),
        }
    )


def aggregate_fires_by_county_day(fires: DataFrame) -> DataFrame:
    """Compute fire count, mean brightness and mean radiative power per county and date, including null counties."""
    return fires.groupBy(*COUNTY_DAY_KEY).agg(
        count("*").alias("num_fires"),
        avg("bright_ti4").alias("avg_bright"),
        avg("frp").alias("avg_frp"),
    )


def last_fire_date(fire_days: DataFrame) -> Column:
    """Return the latest fire date as a scalar subquery. Later dates are unobserved rather than fire-free."""
    return fire_days.agg(F.max("date")).scalar()


def with_next_day_fires(county_days: DataFrame, fire_days: DataFrame) -> DataFrame:
    """Keep the rows whose next day is observed, and add that day's fire count as ``next_fires``."""
    next_day_counts = fire_days.select(
        "geoid", date_sub("date", 1).alias("date"), col("num_fires").alias("next_fires")
    )
    observed = county_days.filter(col("date") < last_fire_date(fire_days))
    return observed.join(next_day_counts, COUNTY_DAY_KEY, "left").fillna(
        {"next_fires": 0}
    )

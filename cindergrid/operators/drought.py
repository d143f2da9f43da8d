"""The Keetch-Byram Drought Index (KBDI, 1968), with the correction by Alexander (1990)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    datediff,
    element_at,
    exp,
    expr,
    greatest,
    inline,
    lag,
    least,
    lit,
    size,
    sort_array,
    struct,
)

# The index is the soil moisture deficit in hundredths of an inch: 0 is saturated, this value is completely dry.
SOIL_CAPACITY = 800.0

# Rainfall intercepted by the canopy at the start of each wet spell, which never reaches the soil.
INTERCEPTED_INCHES = 0.2

DAYS_PER_YEAR = 365.25


def _drying_rate(annual_rain_in: Column) -> Column:
    """Return the fraction of remaining soil moisture lost in a day; 0 if the temperature is low or null."""
    rate = (
        (0.968 * exp(0.0486 * col("temp_max_f")) - 8.30)
        / (1 + 10.88 * exp(-0.0441 * annual_rain_in))
        / 1000
    )
    return least(greatest(rate, lit(0.0)), lit(1.0))


def _append_next_day_index(history: Column, day: Column) -> Column:
    deficit_after_rain = greatest(
        element_at(history, -1) - 100 * day["soaked_in"], lit(0.0)
    )
    return concat(
        history,
        array(deficit_after_rain + (SOIL_CAPACITY - deficit_after_rain) * day["rate"]),
    )


def drought_index(county_days: DataFrame, normals: DataFrame) -> DataFrame:
    """Compute each county-day's ``drought_index`` from the previous day's value, with no lookahead.

    Annual rainfall is the county's ``annual_rain_in`` in ``normals`` if positive, otherwise its annualized
    running mean. Each county's history is collected into one row, whose size is bounded by the number of days.
    """
    county_window = Window.partitionBy("geoid").orderBy("date")
    rain = expr("if(rain_sum_in < 0, 0, rain_sum_in)")
    rain_or_zero = coalesce(rain, lit(0.0))
    continues_spell = (rain_or_zero > 0) & (
        datediff("date", lag("date").over(county_window)) == 1
    )
    days = (
        county_days.join(normals.filter("annual_rain_in > 0"), "geoid", "left")
        .withColumn(
            "rate",
            _drying_rate(
                coalesce(
                    "annual_rain_in",
                    DAYS_PER_YEAR * avg(rain).over(county_window),
                    lit(0.0),
                )
            ),
        )
        .withColumn("starts_spell", ~continues_spell)
        .withColumn("spell", count_if("starts_spell").over(county_window))
    )
    spell_rain = F.sum(rain_or_zero).over(
        Window.partitionBy("geoid", "spell").orderBy("date")
    )
    days = days.withColumn(
        "soaked_in",
        least(rain_or_zero, greatest(spell_rain - INTERCEPTED_INCHES, lit(0.0))),
    )
    counties = days.groupBy("geoid").agg(
        sort_array(collect_list(struct("date", "soaked_in", "rate"))).alias("days")
    )
    index_values = F.slice(
        aggregate("days", array(lit(0.0)), _append_next_day_index), 2, size("days")
    )
    return counties.select(
        "geoid",
        inline(arrays_zip("days.date", index_values)).alias("date", "drought_index"),
    )

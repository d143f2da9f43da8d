"""Views of the append-only weather table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cindergrid.schemas import MEASURES


def county_days(weather: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Return the maximum of each column per county and date.

    The latest forecast cannot be identified, so the aggregation must be insensitive to row order
    and duplicates. The row count is bounded by the number of counties times the number of dates.
    """
    dated_weather = weather.filter(col("date").isNotNull())
    return dated_weather.groupBy("geoid", "date").agg(
        *(F.max(name).alias(name) for name in columns)
    )


def complete_county_days(
    weather: DataFrame, columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Return the county-days with no nulls in ``columns``."""
    return county_days(weather, columns).dropna(subset=list(columns))

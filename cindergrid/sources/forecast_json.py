"""Build forecast API requests and parse their JSON responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from cindergrid.execution import with_columns_no_pushdown
from cindergrid.functions.dates import FORECAST_ZONE
from cindergrid.functions.parsing import to_date

# Maps each measure to its forecast API field name.
DAILY_FIELDS = {
    "temp_max_f": "temperature_2m_max",
    "temp_min_f": "temperature_2m_min",
    "rain_sum_in": "rain_sum",
    "wind_speed_max_mph": "wind_speed_10m_max",
    "wind_gusts_max_mph": "wind_gusts_10m_max",
    "sunshine_duration_s": "sunshine_duration",
}

# Forecast horizon and units sent with every request.
REQUEST_SETTINGS = {
    "forecast_days": 1,
    "temperature_unit": "fahrenheit",
    "wind_speed_unit": "mph",
    "precipitation_unit": "inch",
}

DAILY_TYPE = ", ".join(
    [
        "time: array<string>",
        *(f"{name}: array<double>" for name in DAILY_FIELDS.values()),
    ]
)
POSITION_FIELDS = "latitude: double, longitude: double"
WEATHER_FIELDS = f"daily: struct<{DAILY_TYPE}>"
ALL_FIELDS = f"{POSITION_FIELDS}, {WEATHER_FIELDS}"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def request_body(latitudes_col: str, longitudes_col: str) -> Column:
    """Build the request body for one batch of coordinates as a struct."""
    return struct(
        col(latitudes_col).alias("latitude"),
        col(longitudes_col).alias("longitude"),
        lit(list(DAILY_FIELDS.values())).alias("daily"),
        *(lit(value).alias(name) for name, value in REQUEST_SETTINGS.items()),
        array_repeat(lit(FORECAST_ZONE), size(latitudes_col)).alias("timezone"),
    )


def parse_responses(responses: DataFrame, fields: str = WEATHER_FIELDS) -> DataFrame:
    """Parse each response into ``elements``, one per county with the given fields, or set ``problem`` on failure.

    A top-level object is a single-county response. Spark's parser stops after the first JSON value, so the body
    is wrapped in an array with its own hash appended as a sentinel. Trailing text stops the sentinel from parsing.
    """
    is_object = col("body").rlike(r"\A\s*\{")
    as_array = when(is_object, concat(lit("["), "body", lit("]"))).otherwise(
        col("body")
    )
    is_http_ok = coalesce(col("http_status") < 400, lit(False))
    sentinel = xxhash64("body")
    wrapped = concat(
        lit("["), as_array, lit(',[{"seal":'), sentinel.cast("string"), lit("}]]")
    )
    parsed = from_json(
        when(is_http_ok, wrapped),
        f"array<array<struct<{fields}, seal: bigint>>>",
        STRICT_JSON,
    )

    payload = get("parsed", 0)
    trailer = get(get("parsed", 1), 0)
    is_well_formed = (trailer["seal"] == sentinel) & (~is_object | (size(payload) == 1))
    return (
        with_columns_no_pushdown(responses, {"parsed": parsed})
        .withColumn("elements", when(is_well_formed, payload))
        .withColumn(
            "problem",
            when(~is_http_ok, "failed").when(col("elements").isNull(), "malformed"),
        )
        .drop("parsed")
    )


def first_day_columns(element: Column) -> list[Column]:
    """Return ``date`` and the six measures for an element's first day. Missing or empty arrays yield null."""
    daily = element["daily"]
    measures = [
        get(daily[field], 0).alias(name) for name, field in DAILY_FIELDS.items()
    ]
    return [to_date(get(daily["time"], 0)).alias("date"), *measures]

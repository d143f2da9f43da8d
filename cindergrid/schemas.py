"""Column names and types of the input tables."""

from collections.abc import Mapping

MEASURES = (
    "temp_max_f",
    "temp_min_f",
    "rain_sum_in",
    "wind_speed_max_mph",
    "wind_gusts_max_mph",
    "sunshine_duration_s",
)

COUNTY_SCHEMA = {
    "geoid": "string",
    "name": "string",
    "state": "string",
    "lat": "double",
    "lon": "double",
}

WEATHER_SCHEMA = {
    "geoid": "bigint",
    "county": "string",
    "state": "string",
    "lat": "double",
    "lon": "double",
    "date": "date",
    **dict.fromkeys(MEASURES, "double"),
}

FIRE_SCHEMA = {
    "latitude": "double",
    "longitude": "double",
    "bright_ti4": "double",
    "scan": "double",
    "track": "double",
    "acq_date": "date",
    "acq_time": "int",
    "satellite": "string",
    "instrument": "string",
    "confidence": "string",
    "version": "string",
    "bright_ti5": "double",
    "frp": "double",
    "daynight": "string",
}

# Landed rows keep their coordinates as the raw strings from the source file.
LANDED_FIRE_SCHEMA = {**FIRE_SCHEMA, "latitude": "string", "longitude": "string"}

TABLE_SCHEMAS = {
    "gazetteer_lines": {"line_no": "bigint", "line_text": "string"},
    "county_shapes": {
        "feature_id": "bigint",
        "geoid_upper": "string",
        "geoid_lower": "string",
        "county_name": "string",
        "rings": "array<array<struct<x: double, y: double>>>",
    },
    "ingest_runs": {
        "run_id": "bigint",
        "job": "string",
        "started_at": "timestamp_ntz",
        "date_arg": "string",
        "store_ok": "boolean",
    },
    "fire_fetches": {
        "fetch_id": "bigint",
        "run_id": "bigint",
        "source": "string",
        "http_status": "int",
        "error_text": "string",
        "store_ok": "boolean",
        "body": "string",
    },
    "forecast_responses": {
        "response_id": "bigint",
        "run_id": "bigint",
        "batch_no": "int",
        "http_status": "int",
        "error_text": "string",
        "body": "string",
    },
    "bucket_events": {
        "event_id": "bigint",
        "event_time": "timestamp_ntz",
        "bucket_name": "string",
        "object_name": "string",
        "body": "string",
    },
    "fire_landed": {"file_path": "string", **LANDED_FIRE_SCHEMA},
    "fire_detections": {"run_date": "date", **FIRE_SCHEMA, "county_geoid": "string"},
    "county_weather": WEATHER_SCHEMA,
    "county_rain_normals": {"geoid": "bigint", "annual_rain_in": "double"},
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())

"""Test helpers for building small input tables and comparing results."""

import csv
import datetime as dt
import io
import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from cindergrid.schemas import FIRE_SCHEMA, TABLE_SCHEMAS, WEATHER_SCHEMA
from cindergrid.settings import (
    BROADCAST_BYTES,
    CELL_POINTS,
    SMALL_INPUT_BYTES,
    TASK_ROWS,
)
from cindergrid.sources.forecast_json import DAILY_FIELDS

VERTEX = pa.struct({"x": pa.float64(), "y": pa.float64()})
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    TABLE_SCHEMAS["county_shapes"]["rings"]: pa.list_(pa.list_(VERTEX)),
}

# Thresholds low enough to exercise the large-input code paths with only a few rows.
LARGE_INPUT_CONF = {
    BROADCAST_BYTES.key: 0,
    SMALL_INPUT_BYTES.key: 0,
    TASK_ROWS.key: 20,
    CELL_POINTS.key: 50,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

GAZETTEER_HEADER = "USPS\t GEOID\tNAME\tINTPTLAT\tINTPTLONG    "


class Tables:
    """A data directory with one subdirectory per table. Each ``add`` appends one Parquet file."""

    def __init__(self, root: Path):
        self.root, self.dir = root, str(root)
        for name in TABLE_SCHEMAS:
            (root / f"{name}.parquet").mkdir(parents=True)

    def add(self, name: str, rows: Iterable[dict] | pa.Table) -> "Tables":
        table_dir = self.root / f"{name}.parquet"
        table = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
        # Write, then rename atomically, so a running stream never reads a partial file.
        pq.write_table(table, self.root / "next")
        (self.root / "next").rename(
            table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet"
        )
        return self

    def rewrite(self, name: str, file_index: int, rows: Iterable[dict]) -> "Tables":
        """Overwrite a file written by an earlier ``add``, keeping its name."""
        pq.write_table(
            make_arrow_table(name, rows),
            self.root / f"{name}.parquet" / f"part-{file_index:04}.parquet",
        )
        return self

    def spoil(self, name: str, file_index: int) -> "Tables":
        """Corrupt a file, preserving its size and timestamps, to verify that it is never read."""
        spoil(self.root / f"{name}.parquet" / f"part-{file_index:04}.parquet")
        return self


def spoil(file: Path) -> None:
    original_stat = file.stat()
    file.write_bytes(bytes(original_stat.st_size))
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def stop(*_args, **_options):
    """Raise an error to simulate a job failure in any patched step."""
    raise RuntimeError("stopped on purpose")


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema(
            {
                column: ARROW_TYPES[dtype]
                for column, dtype in TABLE_SCHEMAS[name].items()
            }
        ),
    )


def make_date(day_number: int) -> dt.date:
    """Return the date for a day number, where day 1 is 2025-06-01."""
    return dt.date(2025, 5, 31) + dt.timedelta(days=day_number)


def make_timestamp(day_number: int, hour: int = 6, minute: int = 0) -> dt.datetime:
    return dt.datetime.combine(make_date(day_number), dt.time(hour, minute))


def make_detection(**overrides) -> dict:
    defaults = {
        "run_date": make_date(1),
        "latitude": 40.0,
        "longitude": -100.0,
        "bright_ti4": 330.0,
        "scan": 0.5,
        "track": 0.4,
        "acq_date": make_date(1),
        "acq_time": 1200,
        "satellite": "N",
        "instrument": "VIIRS",
        "confidence": "n",
        "version": "2",
        "bright_ti5": 290.0,
        "frp": 5.0,
        "daynight": "D",
        "county_geoid": "01001",
    }
    return defaults | overrides


def make_landed_detection(x, y, landing_day: int = 1, **overrides) -> dict:
    position = {
        name: None if value is None else str(value)
        for name, value in (("longitude", x), ("latitude", y))
    }
    return (
        make_detection(file_path=f"{make_date(landing_day)}/SAT-raw.csv", **position)
        | overrides
    )


def make_forecast(**overrides) -> dict:
    defaults = {
        "geoid": 1001,
        "county": "Alder County",
        "state": "AA",
        "lat": 40.0,
        "lon": -100.0,
        "date": make_date(1),
        "temp_max_f": 80.0,
        "temp_min_f": 50.0,
        "rain_sum_in": 0.0,
        "wind_speed_max_mph": 10.0,
        "wind_gusts_max_mph": 20.0,
        "sunshine_duration_s": 30000.0,
    }
    return defaults | overrides


def make_gazetteer_lines(*lines: str) -> list[dict]:
    """Build rows for a header and the given lines, with sparse line numbers and in reverse order."""
    indexed_lines = enumerate([GAZETTEER_HEADER, *lines])
    return [
        {"line_no": 5000 * index + 7, "line_text": line}
        for index, line in indexed_lines
    ][::-1]


def run(run_id: int, job: str, started_at: dt.datetime, **overrides) -> dict:
    return {
        "run_id": run_id,
        "job": job,
        "started_at": started_at,
        "store_ok": True,
    } | overrides


def make_fire_fetch(fetch_id: int, run_id: int, source: str, **overrides) -> dict:
    return {
        "fetch_id": fetch_id,
        "run_id": run_id,
        "source": source,
        "http_status": 200,
        "store_ok": True,
    } | overrides


def make_forecast_response(
    response_id: int, run_id: int, batch_no: int, body: str | None, **overrides
) -> dict:
    defaults = {
        "response_id": response_id,
        "run_id": run_id,
        "batch_no": batch_no,
        "http_status": 200,
        "body": body,
    }
    return defaults | overrides


def make_county_forecast(
    latitude: float, longitude: float, date: dt.date, max_temp: float
) -> dict:
    """Build one county's entry in a forecast response, deriving the other measures from ``max_temp``."""
    values = [max_temp, *(max_temp * factor % 7 for factor in range(1, 6))]
    daily = {field: [value] for field, value in zip(DAILY_FIELDS.values(), values)}
    return {
        "latitude": latitude,
        "longitude": longitude,
        "daily": {"time": [str(date)], **daily},
    }


def make_bucket_event(event_id: int, object_name: str, body: str | None) -> dict:
    return {
        "event_id": event_id,
        "event_time": make_timestamp(1),
        "bucket_name": "drop",
        "object_name": object_name,
        "body": body,
    }


def _to_csv(rows: Iterable[dict], columns: Sequence[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(
        [columns, *([row[name] for name in columns] for row in rows)]
    )
    return buffer.getvalue()


def make_fire_csv(
    rows: Iterable[dict], columns: Sequence[str] = tuple(FIRE_SCHEMA)
) -> str:
    return _to_csv(rows, columns)


def make_weather_csv(rows: Iterable[dict]) -> str:
    return _to_csv(rows, list(WEATHER_SCHEMA))


def make_box_ring(
    west: float, south: float, east: float, north: float
) -> list[tuple[float, float]]:
    """Return an unclosed clockwise ring for a bounding box. Reverse it to make a hole."""
    return [(west, south), (west, north), (east, north), (east, south)]


def shape(feature_id: int, geoid: str | None, *ring_coords, **overrides) -> dict:
    vertices = [
        [{"x": float(x), "y": float(y)} for x, y in ring] for ring in ring_coords
    ]
    return {
        "feature_id": feature_id,
        "geoid_upper": geoid,
        "rings": vertices,
    } | overrides


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = [
                str(file)
                for file in ([path] if path.is_file() else path.glob("*.parquet"))
            ]
            connection.register(
                name,
                connection.read_parquet(files) if files else make_arrow_table(name, []),
            )
        return connection.sql(sql).to_arrow_table()


def list_data_files(directory: str) -> set[Path]:
    """List data files recursively, excluding the hidden paths that Spark's readers skip."""
    files = Path(directory).rglob("part-*")
    return {
        file
        for file in files
        if not any(part[0] in "._" for part in file.relative_to(directory).parts)
    }


def read_text_files(directory: str) -> str:
    return "".join(
        file.read_bytes().decode() for file in sorted(list_data_files(directory))
    )


def read_parquet_rows(directory: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table with DuckDB, as an external consumer would."""
    with duckdb.connect() as connection:
        table = connection.read_parquet(
            [str(file) for file in list_data_files(directory)], hive_partitioning=True
        )
        return collect_sorted_rows(table.to_arrow_table(), *columns)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted deterministically with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value):
    if isinstance(value, list):
        return True, [_sort_key(item) for item in value]
    # Floating-point error in sums must not affect the sort order.
    return value is not None, (
        float(f"{value * math.pi:.9g}") if isinstance(value, float) else value
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return left == right


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in order, comparing floats with a tolerance of 1e-9."""
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not _values_equal(left, right)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[0]}"
    assert len(actual) == len(expected)


def assert_rows_equal_unordered(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    assert actual.schema.names == expected.schema.names
    assert_rows_equal(collect_sorted_rows(actual), collect_sorted_rows(expected))

"""Weather CSV I/O: the daily files written by ingest, and the objects delivered by bucket events."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, explode, get, size, transform, when

from cindergrid.execution import with_columns_no_pushdown
from cindergrid.functions.parsing import (
    FAST_PATH_PATTERNS,
    is_full_match,
    non_empty,
    quoted_cells,
    split_lines,
    parse_field,
)
from cindergrid.schemas import WEATHER_SCHEMA, to_ddl
from cindergrid.sources.sinks import CSV_OPTIONS, partition_writer

# The files store county ids as strings to preserve leading zeros.
DAY_FILE_SCHEMA = {**WEATHER_SCHEMA, "geoid": "string"}


def write_weather_days(df: DataFrame, root: str) -> None:
    """Overwrite the CSV partition of every ``run_day`` present in ``df``."""
    partition_writer(df.select("run_day", *DAY_FILE_SCHEMA), ["run_day"]).csv(
        root, **CSV_OPTIONS
    )


def read_weather_days(spark: SparkSession, root: str) -> DataFrame:
    """Read the output of ``write_weather_days``, failing fast on a malformed file."""
    reader = spark.read.schema(to_ddl({**DAY_FILE_SCHEMA, "run_day": "string"}))
    return reader.csv(root, mode="FAILFAST", lineSep="\n", **CSV_OPTIONS).select(
        "run_day", *DAY_FILE_SCHEMA
    )


def is_data_object() -> Column:
    """Return whether an event refers to a weather file. An object is hidden only if its full name starts with a dot."""
    name = col("object_name")
    return name.endswith(".csv") & ~name.startswith(".")


def _is_malformed(cells: Column) -> Column:
    fields = (
        (get(cells, index), dtype)
        for index, dtype in enumerate(WEATHER_SCHEMA.values())
        if dtype != "string"
    )
    parse_failures = (
        (text != "") & parse_field(text, dtype).isNull() for text, dtype in fields
    )
    return reduce(operator.or_, parse_failures, size(cells) != len(WEATHER_SCHEMA))


def validate_objects(events: DataFrame) -> DataFrame:
    """Replace ``body`` with its data ``lines`` and the malformed line count ``n_bad_lines``.

    Each object is validated within a single row, so all-or-nothing loading needs no shuffle. A fast-path
    regex accepts typical lines; only the rest are parsed field by field. Both columns are null for
    objects that are not weather files.
    """
    fast_path_pattern = ",".join(
        FAST_PATH_PATTERNS[dtype] for dtype in WEATHER_SCHEMA.values()
    )
    slow_path_cells = transform(
        F.filter("lines", lambda line: ~is_full_match(line, fast_path_pattern)),
        quoted_cells,
    )
    objects = with_columns_no_pushdown(
        events, {"lines": when(is_data_object(), split_lines(col("body"), skip=1))}
    )
    return with_columns_no_pushdown(
        objects.drop("body"),
        {"n_bad_lines": array_size(F.filter(slow_path_cells, _is_malformed))},
    )


def parse_valid_objects(objects: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse validated objects with no malformed lines into weather rows, with ``passthrough_cols`` first."""
    lines = objects.filter("n_bad_lines = 0").select(
        *passthrough_cols, explode("lines").alias("line")
    )
    values = (
        non_empty(get("cells", index)).cast(dtype)
        for index, dtype in enumerate(WEATHER_SCHEMA.values())
    )
    return (
        lines.withColumn("cells", quoted_cells(col("line")))
        .select(*passthrough_cols, *values)
        .toDF(*passthrough_cols, *WEATHER_SCHEMA)
    )

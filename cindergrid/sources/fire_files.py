"""Read and write raw satellite CSV files, one per day and source."""

import datetime as dt
import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    format_string,
    from_json,
    isnull,
    lit,
    min_by,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    url_encode,
    when,
)

from cindergrid.execution import broadcast_if_small, with_columns_no_pushdown
from cindergrid.functions.parsing import to_date, parse_field, unescape_path
from cindergrid.schemas import FIRE_SCHEMA
from cindergrid.sources.files import make_folder
from cindergrid.sources.objects import read_objects, write_objects
from cindergrid.sources.scratch import materialize, materialize_with_metrics

FILE_SUFFIX = "-raw.csv"

# Capture day and source from the two supported layouts. Spark writes empty values to the Hive default partition.
PARTITIONED_PATH = (
    r"/run_date=([^/]*)/source=(?:__HIVE_DEFAULT_PARTITION__|([^/]*))/[^/]*\z"
)
PLAIN_PATH = r"(?s)(?:\A|/)(\d{4}-\d\d-\d\d)/([^/]*?)(?:-raw)?(?:\.csv)?\z"

# Approximate size of a file's path and header, in narrow rows, for the broadcast size estimate.
HEADER_WEIGHT = 10


def landing_path(run_date_col: str, source_col: str) -> Column:
    """Build the landing path for a day and source: ``<yyyy-MM-dd>/<source>-raw.csv``."""
    return concat(
        col(run_date_col).cast("string"), lit("/"), source_col, lit(FILE_SUFFIX)
    )


def path_day() -> Column:
    """Extract the date from a ``file_path`` built by ``landing_path``."""
    return substring_index("file_path", "/", 1).try_cast("date")


def path_source() -> Column:
    """Extract the source from a ``file_path`` built by ``landing_path``."""
    return regexp_extract("file_path", PLAIN_PATH, 2)


def write_fire_files(files: DataFrame, root: str) -> DataFrame:
    """Write each ``body``, byte for byte, as the only file in its ``run_date`` and ``source`` partition.

    Returns the input rows with ``body`` read back from the written files.
    """
    source = replace(url_encode("source"), lit("+"), lit("%20"))
    name = format_string(
        "run_date=%s/source=%s/part-raw.csv", col("run_date").cast("string"), source
    )
    make_folder(files.sparkSession, root)
    stored = materialize(
        write_objects(files.withColumn("name", name), root), "stored-files"
    )
    return read_objects(stored, root).select(*files.columns)


def _provenance_columns(file: Column) -> list[Column]:
    path = unescape_path(file)

    def extract_group(group: int) -> Column:
        partition_value = unescape_path(regexp_extract(path, PARTITIONED_PATH, group))
        plain_value = regexp_extract(path, PLAIN_PATH, group)
        return when(path.rlike(PARTITIONED_PATH), partition_value).otherwise(
            plain_value
        )

    return [
        to_date(extract_group(1)).alias("run_date"),
        extract_group(2).alias("source"),
    ]


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Extract each file's first non-empty line as ``header`` and count its later occurrences as ``n_repeats``.

    A line without "latitude" cannot be a valid header. Such lines are grouped under a null key, so only
    a few rows per file are shuffled. ``open_end`` is the position of the last line if the file has no
    trailing line feed.
    """
    candidate = when(col("line").contains("latitude"), col("line")).alias("header")
    start = when(col("place").isNotNull(), struct("block", "place"))
    n_bytes = F.sum("n_bytes").alias("n_bytes")
    # n_bytes counts a line feed for every line and excludes the 3-byte BOM, which the reader strips.
    unterminated_line_pos = expr(
        "if(file_size + 1 - sum(n_bytes) IN (0, 3), max(end).last, NULL) AS open_end"
    )
    return (
        lines.groupBy("file", "file_size", "block", candidate)
        .agg(
            expr("min(place) FILTER (WHERE line != '') AS place"),
            F.max("place").alias("last"),
            count("*").alias("n_lines"),
            n_bytes,
        )
        .groupBy("file", "file_size", "header")
        .agg(
            F.min(start).alias("start"),
            F.max(struct("block", "last")).alias("end"),
            (F.sum("n_lines") - 1).cast("int").alias("n_repeats"),
            n_bytes,
        )
        .groupBy("file", "file_size")
        .agg(
            min_by(struct("header", "n_repeats"), "start").alias("first"),
            unterminated_line_pos,
        )
        .select("file", "first.*", isnull("first").alias("is_empty"), "open_end")
    )


def _with_empty_files(headers: DataFrame, paths: list[str]) -> DataFrame:
    """Add a row for each zero-byte file in ``paths``, since Spark skips these files when scanning."""

    def strip_scheme(files: DataFrame) -> DataFrame:
        return files.withColumn("path", regexp_replace("file", r"\A[^/]*:/*", ""))

    files = headers.sparkSession.range(1).select(
        explode(from_json(lit(json.dumps(paths)), "array<string>"))
    )
    joined = (
        strip_scheme(files.toDF("file"))
        .toDF("listed", "path")
        .join(strip_scheme(headers), "path", "full")
    )
    return (
        joined.withColumn("file", coalesce("file", "listed"))
        .select(*headers.columns)
        .fillna({"is_empty": True})
    )


def _validate_headers(headers: DataFrame) -> DataFrame:
    """Add provenance columns, the fire column indices (``places``) and the file's rejection ``reason``, if any."""
    names = split("header", ",")
    required = lit(list(FIRE_SCHEMA))
    is_valid_header = sort_array(
        F.filter(names, lambda name: name.isin(*FIRE_SCHEMA))
    ) == sort_array(required)
    reason = (
        when(col("is_empty"), "empty_file")
        .when(isnull("run_date"), "bad_path")
        .when(~is_valid_header.eqNullSafe(True), "bad_header")
    )
    return headers.select("*", *_provenance_columns(col("file"))).select(
        "*",
        size(names).alias("n_cells"),
        transform(
            required, lambda name: (array_position(names, name) - 1).cast("int")
        ).alias("places"),
        reason.alias("reason"),
    )


class FireFiles:
    """Reader for the CSV files under a folder, optionally limited to one day.

    Supports both the ``write_fire_files`` layout and plain ``<day>/<source>-raw.csv`` paths. Files are
    read line by line, so large files are split across tasks. Each line is joined with its file's header,
    because sources reorder their columns and Spark's CSV reader matches fields by position.
    """

    def __init__(self, spark: SparkSession, root: str, day: dt.date | None = None):
        folder = f"{root}/{{{day},run_date={day}}}" if day else root
        lines = spark.read.text(
            folder, lineSep="\n", recursiveFileLookup=True
        ).selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_size",
            "_metadata.file_block_start AS block",
            # One task reads each block sequentially, so these IDs preserve line order within a block.
            "monotonically_increasing_id() AS place",
            "value",
            "octet_length(value) + 1 AS n_bytes",
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
        )
        headers = _with_empty_files(_extract_headers(lines), lines.inputFiles())
        self._files, metrics = materialize_with_metrics(
            _validate_headers(headers),
            "fire-files",
            n_files=count("*"),
            days=collect_set("run_date"),
        )
        self.days: list[dt.date] = sorted(metrics["days"])
        files = broadcast_if_small(self._files, metrics["n_files"] * HEADER_WEIGHT)
        # A carriage return is part of the line terminator only if a line feed follows it.
        lines = lines.join(files, "file").withColumn(
            "line", expr("if(place = open_end, value, line)")
        )
        self._lines = lines.filter("line != ''")

    def rows(self, schema: Mapping[str, str] = FIRE_SCHEMA) -> DataFrame:
        """Parse valid lines into typed columns, plus ``run_date`` and ``source``. Unparseable values become null."""
        repeated_headers = self._files.selectExpr(
            "*", "explode(array_repeat(header, n_repeats)) AS line"
        )
        lines = self._lines.filter("line != header").unionByName(
            repeated_headers, allowMissingColumns=True
        )
        field_exprs = [
            f"get(cells, places[{index}]) AS {name}"
            for index, name in enumerate(FIRE_SCHEMA)
        ]
        return (
            with_columns_no_pushdown(
                lines.filter("reason IS NULL"), {"cells": split("line", ",")}
            )
            .filter("size(cells) = n_cells")
            .selectExpr("run_date", "source", *field_exprs)
            .withColumns(
                {
                    name: parse_field(col(name), data_type)
                    for name, data_type in schema.items()
                }
            )
        )

    def rejected(self) -> DataFrame:
        """Return the rejected lines and one row per empty file, each with its rejection ``reason``."""
        lines = self._lines.filter(
            "reason IS NOT NULL OR size(split(line, ',')) != n_cells"
        )
        return lines.unionByName(
            self._files.filter("is_empty"), allowMissingColumns=True
        ).selectExpr(
            "file",
            "run_date",
            "source",
            "line",
            "coalesce(reason, 'cell_count') AS reason",
        )

"""Ingest and validate downloaded satellite fire files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    split,
    when,
)

from cindergrid.execution import (
    run_concurrently,
    repartition_small_input,
    with_columns_no_pushdown,
)
from cindergrid.functions.dates import ALL_DAYS, Day, resolve_day
from cindergrid.functions.parsing import (
    parse_coordinate,
    is_full_match,
    split_lines,
    to_date,
)
from cindergrid.operators.ordered import with_preceding_count
from cindergrid.operators.runs import (
    RUN_ORDER,
    get_latest_files,
    fire_runs,
    has_landed,
    get_landed_fetches,
    run_status,
    with_outcome,
)
from cindergrid.sources.fire_files import (
    FireFiles,
    path_day,
    path_source,
    write_fire_files,
)
from cindergrid.sources.scratch import materialize, output_folder
from cindergrid.sources.sinks import write_report, write_table
from cindergrid.sources.tables import read_table

# Bounding box of the requested satellite data, in degrees (inclusive).
WEST = -124.8
SOUTH = 24.5
EAST = -66.9
NORTH = 49.4

FIRE_FILES = "fire_files"


def _read_runs_and_fetches(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return fire_runs(read_table(spark, data_dir, "ingest_runs")), read_table(
        spark, data_dir, "fire_fetches"
    )


def _compute_run_outcomes(runs: DataFrame, fetches: DataFrame) -> DataFrame:
    has_failed = col("fetch_id").isNotNull() & ~has_landed()
    counts = (
        # Use an inner join plus a union, since an outer join could not split a skewed run with many fetches.
        fetches.join(runs, "run_id")
        .unionByName(runs, allowMissingColumns=True)
        .groupBy(*runs.columns)
        .agg(
            count_if(has_landed()).alias("n_landed"),
            count_if(has_failed).alias("n_failed"),
            sort_array(collect_list(when(has_failed, col("source")))).alias(
                "failed_units"
            ),
        )
    )
    status = run_status(
        expr("run_date IS NULL OR (n_failed > 0 AND n_landed = 0)"), col("n_failed") > 0
    )
    return counts.withColumn("status", status)


def build_fire_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fire run with its ``status``, and its failed sources as ``failed_units``."""
    return _compute_run_outcomes(*_read_runs_and_fetches(spark, data_dir))


def fire_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, day: Day = ALL_DAYS
) -> DataFrame:
    """Store the latest successful download for each day and satellite source.

    The raw text is written to ``fire_files``, overwriting only the matching day and source, so a failed source
    neither blocks the others nor removes an earlier copy. Runs with an invalid day write no fire files.
    ``fire_ingest_report`` records each run's outcome. ``day=None`` means yesterday in UTC.
    """
    run_date = resolve_day(day)
    output_root = output_folder(spark, out_dir)
    runs, fetches = _read_runs_and_fetches(spark, data_dir)
    if run_date:
        runs = runs.filter(col("run_date") == run_date)
    files, _ = run_concurrently(
        spark,
        lambda: write_fire_files(
            get_latest_files(runs, fetches), f"{output_root}/{FIRE_FILES}"
        ),
        lambda: write_report(
            with_outcome(_compute_run_outcomes(runs, fetches)),
            f"{output_root}/fire_ingest_report",
            run_date,
        ),
    )
    return files


def fire_ingest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status and failed sources of each fire download run.

    The status is 200 if nothing failed, 207 if some sources landed and others failed, and 500 if
    all failed or the requested day is not a valid date.
    """
    return build_fire_run_report(spark, data_dir).selectExpr(
        "run_id",
        "run_date",
        "n_landed",
        "n_failed",
        "failed_units AS failed_sources",
        "status",
    )


def fire_day_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Read the stored CSV files for all days and sources as one typed table.

    Files whose header lacks a required column, and lines with the wrong number of fields, are written to
    ``fire_scan_quarantine``. Unparseable values become null. If ``csv_dir`` is omitted, the downloads in
    ``data_dir`` are stored first.
    """
    output_root = output_folder(spark, out_dir)
    if csv_dir is None:
        csv_dir = f"{output_root}/{FIRE_FILES}"
        write_fire_files(
            get_latest_files(*_read_runs_and_fetches(spark, data_dir)), csv_dir
        )
    files = FireFiles(spark, csv_dir)
    write_table(files.rejected(), f"{output_root}/fire_scan_quarantine")
    return files.rows()


def fire_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed columns and types in each source's files to detect schema drift.

    Types are inferred per file and column from all values. Files with matching results are grouped
    together, so a renamed, reordered or corrupted column appears as a separate row.
    """
    fetches = read_table(spark, data_dir, "fire_fetches").filter("http_status < 400")
    cells = (
        repartition_small_input(fetches.select("fetch_id", "source", "body"))
        .withColumn("lines", split_lines(col("body")))
        .withColumn("header", split(get("lines", 0), ","))
        .select(
            "fetch_id",
            "source",
            "header",
            posexplode_outer("lines").alias("line_no", "line"),
        )
        .withColumn("cells", split("line", ","))
        .filter("size(cells) = size(header)")
        .select("*", posexplode("cells").alias("place", "cell"))
    )

    # Encode each type as a bit flag so that all types in a column aggregate into one bitmask.
    integer_flag = 1
    decimal_flag = 2
    date_flag = 4
    string_flag = 8
    cell = col("cell")
    is_data_row = col("line_no") > 0
    type_flag = (
        when(~is_data_row | (cell == ""), 0)
        .when(is_full_match(cell, r"-?\d+\.\d+"), decimal_flag)
        .when(is_full_match(cell, r"-?\d+"), integer_flag)
        .when(to_date(cell).isNotNull(), date_flag)
        .otherwise(string_flag)
    )
    type_mask = bit_or(type_flag)
    inferred_type = (
        when(type_mask == 0, "empty")
        .when(type_mask == integer_flag, "integer")
        .when(type_mask <= (integer_flag | decimal_flag), "double")
        .when(type_mask == date_flag, "date")
        .otherwise("string")
    )
    column_key = [
        (col("place") + 1).alias("column_no"),
        get("header", "place").alias("column_name"),
    ]
    return (
        cells.groupBy("fetch_id", "source", *column_key)
        .agg(
            inferred_type.alias("inferred_type"),
            count_if(is_data_row).alias("n_cells"),
            count_if(is_data_row & (cell == "")).alias("n_empty"),
        )
        .groupBy("source", "column_no", "column_name", "inferred_type")
        .agg(
            count("*").alias("n_files"),
            F.sum("n_cells").alias("n_cells"),
            F.sum("n_empty").alias("n_empty"),
        )
    )


def fire_refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the added, removed and unchanged lines between each download and the file it replaced.

    Lines are compared as exact text. The first download of a path is compared against an empty file.
    """
    runs, fetches = _read_runs_and_fetches(spark, data_dir)
    ranked_fetches = with_preceding_count(
        get_landed_fetches(runs, fetches),
        "turn",
        ["file_path"],
        [*RUN_ORDER, "fetch_id"],
    )
    versions = materialize(
        ranked_fetches.select("file_path", "turn", "fetch_id"), "landing-turns"
    )
    previous_versions = versions.selectExpr(
        "file_path", "turn + 1 AS turn", "fetch_id AS previous_fetch_id"
    )
    version_pairs = (
        repartition_small_input(
            versions.join(previous_versions, ["file_path", "turn"], "left")
        )
        .join(fetches.select("fetch_id", "body"), "fetch_id")
        # Join each first version to itself to avoid skew: a null join key would send them all to one task.
        .withColumn("old_id", coalesce("previous_fetch_id", "fetch_id"))
        .join(fetches.selectExpr("fetch_id AS old_id", "body AS old_body"), "old_id")
        .withColumn("old_body", expr("if(previous_fetch_id IS NULL, NULL, old_body)"))
    )
    new_lines, old_lines = (
        array_distinct(split_lines(col(name), skip=1)) for name in ("body", "old_body")
    )
    return (
        version_pairs.withColumns({"new": new_lines, "old": old_lines})
        .withColumn("n_kept", size(array_intersect("new", "old")).cast("bigint"))
        .selectExpr(
            "fetch_id",
            "file_path",
            "previous_fetch_id",
            "size(new) - n_kept AS n_added",
            "size(old) - n_kept AS n_dropped",
            "n_kept",
        )
    )


def fire_area_filter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Filter landed rows to the requested bounding box, quarantining those outside it or without coordinates.

    Rows inside are written to ``fires_in_area``, partitioned by day and source. The rest are written unchanged
    to ``fire_area_quarantine``. Returns per-file row counts for the three categories.
    """
    output_root = output_folder(spark, out_dir)
    area_status = (
        when(col("x").isNull() | col("y").isNull(), "unplaced")
        .when(col("x").between(WEST, EAST) & col("y").between(SOUTH, NORTH), "inside")
        .otherwise("outside")
    )
    landed = read_table(spark, data_dir, "fire_landed")
    parsed_rows = with_columns_no_pushdown(
        landed, {"x": parse_coordinate("longitude"), "y": parse_coordinate("latitude")}
    )
    classified_rows = parsed_rows.select(*landed.columns, area_status.alias("reason"))
    in_area_rows = classified_rows.filter("reason = 'inside'").drop("reason")
    output_rows = in_area_rows.withColumns(
        {"run_date": path_day(), "source": path_source()}
    )
    run_concurrently(
        spark,
        lambda: write_table(
            output_rows, f"{output_root}/fires_in_area", ["run_date", "source"]
        ),
        lambda: write_table(
            classified_rows.filter("reason != 'inside'"),
            f"{output_root}/fire_area_quarantine",
        ),
    )
    counts = (
        count_if(col("reason") == reason).alias(f"n_{reason}")
        for reason in ("inside", "outside", "unplaced")
    )
    return classified_rows.groupBy("file_path").agg(count("*").alias("n_rows"), *counts)

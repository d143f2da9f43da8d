"""Incremental loading of weather files from a drop folder, using directory listing instead of notifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, regexp_replace, struct

from cindergrid.execution import run_concurrently, repartition_by_row_count
from cindergrid.schemas import WEATHER_SCHEMA, to_ddl
from cindergrid.sources.commits import CommittedTable
from cindergrid.sources.files import make_folder
from cindergrid.sources.objects import list_objects, read_objects
from cindergrid.sources.scratch import (
    materialize_with_count,
    output_folder,
    scratch_scope,
)
from cindergrid.sources.sinks import create_empty_df, write_table
from cindergrid.sources.weather_csv import (
    validate_objects,
    is_data_object,
    parse_valid_objects,
)

FILE_VERSION_SCHEMA = {
    "name": "string",
    "n_bytes": "bigint",
    "modified_ns": "bigint",
    "version_no": "int",
}
LOADED_SCHEMA = {"object_path": "string", "version_no": "int", **WEATHER_SCHEMA}


def _get_latest_file_versions(file_versions: DataFrame) -> DataFrame:
    return file_versions.groupBy("name").agg(
        max_by("n_bytes", "version_no").alias("n_bytes"),
        max_by("modified_ns", "version_no").alias("modified_ns"),
        F.max("version_no").alias("version_no"),
    )


def append_weather_files(
    spark: SparkSession, folder: str, table_path: str, has_buckets: bool = False
) -> DataFrame:
    """Append the folder's new and modified files to ``table_path`` as a single load, and return the table.

    A file version is identified by name, size and modification time. The manifest of loaded versions is committed
    last, so an interrupted, uncommitted load is overwritten by the next one. If ``has_buckets`` is true,
    each subfolder is treated as a separate drop folder.
    """
    manifest = CommittedTable(spark, f"{table_path}/_deliveries")
    n_loads = manifest.notes().get("n_loads", 0)
    known_versions = (
        manifest.read()
        if n_loads
        else create_empty_df(spark, to_ddl(FILE_VERSION_SCHEMA))
    )
    object_name = (
        regexp_replace("name", r"\A[^/]*/", "") if has_buckets else col("name")
    )
    # Repartition before the join: the listing is so small that Spark would otherwise read all files in one task.
    pending_files = (
        repartition_by_row_count(list_objects(spark, folder), "name")
        .withColumn("object_name", object_name)
        .filter(is_data_object())
        .join(known_versions.select("name", struct("*").alias("last")), "name", "left")
        .filter(
            "last IS NULL OR n_bytes != last.n_bytes OR modified_ns != last.modified_ns"
        )
        .withColumn("version_no", expr("coalesce(last.version_no, 0) + 1"))
        .drop("last")
    )
    make_folder(spark, table_path)
    with scratch_scope(spark):
        validated, n_pending = materialize_with_count(
            validate_objects(read_objects(pending_files, folder)), "checked-files"
        )
        if n_pending:
            objects = validated.withColumnRenamed("name", "object_path")
            rejected = objects.filter("n_bad_lines > 0").drop("lines")
            run_concurrently(
                spark,
                lambda: write_table(
                    rejected, f"{table_path}_rejected/load_id={n_loads}"
                ),
                lambda: write_table(
                    parse_valid_objects(objects, "object_path", "version_no"),
                    f"{table_path}/load_id={n_loads}",
                ),
            )
            n_loads += 1
            manifest.commit(
                _get_latest_file_versions(
                    known_versions.union(validated.select(*FILE_VERSION_SCHEMA))
                ),
                n_loads=n_loads,
            )
    stored = spark.read.schema(to_ddl({**LOADED_SCHEMA, "load_id": "bigint"})).parquet(
        table_path
    )
    return stored.filter(col("load_id") < n_loads).select(*LOADED_SCHEMA)


def weather_folder_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the weather CSV files under a drop folder to ``folder_weather``, loading each file version once.

    An overwritten file is appended again, even if its content is unchanged, and its rows get the next
    ``version_no``. Only names ending in ``.csv`` are loaded, excluding those whose full object name starts with a
    dot. A file with any invalid line is rejected entirely and listed in ``folder_weather_rejected``.
    """
    return append_weather_files(
        spark, data_dir, f"{output_folder(spark, out_dir)}/folder_weather"
    )

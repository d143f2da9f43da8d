"""Idempotent table writers."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cindergrid.execution import has_small_input, repartition_by_row_count
from cindergrid.functions.dates import ALL_DAYS
from cindergrid.sources.files import is_write_complete

# Standard CSV for compatibility with other tools: escape quotes by doubling them and preserve whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Restarts depend on full-table overwrites and _SUCCESS markers, so set both regardless of cluster defaults.
WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}


def table_writer(
    df: DataFrame, partition_by: Sequence[str] = (), observe_args: Sequence = ()
) -> DataFrameWriter:
    """Return a writer that overwrites an entire table.

    Rebalancing writes one file per small partition and splits large partitions across tasks. For small tables,
    folder creation dominates the write time, so partitions are distributed across all cores instead.
    ``observe_args`` are passed to ``DataFrame.observe``, which must follow the shuffle because Spark
    eliminates empty shuffles.
    """
    if partition_by:
        df = (
            repartition_by_row_count(df, *partition_by)
            if has_small_input(df)
            else df.hint("rebalance", *partition_by)
        )
    if observe_args:
        df = df.observe(*observe_args)
    return (
        df.write.mode("overwrite").options(**WRITE_OPTIONS).partitionBy(*partition_by)
    )


def partition_writer(
    df: DataFrame, partition_by: Sequence[str], observe_args: Sequence = ()
) -> DataFrameWriter:
    """Return a writer that uses dynamic partition overwrite to replace only the partitions present in ``df``.

    Spark stages the files and swaps in each partition folder at commit, so none is left partially written.
    """
    return table_writer(df, partition_by, observe_args).option(
        "partitionOverwriteMode", "dynamic"
    )


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    return (
        spark.range(0)
        .select(lit(None).cast(StructType.fromDDL(ddl)).alias("row"))
        .select("row.*")
        .limit(0)
    )


def read_with_schema_of(df: DataFrame, path: str) -> DataFrame:
    """Read a Parquet table using the schema of ``df``, even if the table has no data files yet."""
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    table_writer(df, partition_by).parquet(path)


def publish_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    write_table(df, path, partition_by)
    return read_with_schema_of(df, path)


def seed_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a table's initial data, unless an earlier run already completed the write."""
    if not is_write_complete(df.sparkSession, path):
        write_table(df, path, partition_by)


def replace_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], observe_args: Sequence = ()
) -> None:
    partition_writer(df, partition_by, observe_args).parquet(path)


def replace_day(df: DataFrame, path: str, day: dt.date) -> DataFrame:
    """Overwrite and read back one ``run_date`` partition. Unlike ``replace_partitions``, empty input clears it."""
    stored = publish_table(df.drop("run_date"), f"{path}/run_date={day.isoformat()}")
    return stored.withColumn("run_date", lit(day)).select(*df.columns)


def report_path(path: str, day: dt.date | None) -> str:
    return f"{path}/days={day or ALL_DAYS}"


def write_report(df: DataFrame, path: str, day: dt.date | None) -> None:
    """Overwrite the report for ``day``, or the all-days report if it is None, leaving other reports intact."""
    write_table(df, report_path(path, day))

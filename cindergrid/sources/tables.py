"""Read input tables from ``<data_dir>/<name>.parquet``, either a single file or an optionally partitioned folder."""

import re

from pyspark.sql import DataFrame, SparkSession

from cindergrid.schemas import TABLE_SCHEMAS, to_ddl
from cindergrid.settings import BATCH_BYTES
from cindergrid.sources.files import is_file


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (
        spark.read.schema(to_ddl(TABLE_SCHEMAS[name]))
        .parquet(table_path(data_dir, name))
        .select(*TABLE_SCHEMAS[name])
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table as a stream, including late-arriving files regardless of their age."""
    path = table_path(data_dir, name)
    if is_file(spark, path):
        # The streaming file source only accepts folders and globs, so convert a single file's path to a glob.
        path = re.sub(r"([^/]+)\Z", r"{\1}", path)
    return (
        spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
        .options(maxBytesPerTrigger=BATCH_BYTES.get(spark), maxFileAge="36500d")
        .parquet(path)
        .select(*TABLE_SCHEMAS[name])
    )

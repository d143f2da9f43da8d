"""Performance helpers for broadcasting, partitioning and concurrency. None of them affect results."""

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, explode, struct
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from cindergrid.settings import BROADCAST_BYTES, SMALL_INPUT_BYTES, TASK_ROWS

# Estimated hash table overhead per row, and estimated variable-length payload of an ID or name field.
ENTRY_BYTES, TEXT_BYTES = 16, 24


def _estimate_type_size(data_type: DataType) -> int:
    """Estimate a value's in-memory size in bytes, assuming one element per array."""
    if isinstance(data_type, StructType):
        return 8 + sum(_estimate_type_size(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return 8 + _estimate_type_size(data_type.elementType)
    return 8 + TEXT_BYTES * isinstance(data_type, (StringType, BinaryType))


def can_broadcast(df: DataFrame, n_rows: int) -> bool:
    """Return whether ``n_rows`` rows fit the broadcast threshold. For rows with arrays, pass the element count."""
    return n_rows * (
        ENTRY_BYTES + _estimate_type_size(df.schema)
    ) <= BROADCAST_BYTES.get(df.sparkSession)


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if the DataFrame fits the threshold; otherwise leave it for a shuffle join."""
    return broadcast(df) if can_broadcast(df, n_rows) else df


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the input files from plan statistics, without running a Spark job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def has_small_input(df: DataFrame) -> bool:
    """Return whether the whole input fits in a single task, so that key skew is not a concern."""
    return estimate_input_bytes(df) <= SMALL_INPUT_BYTES.get(df.sparkSession)


def get_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count of one per core, or more if needed to stay within the rows-per-task limit."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / TASK_ROWS.get(spark))
    )


def repartition_by_row_count(df: DataFrame, *keys: str, n_rows: int = 0) -> DataFrame:
    """Repartition by ``keys`` (round-robin if none) into one partition per core, or more if ``n_rows`` requires it.

    Intended for rows that need far more compute or memory than their size suggests, which Spark
    would otherwise pack into only a few tasks.
    """
    return df.repartition(get_num_partitions(df.sparkSession, n_rows), *keys)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input before parsing. Raw payloads compress so well that one split can take minutes."""
    return repartition_by_row_count(df) if has_small_input(df) else df


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression only once per row.

    Predicate pushdown inlines a regular column's expression into every pushed filter, which would
    repeat expensive parsing. Generator output is not inlined.
    """
    values = struct(*(expr.alias(name) for name, expr in columns.items()))
    exploded_df = df.withColumn("_values", explode(array(values)))
    return exploded_df.withColumns(
        {name: col(f"_values.{name}") for name in columns}
    ).drop("_values")


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently and return their results in order.

    All steps finish before the first failure is raised, so no writes are left in progress.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]

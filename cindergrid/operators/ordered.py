"""Running counts over ordered groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from cindergrid.execution import has_small_input
from cindergrid.sources.scratch import materialize


def _sum_preceding_weights(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("_weight").over(window) - col("_weight")


def with_preceding_count(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    counted: Column | None = None,
) -> DataFrame:
    """Add ``output_col``, the number of preceding rows in the group, optionally only those matching ``counted``.

    A plain window sorts each group in a single task, so it is used only for small inputs. Larger inputs are
    range partitioned into roughly equal sizes regardless of key skew. Each range is counted independently,
    and only the per-range totals are accumulated across a group. Keys must not be null.
    """
    weighted = df.withColumn(
        "_weight", lit(1) if counted is None else counted.cast("int")
    )
    if has_small_input(df):
        return weighted.select(
            *df.columns, _sum_preceding_weights(keys, order_by).alias(output_col)
        )

    # Range boundaries are sampled, so materialize the result to keep them consistent across both reads.
    partitioned = weighted.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    range_keys = [*keys, "_range"]
    totals = partitioned.groupBy(*range_keys).agg(F.sum("_weight").alias("_weight"))
    offsets = totals.select(
        *range_keys, _sum_preceding_weights(keys, ["_range"]).alias("_offset")
    )
    preceding_count = col("_offset") + _sum_preceding_weights(range_keys, order_by)
    return partitioned.join(offsets, range_keys).select(
        *df.columns, preceding_count.alias(output_col)
    )

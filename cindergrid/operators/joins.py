"""Join helpers for skewed keys.

Spark splits a hot join key only when no later step relies on the join's partitioning, and never in a
cogroup. These helpers count the rows per key and salt the hot keys explicitly.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from cindergrid.execution import can_broadcast
from cindergrid.settings import TASK_ROWS
from cindergrid.sources.scratch import materialize_with_metrics

# A key is salted only if it accounts for at least 1 / MAX_HOT_KEYS of all salt buckets. This bounds the hot key
# list, which must be broadcast: a shuffle join against it would send each hot key to a single task again.
MAX_HOT_KEYS = 1_000_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping only the key columns from ``left``."""
    right_keys = {key: f"other_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


class _SaltPlan:
    """The number of salt buckets each key needs so that every bucket fits in a task."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        n_buckets = ceil(count("*") / TASK_ROWS.get(df.sparkSession)).alias("n_slices")
        hot_keys = df.groupBy(*keys).agg(n_buckets).filter("n_slices > 1")
        hot_keys, metrics = materialize_with_metrics(
            hot_keys, "hot-keys", n_slices=F.sum("n_slices")
        )
        self._keys, self._hot_keys = keys, None
        if metrics["n_slices"]:
            self._hot_keys = broadcast(
                hot_keys.filter(col("n_slices") * MAX_HOT_KEYS >= metrics["n_slices"])
            )

    def cut(self, df: DataFrame, salt: Column) -> DataFrame:
        """Assign each row to one salt bucket (``slice``) of its key."""
        return self._with_slice(df, pmod(salt, "n_slices"))

    def copy(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row to every salt bucket (``slice``) of its key."""
        return self._with_slice(lookup, expr("explode(sequence(0L, n_slices - 1))"))

    def _with_slice(self, df: DataFrame, bucket: Column) -> DataFrame:
        if self._hot_keys is None:
            return df.withColumn("slice", lit(0))
        with_bucket_counts = null_safe_join(
            df, self._hot_keys, self._keys, "left"
        ).fillna({"n_slices": 1})
        return with_bucket_counts.select(*df.columns, bucket.alias("slice"))


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_plan: _SaltPlan,
) -> DataFrame:
    # Column values spread rows within an input partition, and the partition ID spreads exact duplicates. Unlike a
    # random salt, both are stable across task retries. Map columns cannot be hashed.
    hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
    salt = xxhash64(spark_partition_id(), *hashable_cols)
    return (
        salt_plan.cut(df, salt)
        .join(salt_plan.copy(lookup), [*keys, "slice"], how)
        .drop("slice")
    )


def skewed_join(
    df: DataFrame, n_rows: int, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join a materialized DataFrame of ``n_rows`` rows with ``lookup``, salting its hot keys."""
    if n_rows <= TASK_ROWS.get(df.sparkSession):
        return df.join(lookup, list(keys))
    return _salted_join(df, lookup, keys, "inner", _SaltPlan(df, keys))


class Lookup:
    """A materialized lookup table with a known row count, for joining to large DataFrames."""

    def __init__(self, table: DataFrame, n_rows: int, keys: Sequence[str]):
        self.table = table
        self.n_rows = n_rows
        self.keys = list(keys)
        self.is_broadcast = can_broadcast(table, n_rows)

    def join(
        self, df: DataFrame, how: str = "left", source: DataFrame | None = None
    ) -> DataFrame:
        """Join ``df`` to the table, using a broadcast join if the table is small and a salted join otherwise.

        Detecting hot keys takes an extra scan of ``df``, or of an upstream ``source`` that is cheaper to read.
        """
        if self.is_broadcast:
            return df.join(broadcast(self.table), self.keys, how)
        return _salted_join(
            df,
            self.table,
            self.keys,
            how,
            _SaltPlan(df if source is None else source, self.keys),
        )

    def join_for(self, source: DataFrame) -> Callable[[DataFrame, str], DataFrame]:
        """Return a ``join`` function for DataFrames derived from ``source``, detecting hot keys only once."""
        if self.is_broadcast:
            return self.join
        salt_plan = _SaltPlan(source, self.keys)
        return lambda df, how: _salted_join(df, self.table, self.keys, how, salt_plan)


def apply_salted_cogroup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup ``df`` and ``lookup`` by ``key`` and apply ``func`` to each group. Either side may be empty.

    Rows of ``df`` should be distinct. Hot keys are salted and their lookup rows are replicated to every bucket, so
    the caller must bound the number of lookup rows per key. ``df`` is read twice.
    """

    def apply_to_bucket(rows: pa.Table, lookup_rows: pa.Table) -> pa.Table:
        return func(rows.drop_columns("slice"), lookup_rows.drop_columns("slice"))

    salt_plan = _SaltPlan(df, [key])
    groups = salt_plan.cut(df, xxhash64(*df.columns)).groupBy(key, "slice")
    return groups.cogroup(salt_plan.copy(lookup).groupBy(key, "slice")).applyInArrow(
        apply_to_bucket, schema
    )

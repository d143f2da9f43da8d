"""Single-pass aggregation at multiple grains using grouping sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when


def compute_subtotals(
    df: DataFrame, grains: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate by each named grouping set. ``grain`` holds its name, and keys outside the set are null.

    The grand total grain yields a row even for empty input, which Spark's grouping sets would omit.
    This relies on an all-null placeholder row, so the aggregates must ignore nulls.
    """
    keys = list(dict.fromkeys(key for columns in grains.values() for key in columns))
    grain = lit(None)
    for name, columns in grains.items():
        grouping_id = sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in columns
        )
        grain = when(F.grouping_id() == grouping_id, name).otherwise(grain)
    is_grand_total = F.grouping_id() == (1 << len(keys)) - 1
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        lit(False).alias("_real")
    )
    totals = (
        df.withColumn("_real", lit(True))
        .unionByName(placeholder, allowMissingColumns=True)
        .groupingSets([list(columns) for columns in grains.values()], *keys)
        .agg(
            grain.alias("grain"),
            (F.max("_real") | is_grand_total).alias("_wanted"),
            *aggregates
        )
    )
    return totals.filter("_wanted").select(
        "grain", *totals.drop("grain", "_wanted").columns
    )

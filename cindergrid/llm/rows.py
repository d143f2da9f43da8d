"""Column expressions and join helpers shared by the corpus operators. None of them runs Python on executors."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from cindergrid.operators.joins import Lookup
from cindergrid.sources.scratch import materialize_with_metrics


def text_or_empty() -> Column:
    """Return ``text`` as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce("text", lit("")))


def document_key() -> Column:
    """Return a composite key of document id and text hash. It sorts by id with nulls last, then by hash."""
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def complex_literal(value, schema: str) -> Column:
    """Build an array or struct from a single JSON literal. ``lit`` would make one JVM call per element."""
    return from_json(lit(json.dumps(value)), schema)


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    name = "_spare"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def stored_lookup(
    table: DataFrame,
    label: str,
    *keys: str,
    weight: Column | None = None,
    options: Mapping[str, str] | None = None
) -> Lookup:
    """Materialize a lookup table and record its size. ``weight`` is the effective row count of a row with an array."""
    size = count("*") if weight is None else F.sum(weight)
    materialized, metrics = materialize_with_metrics(table, label, options, size=size)
    return Lookup(materialized, metrics["size"] or 0, keys)


def with_lookup_column(
    df: DataFrame, output_col: str, join_key: Column, lookup: Lookup
) -> DataFrame:
    """Add the lookup's ``value`` for ``join_key`` (null if unmatched) as ``output_col``, which must not already exist."""
    wrapped = df.select(struct("*").alias("row"), join_key.alias("key"))
    return lookup.join(wrapped).select("row.*", col("value").alias(output_col))

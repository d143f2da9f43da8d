"""Helpers for processing Arrow batches on executors."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Bytes of text, or list elements, that a task processes at once. Working memory is a small multiple of this.
SLICE_SIZE = 2 * 1024**2


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _value_lengths(column: pa.Array) -> pa.Array:
    lengths = (
        pc.list_value_length(column)
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    return lengths.fill_null(0)


def _find_split_points(lengths: pa.Array, size: int) -> list[int]:
    slice_ids = lengths_to_offsets(lengths)[:-1] // size
    return (np.flatnonzero(np.diff(slice_ids)) + 1).tolist()


def iter_slices(column: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Split a string or list array at row boundaries into slices of about ``size`` bytes or elements."""
    return (
        slice(start, end)
        for start, end in pairwise(
            [0, *_find_split_points(_value_lengths(column), size), len(column)]
        )
    )


def iter_slices_by_key(
    column: pa.Array, keys: pa.Array, size: int = SLICE_SIZE
) -> Iterator[tuple[int, np.ndarray]]:
    """Group rows by key and split each group like ``iter_slices``. Yield each slice's key and row indices."""
    lengths = _value_lengths(column)
    keys = keys.to_numpy()
    for key in np.unique(keys):
        row_indices = np.flatnonzero(keys == key)
        for slice_indices in np.split(
            row_indices, _find_split_points(lengths.take(row_indices), size)
        ):
            yield key, slice_indices


def sliced_udf(
    func: Callable[..., pa.Array], return_type: str, size: int = SLICE_SIZE
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to one slice of a batch at a time, sized by its first argument."""

    def apply(*columns: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [
                func(*(column[rows] for column in columns))
                for rows in iter_slices(columns[0], size)
            ]
        )
        pa.default_memory_pool().release_unused()
        return result

    return arrow_udf(apply, return_type)


def per_text_udf(func: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` per row, for native libraries that process one string at a time."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    return sliced_udf(
        lambda *columns: pa.array(
            map(func, *(column.to_pylist() for column in columns)), arrow_type
        ),
        return_type,
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated string bytes and the offsets of each string."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def concat_list_segments(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists in each segment into a single list."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


class WorkerSingleton:
    """Broadcasts plain data of bounded size and lazily builds an object from it once per Python worker."""

    def __init__(self, spark: SparkSession, data: Any, factory: Callable[[Any], Any]):
        self._shared = spark.sparkContext.broadcast({"data": data})
        self._build = factory

    def get(self) -> Any:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["data"])
        return cache["built"]

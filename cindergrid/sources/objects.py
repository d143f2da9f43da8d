"""List, read and write whole files on executors.

Spark's built-in readers skip empty files and names that start with a dot or an underscore, and its text writer
appends a trailing line feed. To preserve file names and contents exactly, these functions use PyArrow's
file systems instead, which support local storage, HDFS, S3 and GCS.
"""

import os
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from cindergrid.execution import repartition_by_row_count
from cindergrid.sources.files import qualified_path

LISTING_SCHEMA = pa.schema(
    {"name": pa.string(), "n_bytes": pa.int64(), "modified_ns": pa.int64()}
)

# Approximate amount of text a task buffers before yielding a batch.
BATCH_BYTES = 8 * 1024**2


def _uri(spark: SparkSession, folder: str) -> str:
    scheme, _, rest = qualified_path(spark, folder).partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"


def list_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the files under ``folder`` with their relative ``name``, ``n_bytes`` and ``modified_ns``.

    The driver lists only the top level. Executors list the subfolders.
    """
    uri = _uri(spark, folder)

    def list_recursively(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for info in fs.get_file_info(batch["path"].to_pylist()):
                is_folder = info.type == FileType.Directory
                entries = (
                    fs.get_file_info(FileSelector(info.path, recursive=True))
                    if is_folder
                    else [info]
                )
                files = [
                    (os.path.relpath(e.path, root), e.size, e.mtime_ns)
                    for e in entries
                    if e.is_file
                ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(files, pa.struct(LISTING_SCHEMA))
                )

    driver_fs, root_path = FileSystem.from_uri(uri)
    top_level_paths = pa.array(
        [entry.path for entry in driver_fs.get_file_info(FileSelector(root_path))],
        pa.string(),
    )
    top_level_paths = repartition_by_row_count(
        spark.createDataFrame(pa.table({"path": top_level_paths})), "path"
    )
    return top_level_paths.mapInArrow(
        list_recursively, "name string, n_bytes bigint, modified_ns bigint"
    )


def read_objects(files: DataFrame, folder: str) -> DataFrame:
    """Add a ``body`` column containing the text of the file at ``<folder>/<name>``."""
    uri = _uri(files.sparkSession, folder)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            bodies, n_bytes = [], 0
            for end, name in enumerate(batch["name"].to_pylist(), 1):
                with fs.open_input_file(f"{root}/{name}") as file:
                    bodies.append(file.read().decode(errors="replace"))
                n_bytes += len(bodies[-1])
                if n_bytes >= BATCH_BYTES or end == len(batch):
                    yield batch[end - len(bodies) : end].append_column(
                        "body", pa.array(bodies)
                    )
                    bodies, n_bytes = [], 0

    return repartition_by_row_count(files, "name").mapInArrow(
        read_batches, f"{files.schema.toDDL()}, body string"
    )


def write_objects(files: DataFrame, folder: str) -> DataFrame:
    """Return the rows without ``body``, writing each body to ``<folder>/<name>`` when the result is evaluated.

    Each body is written to a hidden temporary file and then moved, so readers and task retries never see partial files.
    """
    uri = _uri(files.sparkSession, folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, body in zip(batch["name"].to_pylist(), batch["body"]):
                parent = os.path.dirname(f"{root}/{name}")
                fs.create_dir(parent)
                with fs.open_output_stream(
                    temp_path := f"{parent}/.{uuid.uuid4().hex}.tmp"
                ) as file:
                    file.write(body.as_buffer())
                fs.move(temp_path, f"{root}/{name}")
            yield batch.drop_columns("body")

    return files.mapInArrow(write_batches, files.drop("body").schema)

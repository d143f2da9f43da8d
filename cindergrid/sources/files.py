"""File utilities built on the Hadoop FileSystem API, so paths resolve as they do in Spark."""

import uuid
from collections.abc import Iterable
from contextlib import closing
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder contains a ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def list_folder_names(spark: SparkSession, folder: str) -> list[str]:
    fs, hadoop_path = _resolve(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including its scheme and host."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_files_fingerprint(spark: SparkSession, file_uris: Iterable[str]) -> tuple:
    """Fingerprint a small set of files by path, size and modification time."""
    entries = (_resolve(spark, unquote(uri)) for uri in sorted(file_uris))
    statuses = (fs.getFileStatus(hadoop_path) for fs, hadoop_path in entries)
    return tuple(
        (status.getPath().toString(), status.getLen(), status.getModificationTime())
        for status in statuses
    )


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a text file into memory. Return "" if it is missing or fails its checksum, as after a torn write."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        try:
            return bytes(stream.readAllBytes()).decode(errors="replace")
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() != "ChecksumException":
                raise
            return ""


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


class TemporaryFolder:
    """A new, uniquely named folder that is deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve(spark, self.path)
        if self._file_system.exists(self._location):
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)

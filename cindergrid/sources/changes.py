"""Detect changes to an input table since a job's last run.

Files are identified by path, size and modification time, so change detection never opens unchanged files.
Only file names and dates are collected to the driver, never data rows.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, isnull, xxhash64

from cindergrid.functions.dates import isin_null_safe
from cindergrid.sources.commits import CommittedTable, Manifest
from cindergrid.sources.scratch import materialize

FILE_KEY = ["file", "file_size", "modified_at"]
FILE_METADATA = (
    "_metadata.file_path AS file",
    "_metadata.file_size",
    "_metadata.file_modification_time AS modified_at",
)


def filter_by_files(df: DataFrame, files: DataFrame) -> DataFrame:
    """Filter a scan to the given files. Spark prunes the other files at planning time."""
    return df.filter(
        col("_metadata.file_path").isin(files.agg(collect_set("file")).first()[0])
    )


def list_files(df: DataFrame, path: str) -> DataFrame:
    """List metadata for the input files of ``df`` under ``path``, without reading their contents."""
    files = df.sparkSession.read.format("binaryFile").load(
        path, recursiveFileLookup=True
    )
    # Files that arrived after the scan was planned are deferred to the next run.
    in_scan = col("_metadata.file_name").isin(
        [file.rpartition("/")[2] for file in df.inputFiles()]
    )
    return files.filter(in_scan).selectExpr(*FILE_METADATA)


class DayChangeTracker:
    """Track which days of a table had rows inserted, deleted or updated since the last ``commit``.

    A catalog stores a checksum per file and day, and is refreshed by reading only new and rewritten files.
    Rows that only moved between files do not count as a change. ``days`` is None on the first run.
    """

    def __init__(self, df: DataFrame, path: str, day: str, catalog_path: str):
        spark = df.sparkSession
        self._rows, self._day = df, day
        self._table = CommittedTable(spark, catalog_path)
        self._begun = Manifest(spark, f"{catalog_path}/_begun")
        self._run = self._table.notes().get("run", 0) + 1
        self.days: list[dt.date | None] | None = None
        if self._run == 1:
            self._catalog = self._checksums(df)
            return

        previous = self._table.read()
        files = materialize(list_files(df, path), "input-files")
        updates = self._checksums(
            filter_by_files(df, files.join(previous, FILE_KEY, "left_anti"))
        )
        self._catalog = materialize(
            previous.join(files, FILE_KEY, "left_semi").unionByName(updates),
            "day-checksums",
        )
        by_day = self._catalog.unionByName(
            previous.withColumn("checksum", -col("checksum"))
        ).groupBy("day")
        changed = (
            by_day.agg(F.sum("checksum").alias("change"))
            .filter("change != 0")
            .selectExpr("string(day)")
        )
        # An interrupted run may have written days whose input has since been reverted.
        started = self._begun.read()
        days = {row[0] for row in changed.collect()} | set(
            started["days"] if started.get("run") == self._run else ()
        )
        self._begun.write(run=self._run, days=list(days))
        self.days = [day and dt.date.fromisoformat(day) for day in days]

    def _checksums(self, df: DataFrame) -> DataFrame:
        """Compute an order-independent checksum of the rows for each file and day."""
        # xxhash64 skips nulls, so include null flags to detect a value moving to an adjacent column.
        row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast(
            "decimal(38, 0)"
        )
        hashed = df.select(
            *map(expr, FILE_METADATA),
            col(self._day).alias("day"),
            row_hash.alias("checksum"),
        )
        return hashed.groupBy(*FILE_KEY, "day").agg(F.sum("checksum").alias("checksum"))

    def rows(self) -> DataFrame:
        """Return all current rows for the changed days, scanning only the files that contain them."""
        if self.days is None:
            return self._rows
        matching_files = self._catalog.filter(isin_null_safe("day", self.days))
        return filter_by_files(self._rows, matching_files).filter(
            isin_null_safe(self._day, self.days)
        )

    def commit(self) -> None:
        self._table.commit(self._catalog, run=self._run)

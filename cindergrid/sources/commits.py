"""Atomic commits for file systems that support neither renames nor locks.

Manifests and table parts are double-buffered as editions 0 and 1. Writers only overwrite the inactive edition,
so an interrupted write leaves the active one intact, and no old versions accumulate or need cleanup.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set

from cindergrid.sources.files import read_small_file, write_small_file
from cindergrid.sources.sinks import create_empty_df, replace_partitions, write_table

# Name of the single part in an unpartitioned table.
FULL_TABLE_PART = "whole"


class Manifest:
    """A small JSON record stored in two alternating files. The valid one with the higher ``number`` is current."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._files = [f"{folder}/_manifest-{edition}.json" for edition in (0, 1)]

    def read(self) -> dict:
        """Return the latest valid record, or an empty dict before the first write."""
        records = []
        for file in self._files:
            try:
                records.append(json.loads(read_small_file(self._spark, file)))
            except json.JSONDecodeError:
                continue
        return max(records, key=lambda record: record["number"], default={})

    def write(self, **fields) -> None:
        version = self.read().get("number", -1) + 1
        write_small_file(
            self._spark,
            self._files[version % 2],
            json.dumps(fields | {"number": version}),
        )


class CommittedTable:
    """A Parquet table of named partitions (parts), any number of which can be replaced in one atomic commit.

    The manifest points to the active folder of each part, ``_parts/part=<name>/edition=<0 or 1>``. A reader
    sees a consistent snapshot until one of the parts it reads has been replaced twice.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = f"{path}/_parts"
        self._manifest = Manifest(spark, path)

    def notes(self) -> dict:
        """Return the metadata recorded with the last commit."""
        return self._manifest.read().get("notes", {})

    def parts(self) -> list[str]:
        return list(self._manifest.read().get("editions", {}))

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the committed rows. If ``parts`` is given, other parts are pruned without listing their folders."""
        manifest = self._manifest.read()
        if not manifest:
            raise FileNotFoundError(f"nothing has been committed to {self._root}")
        editions = manifest["editions"]
        names = editions if parts is None else editions.keys() & set(parts)
        folders = [
            f"{self._root}/part={name}/edition={editions[name]}"
            for name in sorted(names)
        ]
        if not folders:
            return create_empty_df(self.spark, manifest["schema"])
        return self.spark.read.schema(manifest["schema"]).parquet(*folders)

    def commit(
        self,
        df: DataFrame,
        part: Column | None = None,
        keep_others: bool = False,
        **notes,
    ) -> None:
        """Overwrite the table, or only the parts present in ``df`` if ``keep_others`` is set.

        ``part`` gives each row's part name, such as a date. It must be safe to use in a path without escaping.
        """
        current = self._manifest.read().get("editions", {})
        edition_zero_parts = [name for name, edition in current.items() if edition == 0]
        if part is None:
            names = [FULL_TABLE_PART]
            write_table(
                df,
                f"{self._root}/part={FULL_TABLE_PART}/edition={int(FULL_TABLE_PART in edition_zero_parts)}",
            )
        else:
            metrics = Observation()
            tagged = df.withColumns(
                {"part": part, "edition": part.isin(edition_zero_parts).cast("int")}
            )
            replace_partitions(
                tagged,
                self._root,
                ["part", "edition"],
                (metrics, collect_set("part").alias("names")),
            )
            names = metrics.get["names"]
        editions = (current if keep_others else {}) | {
            name: int(name in edition_zero_parts) for name in names
        }
        self._manifest.write(
            schema=df.schema.toNullable().toDDL(), editions=editions, notes=notes
        )


def overwrite_committed_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite an entire committed table and read it back."""
    table = CommittedTable(df.sparkSession, path)
    table.commit(df)
    return table.read()

"""Crash-safe, in-place updates of a partitioned Parquet table."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set

from cindergrid.sources.commits import Manifest
from cindergrid.sources.files import exists, list_folder_names
from cindergrid.sources.sinks import create_empty_df, replace_partitions, write_table


class UpsertTable:
    """A plain Parquet table where each update rewrites only the affected partitions.

    New partitions are fully staged before they replace the old ones. After an interruption, the next
    update completes the staged one first. The last update id is recorded and a retry of that update
    is skipped, so even incrementing counts is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, partition: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition = partition
        self._staging = f"{path}/_staging"
        self._last_update = Manifest(spark, path)

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        if not exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        df = self.spark.read.schema(self.schema).parquet(self.path)
        return (
            df
            if partitions is None
            else df.filter(col(self.partition).isin(list(partitions)))
        )

    def partitions(self) -> list[str]:
        prefix = f"{self.partition}="
        return [
            name.removeprefix(prefix)
            for name in list_folder_names(self.spark, self.path)
            if name.startswith(prefix)
        ]

    def replace(self, df: DataFrame) -> None:
        write_table(df, self.path, [self.partition])

    def recover(self) -> None:
        """Complete an update that was staged but not fully applied."""
        update = self._last_update.read()
        if update.get("is_staged"):
            staged_df = self.spark.read.schema(self.schema).parquet(self._staging)
            replace_partitions(staged_df, self.path, [self.partition])
            for name in update["emptied"]:
                write_table(
                    staged_df.limit(0).drop(self.partition),
                    f"{self.path}/{self.partition}={name}",
                )
            self._last_update.write(update_id=update["update_id"])

    def update(
        self,
        update_id: int | str,
        build_partitions: Callable[[], DataFrame],
        affected_partitions: Iterable = (),
    ) -> None:
        """Overwrite every partition that ``build_partitions`` returns rows for. The callback may read this table.

        Any of ``affected_partitions`` for which it returns no rows is truncated.
        """
        self.recover()
        if self._last_update.read().get("update_id") == update_id:
            return
        observation = Observation()
        write_table(
            build_partitions().observe(
                observation, collect_set(self.partition).alias("filled")
            ),
            self._staging,
        )
        empty_partitions = sorted(
            set(affected_partitions) - set(observation.get["filled"])
        )
        self._last_update.write(
            update_id=update_id, is_staged=True, emptied=empty_partitions
        )
        self.recover()

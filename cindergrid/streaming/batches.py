"""Micro-batch processing with exactly-once semantics.

Spark replays an interrupted batch with the same id and rows, so every write here is keyed by batch
id. Batch 0 reinitializes its tables, because the stream is then starting from the first file.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit
from pyspark.sql.types import StructType

from cindergrid.functions.dates import UNDATED, month_partition, month_name
from cindergrid.operators.joins import null_safe_join
from cindergrid.settings import LEDGER_BATCHES
from cindergrid.sources.commits import CommittedTable
from cindergrid.sources.scratch import materialize_with_metrics, scratch_scope
from cindergrid.sources.sinks import publish_table
from cindergrid.sources.upserts import UpsertTable


def run_batches(
    stream: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    mode: str = "append",
) -> None:
    """Process all available data in micro-batches, then return.

    With a trigger interval such as ``every="30 seconds"``, poll for new data until the query is stopped.
    """

    def process_in_scope(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            process_batch(batch, batch_id)

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint_path
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer.trigger(**trigger).foreachBatch(process_in_scope).start().awaitTermination()


def merge_batch(
    table: UpsertTable,
    changes: DataFrame,
    batch_id: int,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge a batch's changes into the table.

    ``merge_fn`` aggregates rows in the table's schema by key, whether they are existing or new.
    """
    if batch_id == 0:
        table.replace(merge_fn(changes))
        return
    # Consume the batch even if its update was already applied: a stateful stream only saves its state when read.
    merged_changes, metrics = materialize_with_metrics(
        merge_fn(changes), "changes", partitions=collect_set(table.partition)
    )
    table.update(
        batch_id,
        lambda: merge_fn(table.read(metrics["partitions"]).unionByName(merged_changes)),
    )


def _date_partition() -> Column:
    return coalesce(col("date").cast("string"), lit(UNDATED))


class DeduplicationLedger:
    """A store of all distinct rows seen so far, each with the ``month`` of its ``date`` and its first ``batch_id``.

    Replaces ``dropDuplicates``, whose state is unbounded without a watermark. Recent batches are stored in a
    ring buffer of folders. When it is full, they are compacted into one partition per date in a single commit.
    The folder count therefore never exceeds twice the number of dates plus the ring size, and a batch reads
    only its own dates.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.columns = schema.names
        self._compacted = CommittedTable(spark, path)
        self._last_batch = 0

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        """Return the rows up to and including the last recorded batch, optionally filtered by month."""
        if months is None:
            return self._read(None)
        months = list(months)
        dates = [date for date in self._compacted.parts() if month_name(date) in months]
        return self._read(dates).filter(col("month").isin(months))

    def admit(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Record and return the distinct rows not seen in any earlier batch."""
        incoming_df = df.select(*self.columns).distinct()
        incoming_df = incoming_df.withColumns(
            {"month": month_partition("date"), "batch_id": lit(batch_id).cast("bigint")}
        )
        if batch_id == 0:
            self._compacted.commit(
                incoming_df,
                _date_partition(),
                through=0,
                ring=LEDGER_BATCHES.get(self.spark),
            )
            return self.read()

        self._last_batch = batch_id - 1
        notes = self._compacted.notes()
        if self._last_batch - notes["through"] == notes["ring"]:
            self._compact(notes)
        incoming_df, metrics = materialize_with_metrics(
            incoming_df, "arrivals", dates=collect_set(_date_partition())
        )
        existing_df = self._read(metrics["dates"]).filter(
            _date_partition().isin(list(metrics["dates"]))
        )
        new_df = null_safe_join(
            incoming_df, existing_df.select(*self.columns), self.columns, "left_anti"
        )
        self._last_batch = batch_id
        return publish_table(new_df, self._recent_folders()[-1])

    def _recent_folders(self) -> list[str]:
        notes = self._compacted.notes()
        return [
            f"{self.path}/_recent/{n % notes['ring']}"
            for n in range(notes["through"] + 1, self._last_batch + 1)
        ]

    def _read(self, dates: Iterable[str] | None) -> DataFrame:
        """Return the compacted rows for the given dates, plus all uncompacted rows."""
        compacted_df = self._compacted.read(dates)
        folders = self._recent_folders()
        return (
            compacted_df.union(
                self.spark.read.schema(compacted_df.schema).parquet(*folders)
            )
            if folders
            else compacted_df
        )

    def _compact(self, notes: dict) -> None:
        dates = self._read([]).agg(collect_set(_date_partition())).first()[0]
        self._compacted.commit(
            self._read(dates),
            _date_partition(),
            keep_others=True,
            **notes | {"through": self._last_batch},
        )


def join_runs_or_defer(
    df: DataFrame, runs: DataFrame, path: str, batch_id: int
) -> DataFrame:
    """Join a batch to its runs, buffering rows with no matching run at ``path`` for a later batch.

    The join result is committed, so a replayed batch returns the same rows even if more runs have arrived since.
    """
    joined_table = CommittedTable(df.sparkSession, path)
    if batch_id == 0 or joined_table.notes()["batch_id"] != batch_id:
        if batch_id:
            df = df.union(
                joined_table.read().filter("started_at IS NULL").select(*df.columns)
            )
        joined_table.commit(df.join(runs, "run_id", "left"), batch_id=batch_id)
    return joined_table.read().filter("started_at IS NOT NULL")


def with_trigger_stream(stream: DataFrame, trigger_stream: DataFrame) -> DataFrame:
    """Make new data in ``trigger_stream`` also trigger a micro-batch of ``stream``, without adding any rows."""
    return stream.unionByName(
        trigger_stream.filter(lit(False)).select(), allowMissingColumns=True
    )

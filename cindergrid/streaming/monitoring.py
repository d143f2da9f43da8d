"""Fire feed monitoring: activity per satellite, episodes per county and outages per source."""

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    lit,
    struct,
    when,
    window,
    xxhash64,
)

from cindergrid.functions.dates import (
    epoch_minute,
    month_partition,
    month_name,
    detection_timestamp,
)
from cindergrid.operators.fires import COUNTY_DAY_KEY, parse_county_id, is_confident
from cindergrid.operators.ordered import with_preceding_count
from cindergrid.operators.runs import RUN_ORDER, is_successful_response
from cindergrid.sources.scratch import materialize_with_metrics, output_folder
from cindergrid.sources.tables import read_table, stream_table
from cindergrid.sources.upserts import UpsertTable
from cindergrid.streaming.batches import (
    DeduplicationLedger,
    merge_batch,
    run_batches,
    join_runs_or_defer,
    with_trigger_stream,
)

SPAN_LENGTH, SPAN_STEP = "24 hours", "6 hours"

# An inactivity gap longer than this ends a county's episode.
EPISODE_GAP_HOURS = 36

ATTEMPT_ORDER = [*RUN_ORDER, "fetch_id"]


def stream_fire_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count detections per satellite in 24-hour windows that slide every six hours.

    Updated windows are upserted into ``satellite_activity``. The state is only four small rows per
    satellite and day, so it can be retained indefinitely and late rows are never dropped.
    """
    output_root = output_folder(spark, out_dir)
    key_cols = ["satellite", "span_start", "month"]
    metric_cols = ["n_rows", "n_confident", "confident_frp"]
    schema = "satellite string, span_start timestamp_ntz, n_rows bigint, n_confident bigint, confident_frp double"
    table = UpsertTable(
        spark, f"{output_root}/satellite_activity", f"{schema}, month string", "month"
    )
    windowed_counts = (
        stream_table(spark, data_dir, "fire_detections")
        .withColumn("seen_at", detection_timestamp())
        .groupBy("satellite", window("seen_at", SPAN_LENGTH, SPAN_STEP))
        .agg(
            count("*").alias("n_rows"),
            count_if(is_confident()).alias("n_confident"),
            F.sum(when(is_confident(), col("frp"))).alias("confident_frp"),
        )
        .select("satellite", col("window.start").alias("span_start"), *metric_cols)
        .withColumn("month", month_partition("span_start"))
    )

    def get_latest_counts(df: DataFrame) -> DataFrame:
        # A window's row count only increases, so the version with the highest count is the latest.
        return (
            df.groupBy(*key_cols)
            .agg(F.max(struct(*metric_cols)).alias("counts"))
            .select(*key_cols, "counts.*")
        )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(table, batch, batch_id, get_latest_counts)

    run_batches(
        windowed_counts,
        f"{output_root}/checkpoints/satellite_activity",
        upsert_batch,
        every,
        mode="update",
    )
    return table.read().drop("month")


def _merge_episodes(intervals: DataFrame) -> DataFrame:
    """Merge a county's activity intervals that overlap or are at most ``EPISODE_GAP_HOURS`` apart."""
    county_window = Window.partitionBy("geoid").orderBy("first_seen", "last_seen")
    previous_max_end = F.max(epoch_minute("last_seen")).over(
        county_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opens",
            epoch_minute("first_seen") - previous_max_end > EPISODE_GAP_HOURS * 60,
        )
        .withColumn("episode", count_if("opens").over(county_window))
        .groupBy("geoid", "episode")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("n_sightings").alias("n_sightings"),
            F.max("max_frp").alias("max_frp"),
        )
        .withColumn(
            "months",
            concat_ws("_", month_partition("first_seen"), month_partition("last_seen")),
        )
        .drop("episode")
    )


def stream_fire_episodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each county's confident detections into episodes separated by gaps of over 36 hours.

    A late detection can merge two rows of ``fire_episodes`` into one. The table is partitioned by episode
    start and end month, and a batch rewrites only the partitions near its own dates.
    """
    output_root = output_folder(spark, out_dir)
    detections = (
        stream_table(spark, data_dir, "fire_detections")
        .filter(is_confident())
        .withColumns(
            {
                "geoid": parse_county_id(),
                "date": col("acq_date"),
                "seen_at": detection_timestamp(),
            }
        )
        .select(*COUNTY_DAY_KEY, "seen_at", "latitude", "longitude", "frp")
        .dropna(subset=["geoid", "seen_at"])
    )
    ledger = DeduplicationLedger(
        spark, f"{output_root}/fire_episodes_ledger", detections.drop("frp").schema
    )
    schema = "geoid bigint, first_seen timestamp_ntz, last_seen timestamp_ntz, n_sightings bigint, max_frp double"
    table = UpsertTable(
        spark, f"{output_root}/fire_episodes", f"{schema}, months string", "months"
    )

    def update_episodes(batch: DataFrame, batch_id: int) -> None:
        # Only new detections are counted, but a duplicate can still raise the maximum radiative power.
        new_detections = ledger.admit(batch, batch_id).withColumn("is_new", lit(True))
        # A day is shorter than the gap, so it never spans two episodes and can be pre-aggregated.
        daily_activity = (
            batch.unionByName(new_detections, allowMissingColumns=True)
            .groupBy(*COUNTY_DAY_KEY)
            .agg(
                F.min("seen_at").alias("first_seen"),
                F.max("seen_at").alias("last_seen"),
                count("is_new").alias("n_sightings"),
                F.max("frp").alias("max_frp"),
            )
        )
        if batch_id == 0:
            table.replace(_merge_episodes(daily_activity))
            return
        daily_activity, metrics = materialize_with_metrics(
            daily_activity, "active-days", dates=collect_set("date")
        )
        max_gap = dt.timedelta(days=math.ceil(EPISODE_GAP_HOURS / 24))
        nearby_months = {
            month_name(date + sign * max_gap)
            for date in metrics["dates"]
            for sign in (-1, 1)
        }
        month_ranges = (name.split("_") for name in table.partitions())
        affected_partitions = [
            f"{first}_{last}"
            for first, last in month_ranges
            if any(first <= month <= last for month in nearby_months)
        ]
        table.update(
            batch_id,
            lambda: _merge_episodes(
                table.read(affected_partitions)
                .drop("months")
                .union(daily_activity.drop("date"))
            ),
            affected_partitions,
        )

    run_batches(
        detections, f"{output_root}/checkpoints/fire_episodes", update_episodes, every
    )
    return table.read().drop("months")


def _find_outages(attempts: DataFrame) -> DataFrame:
    """Group each source's consecutive failed attempts into outages (gaps and islands).

    Attempts with the same number of preceding successes form one failure streak plus the success that ends it.
    """
    is_down = col("is_down")
    first_failure = F.min(when(is_down, struct(*ATTEMPT_ORDER)))
    return (
        with_preceding_count(
            attempts, "successes", ["source"], ATTEMPT_ORDER, counted=~is_down
        )
        .groupBy("source", "successes")
        .agg(
            first_failure.alias("first"),
            count_if(is_down).alias("n_failures"),
            F.min(when(~is_down, col("started_at"))).alias("recovered_at"),
        )
        .filter("n_failures > 0")
        .select(
            "source",
            "first",
            "n_failures",
            "recovered_at",
            xxhash64("source").alias("source_hash"),
        )
    )


def stream_source_outages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each satellite source's consecutive failed downloads in ``source_outages``, including ongoing outages.

    A late success can split an outage, so a batch recomputes each of its sources from that source's earliest
    new attempt. A fetch that arrives before its run is deferred until the run is available.
    """
    output_root = output_folder(spark, out_dir)
    fetches = stream_table(spark, data_dir, "fire_fetches").withColumn(
        "is_down", ~is_successful_response()
    )
    fetches = fetches.select("source", "run_id", "fetch_id", "is_down")

    def read_runs() -> DataFrame:
        return read_table(spark, data_dir, "ingest_runs").selectExpr(
            *RUN_ORDER, "job", "date(started_at) AS date"
        )

    ledger = DeduplicationLedger(
        spark,
        f"{output_root}/source_outages_ledger",
        fetches.join(read_runs(), "run_id").drop("job").schema,
    )
    first_failure_type = (
        "struct<started_at: timestamp_ntz, run_id: bigint, fetch_id: bigint>"
    )
    schema = f"source string, first {first_failure_type}, n_failures bigint, recovered_at timestamp_ntz, source_hash bigint"
    table = UpsertTable(spark, f"{output_root}/source_outages", schema, "source_hash")

    def recompute_outages(new_attempts: DataFrame) -> DataFrame:
        earliest_attempts = new_attempts.groupBy("source").agg(
            F.min(struct(*ATTEMPT_ORDER)).alias("earliest")
        )
        existing_outages = table.read().join(earliest_attempts, "source")
        is_unaffected = (col("recovered_at") < col("earliest.started_at")).eqNullSafe(
            True
        )
        candidate_starts = (
            existing_outages.filter(~is_unaffected)
            .select("source", "first")
            .union(earliest_attempts)
        )
        recompute_starts = candidate_starts.groupBy("source").agg(
            F.min("first").alias("since")
        )
        recent_attempts = ledger.read().filter(
            col("month")
            >= recompute_starts.agg(month_partition(F.min("since.started_at"))).scalar()
        )
        recent_attempts = recent_attempts.join(recompute_starts, "source").filter(
            struct(*ATTEMPT_ORDER) >= col("since")
        )
        return _find_outages(recent_attempts).unionByName(
            existing_outages.filter(is_unaffected).drop("earliest")
        )

    def update_outages(batch: DataFrame, batch_id: int) -> None:
        attempts = join_runs_or_defer(
            batch, read_runs(), f"{output_root}/waiting_fetches", batch_id
        ).filter("job = 'fire'")
        new_attempts = ledger.admit(attempts, batch_id)
        if batch_id:
            table.update(batch_id, lambda: recompute_outages(new_attempts))
        else:
            table.replace(_find_outages(new_attempts))

    stream = with_trigger_stream(fetches, stream_table(spark, data_dir, "ingest_runs"))
    run_batches(
        stream, f"{output_root}/checkpoints/source_outages", update_outages, every
    )
    return table.read().selectExpr(
        "source",
        "first.run_id AS first_run_id",
        "first.started_at AS down_at",
        "n_failures",
        "recovered_at",
    )

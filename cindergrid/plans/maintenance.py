"""Incremental loads and merges for the stored tables. Each job is idempotent and writes to its own copy."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, when

from cindergrid.execution import run_concurrently, repartition_small_input
from cindergrid.functions.dates import isin_null_safe, month_partition, month_name
from cindergrid.operators.fires import (
    COUNTY_DAY_KEY,
    get_distinct_fires,
    aggregate_fires_by_county_day,
    parse_county_id,
)
from cindergrid.operators.joins import null_safe_join
from cindergrid.plans.enrichment import enriched_rows, read_landed_rows
from cindergrid.schemas import WEATHER_SCHEMA
from cindergrid.sources.changes import (
    FILE_KEY,
    DayChangeTracker,
    filter_by_files,
    list_files,
)
from cindergrid.sources.commits import CommittedTable
from cindergrid.sources.files import exists
from cindergrid.sources.scratch import (
    materialize,
    materialize_with_metrics,
    output_folder,
    scratch_scope,
)
from cindergrid.sources.sinks import (
    read_with_schema_of,
    replace_day,
    replace_partitions,
    seed_table,
)
from cindergrid.sources.tables import read_table, table_path
from cindergrid.sources.upserts import UpsertTable
from cindergrid.sources.weather_csv import validate_objects, parse_valid_objects

SUMMARY_SCHEMA = "geoid bigint, date date, num_fires bigint, avg_bright double, avg_frp double, month string"


def load_fire_table(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Overwrite the landed days in ``<out>/fire_table``, seeded from the stored history, and return the table.

    Subsequent loads read only the landed files that contain a new or changed day. A day removed from the
    landing data reverts to its stored rows. After an interruption, uncommitted days are reloaded.
    """
    path = f"{out}/fire_table"
    stored = read_table(spark, data_dir, "fire_detections")
    with scratch_scope(spark):
        changes = DayChangeTracker(
            read_landed_rows(spark, data_dir),
            table_path(data_dir, "fire_landed"),
            "run_date",
            f"{path}/_loaded",
        )
        landed = changes.rows()
        if changes.days != []:
            enriched, _ = run_concurrently(
                spark,
                lambda: enriched_rows(data_dir, landed),
                lambda: seed_table(stored, path, ["run_date"]),
            )
            replace_partitions(enriched, path, ["run_date"])
        if changes.days:
            for removed_day in set(changes.days) - set(
                landed.agg(collect_set("run_date")).first()[0]
            ):
                replace_day(
                    stored.filter(col("run_date") == removed_day), path, removed_day
                )
        table, _ = run_concurrently(
            spark, lambda: read_with_schema_of(stored, path), changes.commit
        )
    return table


def fire_table_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich landed detections with their counties and load them into ``fire_table``.

    Each landed day overwrites its entire partition, for all sources; other partitions are unchanged. Returns
    the row count and total FRP per day and county, and whether the day was kept, added or replaced.
    """
    table = load_fire_table(spark, data_dir, output_folder(spark, out_dir))
    stored = read_table(spark, data_dir, "fire_detections").select(
        "run_date", lit(False).alias("landed")
    )
    landed = read_landed_rows(spark, data_dir).select(
        "run_date", lit(True).alias("landed")
    )
    day_state = (
        when(F.min("landed"), "added")
        .when(F.max("landed"), "replaced")
        .otherwise("kept")
    )
    return (
        table.groupBy("run_date", parse_county_id().alias("geoid"))
        .agg(count("*").alias("n_rows"), F.sum("frp").alias("sum_frp"))
        .join(
            stored.union(landed).groupBy("run_date").agg(day_state.alias("day_state")),
            "run_date",
        )
    )


def weather_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate stored and incoming weather rows and merge them into ``merged_weather``.

    Only exact duplicates are dropped. Conflicting forecasts are retained, so risk scores match those of
    a plain append. ``is_new`` flags rows absent from the stored table. Subsequent runs read only new or
    modified input files, compare their rows against only the matching month partitions, and insert
    the missing rows.
    """
    path = f"{output_folder(spark, out_dir)}/merged_weather"
    merged_files = CommittedTable(spark, f"{path}/_merged")

    def read_unmerged(table_name: str) -> tuple[DataFrame, DataFrame]:
        df = read_table(spark, data_dir, table_name)
        files = list_files(df, table_path(data_dir, table_name))
        if merged_files.parts():
            df = filter_by_files(
                df, files.join(merged_files.read(), FILE_KEY, "left_anti")
            )
        return df, files

    (stored, stored_files), (events, event_files) = read_unmerged(
        "county_weather"
    ), read_unmerged("bucket_events")
    incoming = parse_valid_objects(validate_objects(repartition_small_input(events)))
    combined = stored.withColumn("is_new", lit(False)).union(
        incoming.withColumn("is_new", lit(True))
    )
    deduplicated = combined.groupBy(*WEATHER_SCHEMA).agg(
        F.min("is_new").alias("is_new")
    )
    # Partition by merge_id: appending to a shared directory would also commit files staged by a killed merge.
    inserts = deduplicated.withColumns(
        {"month": month_partition("date"), "merge_id": lit(f"m{uuid.uuid4().hex}")}
    )
    with scratch_scope(spark):
        if exists(spark, path):
            inserts, metrics = materialize_with_metrics(
                inserts, "incoming-weather", months=collect_set("month")
            )
            existing = read_with_schema_of(inserts, path).filter(
                col("month").isin(list(metrics["months"]))
            )
            inserts = null_safe_join(
                inserts,
                existing.select(*WEATHER_SCHEMA),
                list(WEATHER_SCHEMA),
                "left_anti",
            )
        replace_partitions(inserts, path, ["month", "merge_id"])
    merged_files.commit(stored_files.union(event_files))
    return read_with_schema_of(deduplicated, path)


def fire_county_day_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and changed daily batches into the county-day summary ``fire_days``.

    The first run aggregates all but the latest batch, then merges that batch. Subsequent runs merge every
    batch added, backfilled, replaced or removed since. Dates that these batches cover or previously covered
    are recomputed from all their rows, so the summary always matches a full refresh. ``row_state``
    indicates whether this run inserted a county-day, increased its count, or did neither.
    """
    table = UpsertTable(
        spark, f"{output_folder(spark, out_dir)}/fire_days", SUMMARY_SCHEMA, "month"
    )
    detections = read_table(spark, data_dir, "fire_detections")
    changes = DayChangeTracker(
        detections,
        table_path(data_dir, "fire_detections"),
        "acq_date",
        f"{table.path}/_merged",
    )

    def summarize(df: DataFrame) -> DataFrame:
        return aggregate_fires_by_county_day(get_distinct_fires(df)).withColumn(
            "month", month_partition("date")
        )

    affected_dates = changes.days
    if affected_dates is None:
        is_latest = col("run_date") == detections.agg(F.max("run_date")).first()[0]
        affected_dates = [
            row.acq_date
            for row in detections.filter(is_latest)
            .select("acq_date")
            .distinct()
            .collect()
        ]
        table.replace(summarize(detections.filter(~is_latest)))
    table.recover()

    months = set(map(month_name, affected_dates))
    existing = table.read(months)
    row_state = when(col("old_fires").isNull(), "inserted").when(
        col("num_fires") > col("old_fires"), "updated"
    )
    recomputed = summarize(
        changes.rows().filter(isin_null_safe("acq_date", affected_dates))
    )
    joined = null_safe_join(
        recomputed,
        existing.selectExpr(*COUNTY_DAY_KEY, "num_fires AS old_fires"),
        COUNTY_DAY_KEY,
        "left",
    )
    recomputed = materialize(
        joined.withColumn("row_state", row_state).drop("old_fires"), "recounted-days"
    )
    unchanged = existing.filter(
        ~isin_null_safe("date", affected_dates).eqNullSafe(True)
    )
    table.update(
        uuid.uuid4().hex,
        lambda: unchanged.unionByName(recomputed.drop("row_state")),
        months,
    )
    changes.commit()
    row_states = recomputed.select(*COUNTY_DAY_KEY, "row_state")
    return null_safe_join(
        table.read().drop("month"), row_states, COUNTY_DAY_KEY, "left"
    ).fillna({"row_state": "kept"})

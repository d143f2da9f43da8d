"""Streaming ingestion of weather objects, landed fire detections and forecast responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from cindergrid.execution import run_concurrently, repartition_small_input
from cindergrid.functions.dates import month_partition
from cindergrid.operators.runs import RUN_ORDER
from cindergrid.plans.counties import read_county_list
from cindergrid.plans.enrichment import get_county_map, parse_coordinates
from cindergrid.plans.weather_folder import append_weather_files
from cindergrid.schemas import FIRE_SCHEMA, MEASURES, WEATHER_SCHEMA, to_ddl
from cindergrid.sources.files import exists, make_folder
from cindergrid.sources.fire_files import path_day
from cindergrid.sources.forecast_json import first_day_columns, parse_responses
from cindergrid.sources.scratch import materialize, output_folder, scratch_path
from cindergrid.sources.sinks import replace_partitions, write_table
from cindergrid.sources.tables import read_table, stream_table
from cindergrid.sources.upserts import UpsertTable
from cindergrid.sources.weather_csv import (
    validate_objects,
    is_data_object,
    parse_valid_objects,
)
from cindergrid.streaming.batches import (
    merge_batch,
    run_batches,
    join_runs_or_defer,
    with_trigger_stream,
)

# Each row holds an entire object. Small row groups prevent a reader from loading thousands of them in one batch.
OBJECT_ROW_GROUPS = {"parquet.block.size": str(4 * 1024**2)}


def append_weather_objects(
    events: DataFrame, table_path: str, every: str | None = None
) -> DataFrame:
    """Load a stream of object events into ``table_path``, one ``load_id`` partition per batch, and return the table.

    Each object is read and validated once. Rejected objects are recorded in ``<table_path>_rejected``.
    """

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        objects = materialize(
            validate_objects(repartition_small_input(batch)),
            "checked-objects",
            OBJECT_ROW_GROUPS,
        )
        rejected_df = objects.filter("n_bad_lines > 0").drop("lines")
        run_concurrently(
            batch.sparkSession,
            lambda: write_table(
                rejected_df, f"{table_path}_rejected/load_id={batch_id}"
            ),
            lambda: write_table(
                parse_valid_objects(objects), f"{table_path}/load_id={batch_id}"
            ),
        )

    make_folder(events.sparkSession, table_path)
    run_batches(
        events.filter(is_data_object()),
        f"{table_path}/_checkpoint",
        append_batch,
        every,
    )
    return (
        events.sparkSession.read.schema(to_ddl(WEATHER_SCHEMA))
        .parquet(table_path)
        .select(*WEATHER_SCHEMA)
    )


def weather_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append the weather CSVs from new bucket events to ``loaded_weather``, ignoring other objects.

    Loading is all-or-nothing: one malformed line rejects the object. Nothing is deduplicated, so an
    event delivered twice is appended twice. With ``csv_dir``, new and modified files under that folder
    are loaded instead of ``bucket_events``, as in ``weather_folder_load``. A table cannot mix the two sources.
    """
    table_path = f"{output_folder(spark, out_dir)}/loaded_weather"
    if exists(spark, f"{table_path}/{'_checkpoint' if csv_dir else '_deliveries'}"):
        raise ValueError(
            f"{table_path} is loaded from {'events' if csv_dir else 'a folder'}"
        )
    if not csv_dir:
        return append_weather_objects(
            stream_table(spark, data_dir, "bucket_events"), table_path, every
        )
    if every:
        rate_stream = spark.readStream.format("rate").load()
        run_batches(
            rate_stream,
            scratch_path(spark, "ticks"),
            lambda *_: append_weather_files(spark, csv_dir, table_path),
            every,
        )
    return append_weather_files(spark, csv_dir, table_path).select(*WEATHER_SCHEMA)


def stream_fire_enrich(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Enrich landed detections with their county and append them to ``live_fires``, partitioned by day.

    Returns row counts per file and county, including how many rows used the nearest-border fallback.
    """
    table_path = f"{output_folder(spark, out_dir)}/live_fires"
    county_map = get_county_map(data_dir, read_table(spark, data_dir, "fire_landed"))

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        enriched_df = county_map.assign(batch).withColumns(
            {"run_date": path_day(), "batch_id": lit(batch_id)}
        )
        replace_partitions(enriched_df, table_path, ["run_date", "batch_id"])

    make_folder(spark, table_path)
    run_batches(
        parse_coordinates(stream_table(spark, data_dir, "fire_landed")),
        f"{table_path}/_checkpoint",
        append_batch,
        every,
    )
    schema = {
        "file_path": "string",
        **FIRE_SCHEMA,
        "county_geoid": "string",
        "distance_deg": "double",
    }
    return (
        spark.read.schema(to_ddl(schema))
        .parquet(table_path)
        .groupBy("file_path", "county_geoid")
        .agg(
            count("*").alias("n_rows"),
            count("distance_deg").alias("n_fallback"),
            F.max("frp").alias("max_frp"),
        )
    )


def stream_forecast_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest forecast for each county and day into ``current_forecasts``.

    Forecasts are ordered by run start time, not arrival time, so a late response never overwrites a
    newer one. Failed and malformed responses go to ``unusable_responses``. A response that arrives
    before its run is deferred until the run is available.
    """
    output_root = output_folder(spark, out_dir)
    counties = read_county_list(spark, data_dir)
    order_schema = {
        "started_at": "timestamp_ntz",
        "run_id": "bigint",
        "list_no": "bigint",
        "response_id": "bigint",
    }
    key_schema = {"geoid": "string", "date": "date", "month": "string"}
    schema = to_ddl(
        {
            **key_schema,
            **order_schema,
            **dict.fromkeys(MEASURES, "double"),
            "n_forecasts": "bigint",
        }
    )
    table = UpsertTable(spark, f"{output_root}/current_forecasts", schema, "month")

    def get_latest_forecasts(df: DataFrame) -> DataFrame:
        latest_forecast = F.max(struct(*order_schema, *MEASURES)).alias("winner")
        aggregated_df = df.groupBy(*key_schema).agg(
            latest_forecast, F.sum("n_forecasts").alias("n_forecasts")
        )
        return aggregated_df.select(*key_schema, "winner.*", "n_forecasts")

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        # Reload the runs for each batch so that a long-running stream picks up newly started ones.
        runs = read_table(spark, data_dir, "ingest_runs").select(*RUN_ORDER, "job")
        parsed_df = parse_responses(repartition_small_input(batch))
        parsed_df = materialize(
            parsed_df.withColumn("body", expr("if(problem IS NULL, NULL, body)")),
            "responses",
        )
        rejected_df = parsed_df.filter("problem IS NOT NULL").drop("elements")
        write_table(
            rejected_df, f"{output_root}/unusable_responses/batch_id={batch_id}"
        )
        matched_df = join_runs_or_defer(
            parsed_df.filter("problem IS NULL"),
            runs,
            f"{output_root}/waiting_responses",
            batch_id,
        )
        forecasts = (
            counties.pair(matched_df.filter("job = 'weather'"))
            .select(
                "geoid",
                *order_schema,
                *first_day_columns(col("element")),
                lit(1).alias("n_forecasts"),
            )
            .dropna(subset=["geoid", "date"])
        )
        merge_batch(
            table,
            forecasts.withColumn("month", month_partition("date")),
            batch_id,
            get_latest_forecasts,
        )

    responses = with_trigger_stream(
        *(
            stream_table(spark, data_dir, name)
            for name in ("forecast_responses", "ingest_runs")
        )
    )
    run_batches(
        responses, f"{output_root}/checkpoints/current_forecasts", upsert_batch, every
    )
    return table.read().select("geoid", "date", "run_id", *MEASURES, "n_forecasts")

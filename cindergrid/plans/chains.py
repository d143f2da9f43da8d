"""End-to-end pipelines that produce the risk table."""

from pyspark.sql import DataFrame, SparkSession

from cindergrid.execution import run_concurrently
from cindergrid.operators.fires import parse_county_id
from cindergrid.plans.counties import COUNTY_LIST, county_list_build
from cindergrid.plans.enrichment import fire_enrich
from cindergrid.plans.maintenance import load_fire_table
from cindergrid.plans.risk import publish_risk
from cindergrid.plans.weather_intake import WEATHER_FILES, weather_ingest
from cindergrid.sources.scratch import output_folder
from cindergrid.sources.sinks import publish_table, seed_table
from cindergrid.sources.tables import read_table, stream_table
from cindergrid.sources.weather_csv import read_weather_days
from cindergrid.streaming.loads import append_weather_objects


def risk_end_to_end(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the risk table from raw inputs: gazetteer, forecast responses, landed fires and borders.

    Each stage reads the upstream output and overwrites its own, so the pipeline is safe to rerun
    after an interruption. The fire stage is independent of the weather stages and runs concurrently.
    """
    output_root = output_folder(spark, out_dir)

    def build_weather() -> DataFrame:
        county_list_build(spark, data_dir, output_root)
        weather_ingest(
            spark,
            data_dir,
            output_root,
            county_json=f"{output_root}/{COUNTY_LIST}/json",
        )
        daily_weather = read_weather_days(spark, f"{output_root}/{WEATHER_FILES}").drop(
            "run_day"
        )
        return publish_table(
            daily_weather.withColumn("geoid", parse_county_id("geoid")),
            f"{output_root}/ingested_weather",
        )

    weather, fires = run_concurrently(
        spark, build_weather, lambda: fire_enrich(spark, data_dir, output_root)
    )
    return publish_risk(weather, fires, output_root)


def daily_catch_up(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally load newly landed data into copies of the stored tables, then republish risk.

    Each weather object is appended to ``weather_table`` exactly once, and landed dates are overwritten
    in ``fire_table``. ``risk`` is overwritten only after both loads succeed. Safe to rerun if interrupted.
    """
    output_root = output_folder(spark, out_dir)

    def load_weather() -> DataFrame:
        # Seed the existing history as load -1, ahead of the stream's first load.
        seed_table(
            read_table(spark, data_dir, "county_weather"),
            f"{output_root}/weather_table/load_id=-1",
        )
        return append_weather_objects(
            stream_table(spark, data_dir, "bucket_events"),
            f"{output_root}/weather_table",
        )

    weather, fires = run_concurrently(
        spark, load_weather, lambda: load_fire_table(spark, data_dir, output_root)
    )
    return publish_risk(weather, fires, output_root)

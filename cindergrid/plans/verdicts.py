"""Daily ingest status, for the scheduler that triggers the downloads."""

from pyspark.sql import DataFrame, Row, SparkSession

from cindergrid.functions.dates import Day, resolve_day
from cindergrid.operators.runs import summarize_daily_status
from cindergrid.plans.counties import read_county_list
from cindergrid.plans.fire_intake import build_fire_run_report
from cindergrid.plans.weather_intake import build_weather_run_report
from cindergrid.sources.scratch import output_folder
from cindergrid.sources.sinks import publish_table, report_path


def ingest_day_verdict(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the daily status of the fire and weather downloads to ``ingest_verdicts``.

    The day's latest run sets the status, so an earlier success never masks a later failure. ``exit_failure`` is set
    if that run failed completely; ``failed_units`` lists its failed sources or batches, even on partial success.
    """
    fire_status = summarize_daily_status("fire", build_fire_run_report(spark, data_dir))
    weather_status = summarize_daily_status(
        "weather",
        build_weather_run_report(spark, data_dir, read_county_list(spark, data_dir)),
    )
    return publish_table(
        fire_status.union(weather_status),
        f"{output_folder(spark, out_dir)}/ingest_verdicts",
    )


def read_ingest_status(
    spark: SparkSession, out_dir: str, job: str, day: Day
) -> Row | None:
    """Return the status of a just-completed single-day ``fire`` or ``weather`` ingest, or None if it had no runs."""
    report = spark.read.parquet(
        report_path(f"{out_dir}/{job}_ingest_report", resolve_day(day))
    )
    return summarize_daily_status(job, report).first()

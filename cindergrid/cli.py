"""Command-line interface: ``python -m cindergrid <job> --data <folder> [--out <folder>]``."""

import argparse
import datetime as dt
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cindergrid.functions.dates import ALL_DAYS, resolve_day
from cindergrid.jobs import IMPORT_JOBS, JOBS
from cindergrid.plans.fire_intake import fire_ingest
from cindergrid.plans.verdicts import read_ingest_status
from cindergrid.plans.weather_intake import weather_ingest
from cindergrid.session import build_session
from cindergrid.sources.scratch import output_folder, scratch_scope
from cindergrid.sources.sinks import write_table

log = logging.getLogger("cindergrid")

# Daily ingest jobs and their sources. The download status determines the job's exit code.
INGEST_SOURCES = {fire_ingest: "fire", weather_ingest: "weather"}

# Help text for the job parameters that are exposed as CLI options.
OPTION_HELP = {
    "day": "the day to run as yyyy-MM-dd, or 'all' (default: yesterday in UTC)",
    "csv_dir": "read CSV files below this folder instead of the table in the data folder",
    "county_json": "take the county list from this JSON file or folder instead of the gazetteer",
    "every": "keep running, and look for new files at this interval, such as '30 seconds'",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cindergrid", description="County-level fire and weather analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in (*IMPORT_JOBS, *JOBS):
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        data_help = (
            "the file to import"
            if job in IMPORT_JOBS
            else "the folder of the input tables"
        )
        subparser.add_argument("--data", required=True, help=data_help)
        subparser.add_argument(
            "--out",
            help="the folder to publish to; without it, only the first rows are shown",
        )
        for name in inspect.signature(job).parameters:
            if name in OPTION_HELP:
                subparser.add_argument(
                    f"--{name.replace('_', '-')}", help=OPTION_HELP[name]
                )
    return parser


def _report_download_status(
    spark: SparkSession, out_dir: str, source: str, day: dt.date
) -> None:
    """Log the status of the day's latest download, and exit with an error if it failed completely."""
    ingest_status = read_ingest_status(spark, out_dir, source, day)
    if ingest_status is None:
        log.warning("there is no %s download for %s", source, day)
        return
    log.info(
        "%s download for %s: status %d, failed: %s",
        source,
        day,
        ingest_status.status,
        ingest_status.failed_units,
    )
    if ingest_status.exit_failure:
        sys.exit(f"the last {source} download for {day} failed")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Report jobs do not write their own output, so their result is saved to ``<out>/<job>``."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job, data_dir, out_dir = (options.pop(name) for name in ("job", "data", "out"))
    try:
        day = resolve_day(options.get("day", ALL_DAYS))
    except ValueError as error:
        parser.error(str(error))
    if day:
        options["day"] = day
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)

    spark = build_session(f"cindergrid {job.__name__}")
    writes_output = "out_dir" in inspect.signature(job).parameters
    with scratch_scope(spark):
        output_path = output_folder(spark, out_dir)
        result_df = (
            job(spark, data_dir, output_path, **options)
            if writes_output
            else job(spark, data_dir, **options)
        )
        if not out_dir:
            result_df.show()
        elif not writes_output:
            write_table(result_df, f"{output_path}/{job.__name__}")
        if day and job in INGEST_SOURCES:
            _report_download_status(spark, output_path, INGEST_SOURCES[job], day)

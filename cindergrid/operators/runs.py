"""Target dates, landed files and statuses of download runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    lit,
    map_from_arrays,
    struct,
    when,
)

from cindergrid.execution import broadcast_if_small
from cindergrid.functions.parsing import non_empty, to_date
from cindergrid.sources.fire_files import landing_path
from cindergrid.sources.scratch import materialize_with_count

# Satellite products downloaded daily.
FIRE_SOURCES = ("VIIRS_NOAA20_NRT", "VIIRS_NOAA21_NRT", "VIIRS_SNPP_NRT")

# Status code for each run outcome.
STATUS_CODES = {"success": 200, "partial success": 207, "failure": 500}

# Chronological sort key for runs; run IDs alone are not time-ordered.
RUN_ORDER = ("started_at", "run_id")


def _requested_day() -> Column:
    """Return the raw date argument, defaulting to the day before the run started."""
    previous_day = date_sub(col("started_at").cast("date"), 1)
    return coalesce(non_empty(col("date_arg")), previous_day.cast("string"))


def with_run_day(runs: DataFrame) -> DataFrame:
    """Add the unvalidated ``run_day`` string and the parsed ``run_date``, which is null if invalid."""
    return runs.withColumn("run_day", _requested_day()).withColumn(
        "run_date", to_date(col("run_day"))
    )


def fire_runs(runs: DataFrame) -> DataFrame:
    return with_run_day(runs.filter(col("job") == "fire")).select(
        *RUN_ORDER, "run_day", "run_date"
    )


def weather_runs(runs: DataFrame) -> DataFrame:
    return with_run_day(runs.filter(col("job") == "weather")).select(
        *RUN_ORDER, "run_day", "store_ok"
    )


def is_successful_response() -> Column:
    """Return whether a request received a non-error HTTP response. Never null."""
    return coalesce(col("http_status") < 400, lit(False))


def has_landed() -> Column:
    """Return whether a fetch, joined with its run, wrote a file. Never null."""
    return (
        col("run_date").isNotNull()
        & is_successful_response()
        & col("store_ok").eqNullSafe(True)
    )


def get_landed_fetches(runs: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the given fire runs' fetches that wrote a file, even if later overwritten. Omits response bodies."""
    joined = fetches.select(
        "fetch_id", "run_id", "source", "http_status", "store_ok"
    ).join(runs, "run_id")
    file_path = landing_path("run_date", "source").alias("file_path")
    return joined.filter(has_landed()).select(
        file_path, "run_date", "source", *RUN_ORDER, "fetch_id"
    )


def get_latest_files(runs: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the latest file per date and source. Bodies are joined last to avoid shuffling superseded ones."""
    latest_fetches = (
        get_landed_fetches(runs, fetches)
        .groupBy("file_path", "run_date", "source")
        .agg(
            F.max(struct(*RUN_ORDER, "fetch_id"))["fetch_id"].alias("fetch_id"),
            count("*").alias("n_landings"),
        )
    )
    latest_fetches = broadcast_if_small(
        *materialize_with_count(latest_fetches, "current-files")
    )
    bodies = fetches.select("fetch_id", coalesce("body", lit("")).alias("body"))
    return bodies.join(latest_fetches, "fetch_id").select(
        *latest_fetches.columns, "body"
    )


def run_status(failed: Column, partially_failed: Column) -> Column:
    return (
        when(failed, STATUS_CODES["failure"])
        .when(partially_failed, STATUS_CODES["partial success"])
        .otherwise(STATUS_CODES["success"])
    )


def with_outcome(report: DataFrame) -> DataFrame:
    """Add the ``outcome`` label for each run's ``status`` code."""
    outcome_by_status = map_from_arrays(
        lit(list(STATUS_CODES.values())), lit(list(STATUS_CODES))
    )
    return report.withColumn("outcome", outcome_by_status[col("status")])


def summarize_daily_status(job: str, report: DataFrame) -> DataFrame:
    """Summarize a job's runs by ``run_day``, taking ``status`` and ``failed_units`` from the latest run."""
    has_failed = col("status") == STATUS_CODES["failure"]
    daily_runs = report.groupBy("run_day").agg(
        count("*").alias("n_runs"),
        F.max(struct(*RUN_ORDER, "status", "failed_units")).alias("last"),
        F.max(when(~has_failed, struct(*RUN_ORDER)))["run_id"].alias(
            "last_good_run_id"
        ),
    )
    latest_run_columns = (
        f"last.{name}" for name in ("run_id", "status", "failed_units")
    )
    daily_status = daily_runs.select(
        lit(job).alias("job"),
        "run_day",
        "n_runs",
        *latest_run_columns,
        "last_good_run_id",
    )
    return daily_status.withColumn("exit_failure", has_failed)

"""Weather ingestion: forecast requests and responses, daily weather files, and backfill planning."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    date_sub,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)

from cindergrid.execution import (
    broadcast_if_small,
    run_concurrently,
    repartition_small_input,
)
from cindergrid.functions.dates import ALL_DAYS, Day, resolve_day
from cindergrid.functions.parsing import to_date
from cindergrid.operators.counties import CountyList
from cindergrid.operators.runs import (
    FIRE_SOURCES,
    RUN_ORDER,
    fire_runs,
    get_landed_fetches,
    run_status,
    weather_runs,
    with_outcome,
    with_run_day,
)
from cindergrid.plans.counties import COUNTY_LIST, read_county_list, county_list_build
from cindergrid.sources.forecast_json import (
    ALL_FIELDS,
    POSITION_FIELDS,
    first_day_columns,
    parse_responses,
    request_body,
)
from cindergrid.sources.gazetteer import read_county_json
from cindergrid.sources.scratch import (
    materialize,
    materialize_with_count,
    output_folder,
)
from cindergrid.sources.sinks import table_writer, write_report
from cindergrid.sources.tables import read_table
from cindergrid.sources.weather_csv import validate_objects, write_weather_days

# Maximum offset, in degrees, between a forecast's grid point and the requested location.
GRID_TOLERANCE_DEGREES = 0.1

WEATHER_FILES = "weather_files"


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "forecast_responses"))


def _build_run_report(
    runs: DataFrame, responses: DataFrame, counties: CountyList
) -> DataFrame:
    """Add ``n_rows``, ``failed_batches`` and ``status`` to weather runs, from their parsed responses."""
    n_requested = counties.batch_size(col("batch_no"))
    response_stats = (
        responses.filter(col("elements").isNotNull() & (n_requested > 0))
        .groupBy("run_id")
        .agg(
            F.sum(least(size("elements"), n_requested)).alias("n_rows"),
            collect_set("batch_no").alias("answered"),
        )
    )
    status = run_status(
        expr("n_rows = 0 OR store_ok IS NOT TRUE"), size("failed_batches") > 0
    )
    return (
        runs.join(response_stats, "run_id", "left")
        .fillna({"n_rows": 0})
        .withColumn(
            "failed_batches",
            array_except(counties.batch_numbers(), coalesce("answered", array())),
        )
        .withColumns(
            {
                "failed_units": transform("failed_batches", counties.batch_label),
                "status": status,
            }
        )
        .drop("answered")
    )


def _get_latest_stored_runs(report: DataFrame) -> DataFrame:
    """Return the ``run_id`` and ``n_rows`` of the latest run that stored a file for each ``run_day``."""
    latest_run = F.max(struct(*RUN_ORDER, "n_rows")).alias("last")
    return (
        report.filter("store_ok AND n_rows > 0")
        .groupBy("run_day")
        .agg(latest_run)
        .select("run_day", "last.*")
    )


def build_weather_run_report(
    spark: SparkSession, data_dir: str, counties: CountyList
) -> DataFrame:
    """Return every weather run with its ``status`` and the labels of its failed batches as ``failed_units``."""
    # Counting elements does not need the measures, and skipping them speeds up parsing.
    responses = parse_responses(_read_responses(spark, data_dir), POSITION_FIELDS)
    return _build_run_report(
        weather_runs(read_table(spark, data_dir, "ingest_runs")), responses, counties
    )


def forecast_request_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the requests for every weather run, one per batch of 100 listed counties.

    They are written as JSON lines to ``forecast_requests``; sending them is left to a client.
    """
    counties = read_county_list(spark, data_dir).require_any()
    requests = (
        weather_runs(read_table(spark, data_dir, "ingest_runs"))
        .select("run_id", explode(counties.batch_numbers()).alias("batch_no"))
        .join(counties.batches(), "batch_no")
        .select("run_id", "batch_no", "label", "geoids", "latitudes", "longitudes")
    )
    payloads = requests.select(
        "run_id",
        "batch_no",
        "label",
        request_body("latitudes", "longitudes").alias("request"),
    )
    table_writer(payloads).json(f"{output_folder(spark, out_dir)}/forecast_requests")
    return requests


def weather_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: Day = ALL_DAYS,
    county_json: str | None = None,
) -> DataFrame:
    """Flatten forecast responses into one CSV of county weather per run day.

    Each element is matched to the county at the same index in its batch; its date comes from the
    response, never from the run. Failed batches are skipped and listed in ``weather_ingest_report``.
    The latest run with rows overwrites its day in ``weather_files``. ``day=None`` means yesterday in
    UTC. Counties are read from ``county_json`` if given; otherwise they are first published from the gazetteer.
    """
    run_date = resolve_day(day)
    output_path = output_folder(spark, out_dir)
    runs, responses = weather_runs(
        read_table(spark, data_dir, "ingest_runs")
    ), _read_responses(spark, data_dir)
    if run_date:
        runs, n_runs = materialize_with_count(
            runs.filter(col("run_day") == run_date.isoformat()), "runs-of-day"
        )
        responses = responses.join(
            broadcast_if_small(runs, n_runs), "run_id", "left_semi"
        )

    def load_counties() -> CountyList:
        if not county_json:
            county_list_build(spark, data_dir, output_path)
        published_counties = read_county_json(
            spark, county_json or f"{output_path}/{COUNTY_LIST}/json"
        )
        return CountyList.from_published(published_counties).require_any()

    def materialize_responses() -> DataFrame:
        return materialize(
            parse_responses(responses).select("run_id", "batch_no", "elements"),
            "responses",
        )

    counties, parsed = run_concurrently(spark, load_counties, materialize_responses)
    report, n_runs = materialize_with_count(
        _build_run_report(runs, parsed, counties), "run-report"
    )
    county_forecasts = counties.pair(
        parsed.join(
            broadcast_if_small(_get_latest_stored_runs(report), n_runs), "run_id"
        )
    )
    weather = county_forecasts.select(
        "run_day",
        "geoid",
        "county",
        "state",
        "lat",
        "lon",
        *first_day_columns(col("element")),
    )
    run_concurrently(
        spark,
        lambda: write_weather_days(weather, f"{output_path}/{WEATHER_FILES}"),
        lambda: write_report(
            with_outcome(report), f"{output_path}/weather_ingest_report", run_date
        ),
    )
    return weather


def weather_ingest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status, row count and failed batches of each weather download run.

    The status is 500 if the run has no rows or could not store them, 207 if any batch failed or
    got no response, and otherwise 200.
    """
    report = build_weather_run_report(
        spark, data_dir, read_county_list(spark, data_dir)
    )
    return report.select("run_id", "run_day", "n_rows", "failed_batches", "status")


def _matches_location(lat: Column, lon: Column) -> Column:
    """Check whether a row's ``element`` is within the grid tolerance of a point. Null if any coordinate is null."""
    delta_lat = col("element.latitude") - lat
    delta_lon = col("element.longitude") - lon
    return when(
        (delta_lat + delta_lon).isNotNull(),
        greatest(F.abs(delta_lat), F.abs(delta_lon)) <= GRID_TOLERANCE_DEGREES,
    )


def _find_misplaced_forecasts(counties: CountyList, responses: DataFrame) -> DataFrame:
    return counties.pair(responses).filter(~_matches_location(col("lat"), col("lon")))


def forecast_position_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find forecasts whose coordinates are too far from the county they were paired with.

    One dropped element shifts every later forecast in its response to the wrong county.
    """
    responses = parse_responses(_read_responses(spark, data_dir), POSITION_FIELDS)
    misplaced = _find_misplaced_forecasts(read_county_list(spark, data_dir), responses)
    return misplaced.select(
        "response_id", "element_no", "geoid", "element.latitude", "element.longitude"
    )


def forecast_realign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign each misplaced forecast to the correct county to avoid refetching it.

    ``paired_geoid`` is the county originally matched by index. ``geoid`` is the nearest county in the same
    request within the grid tolerance, or null if there is none. Ties are broken by list order.
    """
    counties = read_county_list(spark, data_dir)

    def build_candidate(geoid: Column, index: Column) -> Column:
        lat = get("latitudes", index)
        lon = get("longitudes", index)
        squared_distance = (col("element.latitude") - lat) ** 2 + (
            col("element.longitude") - lon
        ) ** 2
        return when(
            _matches_location(lat, lon),
            struct(squared_distance, index.alias("place"), geoid.alias("geoid")),
        )

    misplaced = _find_misplaced_forecasts(
        counties, parse_responses(_read_responses(spark, data_dir), ALL_FIELDS)
    )
    return misplaced.join(counties.batches(), "batch_no").select(
        "response_id",
        "element_no",
        col("geoid").alias("paired_geoid"),
        array_min(transform("geoids", build_candidate))["geoid"].alias("geoid"),
        *first_day_columns(col("element")),
    )


def weather_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each bucket event's outcome (ignored, rejected or loaded) and the number of rows appended.

    A redelivered event is appended once per delivery, which is reflected in ``n_appended``.
    """
    objects = validate_objects(
        repartition_small_input(read_table(spark, data_dir, "bucket_events"))
    )
    events = objects.groupBy(
        "event_id", concat_ws("/", "bucket_name", "object_name").alias("object_path")
    ).agg(
        count("*").alias("n_deliveries"),
        F.max(array_size("lines")).cast("bigint").alias("n_lines"),
        F.max("n_bad_lines").cast("bigint").alias("n_bad_lines"),
    )
    is_loaded = col("n_bad_lines") == 0
    is_rejected = col("n_bad_lines") > 0
    return events.select(
        "event_id",
        "object_path",
        "n_deliveries",
        when(is_loaded, "loaded")
        .when(is_rejected, "rejected")
        .otherwise("ignored")
        .alias("outcome"),
        "n_lines",
        "n_bad_lines",
        when(is_loaded, col("n_lines") * col("n_deliveries"))
        .otherwise(0)
        .alias("n_appended"),
    )


def ingest_backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days on which a satellite file is missing or the weather file lacks counties.

    Data is expected for every day from the first run day to the last. ``n_runs`` distinguishes days
    that were never attempted from days that kept failing.
    """
    counties = read_county_list(spark, data_dir)
    runs = read_table(spark, data_dir, "ingest_runs")
    default_run_date = date_sub(col("started_at").cast("date"), 1)
    is_weather = col("unit") == "weather"
    expected = (
        runs.agg(
            sequence(F.min(default_run_date), F.max(default_run_date)).alias("days")
        )
        .select(explode("days").alias("run_date"))
        .withColumn("unit", explode(lit([*FIRE_SOURCES, "weather"])))
        .withColumn("job", when(is_weather, "weather").otherwise("fire"))
    )
    fetches = read_table(spark, data_dir, "fire_fetches").filter(
        col("source").isin(*FIRE_SOURCES)
    )
    fire_files = (
        get_landed_fetches(fire_runs(runs), fetches)
        .selectExpr("run_date", "source AS unit", "1L AS n_rows")
        .distinct()
    )
    weather_files = _get_latest_stored_runs(
        build_weather_run_report(spark, data_dir, counties)
    ).select(
        to_date(col("run_day")).alias("run_date"),
        lit("weather").alias("unit"),
        "n_rows",
    )
    run_counts = (
        with_run_day(runs).groupBy("run_date", "job").agg(count("*").alias("n_runs"))
    )
    n_missing = when(is_weather, counties.size).otherwise(1) - col("n_rows")
    return (
        expected.join(
            fire_files.unionByName(weather_files), ["run_date", "unit"], "left"
        )
        .join(run_counts, ["run_date", "job"], "left")
        .fillna({"n_rows": 0, "n_runs": 0})
        .select("run_date", "unit", n_missing.alias("n_missing"), "n_runs")
        .filter("n_missing > 0")
    )

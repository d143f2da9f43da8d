"""Live county-day tables: fire summaries, alerts and risk.

Fires are deduplicated: each is counted in the batch where it first appears, however late it arrives.
"""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from cindergrid.execution import run_concurrently
from cindergrid.functions.dates import month_partition
from cindergrid.operators.fires import COUNTY_DAY_KEY, get_valid_detections
from cindergrid.operators.risk import (
    WEIGHTS,
    input_bounds_aggregates,
    risk_index,
    build_risk_table,
    normalize_inputs,
)
from cindergrid.schemas import MEASURES, to_ddl
from cindergrid.sources.commits import CommittedTable
from cindergrid.sources.scratch import output_folder
from cindergrid.sources.sinks import create_empty_df, replace_partitions
from cindergrid.sources.tables import stream_table
from cindergrid.sources.upserts import UpsertTable
from cindergrid.streaming.batches import DeduplicationLedger, merge_batch, run_batches

# A forecast is dangerous with gusts of at least this many mph and no rain.
DANGEROUS_GUST_MPH = 25

KEY_SCHEMA = {"geoid": "bigint", "date": "date", "month": "string"}


class FireTotals:
    """Running totals of distinct fires per county-day, backed by a deduplication ledger."""

    SUMS = {"num_fires": "bigint", "sum_bright": "double", "sum_frp": "double"}

    def __init__(self, detections: DataFrame, path: str):
        spark = detections.sparkSession
        self._ledger = DeduplicationLedger(spark, f"{path}_ledger", detections.schema)
        schema = {
            **KEY_SCHEMA,
            **self.SUMS,
            **dict.fromkeys(("max_frp", "avg_bright", "avg_frp"), "double"),
        }
        self.table = UpsertTable(spark, path, to_ddl(schema), "month")

    def _fold(self, df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in self.SUMS]
        totals = df.groupBy(*KEY_SCHEMA).agg(
            *sum_exprs, F.max("max_frp").alias("max_frp")
        )
        return totals.selectExpr(
            "*",
            "sum_bright / num_fires AS avg_bright",
            "sum_frp / num_fires AS avg_frp",
        )

    def add(self, detections: DataFrame, batch_id: int) -> DataFrame:
        """Add this batch's previously unseen fires to the totals and return them."""
        new_fires = self._ledger.admit(detections, batch_id)
        increments = new_fires.selectExpr(
            *KEY_SCHEMA,
            "1L AS num_fires",
            "bright_ti4 AS sum_bright",
            "frp AS sum_frp",
            "frp AS max_frp",
        )
        merge_batch(self.table, increments, batch_id, self._fold)
        return new_fires


def _read_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_detections(stream_table(spark, data_dir, "fire_detections"))


def _union_streams(detections: DataFrame, weather: DataFrame) -> DataFrame:
    """Union both streams, tagged with ``is_fire``, so that they share micro-batches and a checkpoint."""
    fires = detections.withColumn("is_fire", lit(True))
    forecasts = weather.withColumn("is_fire", lit(False))
    return fires.unionByName(forecasts, allowMissingColumns=True)


def _get_affected_months(
    batch_id: int, fires: DataFrame, forecasts: DataFrame
) -> list[str] | None:
    """Return the months present in a batch, or None (all months) for the first batch."""
    if batch_id == 0:
        return None
    return (
        fires.select("month")
        .union(forecasts.select("month"))
        .agg(collect_set("month"))
        .first()[0]
    )


def _overwrite_months(table: UpsertTable, df: DataFrame, batch_id: int) -> None:
    """Overwrite the month partitions present in ``df``. The table is derived from others, so it needs no staging."""
    if batch_id == 0:
        table.replace(df)
    else:
        replace_partitions(df, table.path, ["month"])


def _compute_global_bounds(monthly_bounds: dict[str, dict]) -> dict:
    """Reduce the monthly min/max values to global ones. With one entry per month, the input stays small."""
    aggregates = (
        (agg_fn, f"{agg_fn.__name__}_{name}")
        for name in WEIGHTS
        for agg_fn in (min, max)
    )
    return {
        key: agg_fn(
            (
                bounds[key]
                for bounds in monthly_bounds.values()
                if bounds[key] is not None
            ),
            default=None,
        )
        for agg_fn, key in aggregates
    }


def stream_fire_county_day(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the fire count, mean brightness and mean radiative power per county-day in ``live_fire_days``."""
    output_root = output_folder(spark, out_dir)
    detections = _read_report_stream(spark, data_dir)
    totals = FireTotals(detections, f"{output_root}/live_fire_days")

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        totals.add(batch, batch_id)

    run_batches(
        detections, f"{output_root}/checkpoints/live_fire_days", upsert_batch, every
    )
    return totals.table.read().select(
        *COUNTY_DAY_KEY, "num_fires", "avg_bright", "avg_frp"
    )


def stream_fire_weather_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain one row in ``alerts`` for each county-day with both a fire and a dry, gusty forecast.

    Either may arrive first. Later fires increase the counts, and a calmer forecast never retracts an alert.
    """
    output_root = output_folder(spark, out_dir)
    detections = _read_report_stream(spark, data_dir)
    dangerous_forecasts = (
        stream_table(spark, data_dir, "county_weather")
        .filter(
            (col("wind_gusts_max_mph") >= DANGEROUS_GUST_MPH)
            & (col("rain_sum_in") <= 0)
        )
        .select(
            *COUNTY_DAY_KEY,
            month_partition("date").alias("month"),
            col("wind_gusts_max_mph").alias("max_gust_mph"),
        )
    )
    totals = FireTotals(detections, f"{output_root}/alert_fires")
    gust_schema = {**KEY_SCHEMA, "max_gust_mph": "double"}
    alert_schema = {**gust_schema, "num_fires": "bigint", "max_frp": "double"}
    gusts_table = UpsertTable(
        spark, f"{output_root}/alert_gusts", to_ddl(gust_schema), "month"
    )
    alerts_table = UpsertTable(
        spark, f"{output_root}/alerts", to_ddl(alert_schema), "month"
    )

    def aggregate_max_gust(df: DataFrame) -> DataFrame:
        return df.groupBy(*KEY_SCHEMA).agg(F.max("max_gust_mph").alias("max_gust_mph"))

    def update_alerts(batch: DataFrame, batch_id: int) -> None:
        forecasts = batch.filter("NOT is_fire")
        new_fires, _ = run_concurrently(
            batch.sparkSession,
            lambda: totals.add(batch.filter("is_fire"), batch_id),
            lambda: merge_batch(gusts_table, forecasts, batch_id, aggregate_max_gust),
        )
        months = _get_affected_months(batch_id, new_fires, forecasts)
        alerts = gusts_table.read(months).join(
            totals.table.read(months), list(KEY_SCHEMA)
        )
        _overwrite_months(alerts_table, alerts.select(*alert_schema), batch_id)

    run_batches(
        _union_streams(detections, dangerous_forecasts),
        f"{output_root}/checkpoints/alerts",
        update_alerts,
        every,
    )
    return alerts_table.read().drop("month")


def stream_risk_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally maintain ``live_risk`` to match a full refresh over all weather and fires received so far.

    Each batch rescores its affected months. The remaining history is rescored only when a global
    minimum or maximum changes, which is detected from bounds stored per month. All months of a batch
    are published in one commit, so readers never see scores normalized with different bounds.
    """
    output_root = output_folder(spark, out_dir)
    detections = _read_report_stream(spark, data_dir)
    forecasts = stream_table(spark, data_dir, "county_weather")
    totals = FireTotals(detections, f"{output_root}/live_risk_fires")
    weather_ledger = DeduplicationLedger(
        spark, f"{output_root}/live_risk_weather", forecasts.schema
    )
    risk_schema = {
        "date": "date",
        "geoid": "string",
        **dict.fromkeys(MEASURES, "double"),
        "num_fires": "bigint",
    }
    risk_schema |= dict.fromkeys(("avg_bright", "avg_frp", "risk_index"), "double")
    risk_table = CommittedTable(spark, f"{output_root}/live_risk")

    def read_risk_inputs(months: list[str] | None) -> DataFrame:
        return weather_ledger.read(months).join(
            totals.table.read(months), list(KEY_SCHEMA), "left"
        )

    def refresh_risk(batch: DataFrame, batch_id: int) -> None:
        new_fires, new_forecasts = run_concurrently(
            batch.sparkSession,
            lambda: totals.add(batch.filter("is_fire"), batch_id),
            lambda: weather_ledger.admit(batch.filter("NOT is_fire"), batch_id),
        )
        last_commit = risk_table.notes() if batch_id else {}
        if last_commit.get("batch_id") == batch_id:
            return
        months = _get_affected_months(batch_id, new_fires, new_forecasts)

        # A late fire can lower a mean, so recompute a month's bounds instead of only widening them.
        previous_bounds = last_commit.get("extremes", {})
        monthly_bounds = previous_bounds | {
            row.month: row.asDict()
            for row in read_risk_inputs(months)
            .groupBy("month")
            .agg(*input_bounds_aggregates())
            .collect()
        }
        global_bounds = _compute_global_bounds(monthly_bounds)
        inputs_to_rescore = read_risk_inputs(
            months if global_bounds == _compute_global_bounds(previous_bounds) else None
        )
        scored_df = build_risk_table(
            inputs_to_rescore, risk_index(normalize_inputs(Row(**global_bounds)))
        )
        risk_table.commit(
            scored_df,
            month_partition("date"),
            keep_others=batch_id > 0,
            batch_id=batch_id,
            extremes=monthly_bounds,
        )

    run_batches(
        _union_streams(detections, forecasts),
        f"{output_root}/checkpoints/live_risk",
        refresh_risk,
        every,
    )
    return (
        risk_table.read()
        if risk_table.notes()
        else create_empty_df(spark, to_ddl(risk_schema))
    )

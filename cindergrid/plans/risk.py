"""The daily county risk table and diagnostic views of its scores."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, struct, when

from cindergrid.execution import broadcast_if_small, run_concurrently
from cindergrid.operators.fires import (
    COUNTY_DAY_KEY,
    FIRE_DEDUP_KEY,
    get_valid_detections,
)
from cindergrid.operators.risk import (
    FIRE_INPUTS,
    WEIGHTS,
    RiskScoring,
    input_bounds_aggregates,
    risk_index,
    normalize_inputs,
    weighted_score,
)
from cindergrid.sources.commits import overwrite_committed_table
from cindergrid.sources.scratch import (
    materialize,
    materialize_with_count,
    output_folder,
    scratch_scope,
)
from cindergrid.sources.tables import read_table

RISK_TABLE = "risk"

COMPONENT_NAMES = {
    "temp_max_f": "n_temp_max",
    "wind_gusts_max_mph": "n_wind_gust",
    "sunshine_duration_s": "n_sunshine",
    "num_fires": "n_fires",
    "avg_frp": "n_frp",
    "avg_bright": "n_bright",
    "rain_sum_in": "n_rain",
    "temp_min_f": "n_temp_min",
}


def read_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the stored weather and fire detection tables."""
    return read_table(spark, data_dir, "county_weather"), read_table(
        spark, data_dir, "fire_detections"
    )


def load_risk_scoring(spark: SparkSession, data_dir: str) -> RiskScoring:
    return RiskScoring.from_detections(*read_history(spark, data_dir))


def publish_risk(weather: DataFrame, detections: DataFrame, out_dir: str) -> DataFrame:
    """Atomically overwrite the risk table under ``out_dir``. A failed refresh leaves the old table in place."""
    with scratch_scope(weather.sparkSession):
        return overwrite_committed_table(
            RiskScoring.from_detections(weather, detections).table(),
            f"{out_dir}/{RISK_TABLE}",
        )


def risk_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the daily county risk table from the full weather and fire history.

    Each distinct weather row is joined to its county-day's fire count, mean brightness and mean FRP, and
    scored if there were fires. Inputs are min-max normalized over the full history, so one new day can
    change every existing score. ``risk`` is therefore always overwritten, never appended to.
    """
    return publish_risk(*read_history(spark, data_dir), output_folder(spark, out_dir))


def risk_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight normalized inputs and a weather-only score for each risk row.

    Unlike the risk index, ``weather_score`` is also populated on days without fires.
    """
    scoring = load_risk_scoring(spark, data_dir)
    weather_weights = {
        name: weight for name, weight in WEIGHTS.items() if name not in FIRE_INPUTS
    }
    return scoring.rows().select(
        *COUNTY_DAY_KEY,
        *(
            scoring.scaled[name].alias(component)
            for name, component in COMPONENT_NAMES.items()
        ),
        weighted_score(scoring.scaled, weather_weights).alias("weather_score"),
    )


def risk_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's risk index and a point-in-time score normalized by the min/max as of its date.

    Later days never change ``risk_to_date``, so use it in backtests to avoid look-ahead bias.
    """
    scoring = load_risk_scoring(spark, data_dir)
    daily_bounds = (
        scoring.with_fires(scoring.weather)
        .filter("date IS NOT NULL")
        .groupBy("date")
        .agg(*input_bounds_aggregates())
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    cumulative_window = Window.orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_bounds = daily_bounds.select(
        "date",
        *(
            F.min(f"min_{name}").over(cumulative_window).alias(f"min_{name}")
            for name in WEIGHTS
        ),
        *(
            F.max(f"max_{name}").over(cumulative_window).alias(f"max_{name}")
            for name in WEIGHTS
        ),
    )
    joined = scoring.rows().join(
        broadcast_if_small(*materialize_with_count(running_bounds, "running-extremes")),
        "date",
    )
    risk_to_date = risk_index(normalize_inputs(joined))
    return joined.select(
        *COUNTY_DAY_KEY,
        scoring.score.alias("risk_index"),
        risk_to_date.alias("risk_to_date"),
    )


def risk_refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the county-days whose score was added, removed or changed by the latest day's data.

    The previous refresh is reconstructed by excluding the latest weather date and the latest fire batch.
    Late-arriving fires change past days, and a shift in the normalization bounds changes all days.
    """
    weather, detections = read_history(spark, data_dir)
    max_weather_date = weather.agg(F.max("date")).scalar()
    max_run_date = detections.agg(F.max("run_date")).scalar()

    # Deduplicate once for both refreshes: a fire is old if any of its duplicates arrived in an earlier batch.
    valid_detections = get_valid_detections(
        detections, (col("run_date") < max_run_date).alias("is_old")
    )
    fires = valid_detections.groupBy(*FIRE_DEDUP_KEY).agg(
        F.max("is_old").alias("is_old")
    )
    summaries = fires.groupBy(*COUNTY_DAY_KEY).agg(
        *(
            struct(
                count_if(in_refresh).alias("num_fires"),
                avg(when(in_refresh, col("bright_ti4"))).alias("avg_bright"),
                avg(when(in_refresh, col("frp"))).alias("avg_frp"),
            ).alias(refresh)
            for refresh, in_refresh in {"old": col("is_old"), "new": lit(True)}.items()
        )
    )
    summaries = materialize(summaries, "fire-days-by-refresh")

    def compute_scores(refresh: str, weather_snapshot: DataFrame) -> DataFrame:
        fire_days = summaries.select(*COUNTY_DAY_KEY, f"{refresh}.*").filter(
            "num_fires > 0"
        )
        return (
            RiskScoring(weather_snapshot, fire_days)
            .scores()
            .withColumnRenamed("score", f"{refresh}_score")
        )

    old_weather = weather.filter(
        col("date").isNull() | (col("date") < max_weather_date)
    )
    old_col = col("old_score")
    new_col = col("new_score")
    old_scores, new_scores = run_concurrently(
        spark,
        lambda: compute_scores("old", old_weather),
        lambda: compute_scores("new", weather),
    )
    return (
        old_scores.join(new_scores, COUNTY_DAY_KEY, "full")
        .filter(~old_col.eqNullSafe(new_col))
        .withColumn(
            "change_kind",
            when(old_col.isNull(), "added")
            .when(new_col.isNull(), "removed")
            .otherwise("changed"),
        )
    )

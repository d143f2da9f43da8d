"""Evaluate how well the risk index and its inputs predict fires."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    date_add,
    desc,
    explode,
    inline,
    lit,
    row_number,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from cindergrid.execution import broadcast_if_small, run_concurrently
from cindergrid.functions.geometry import grid_cell
from cindergrid.operators.fires import (
    COUNTY_DAY_KEY,
    get_distinct_fires,
    aggregate_fires_by_county_day,
    last_fire_date,
    with_next_day_fires,
)
from cindergrid.operators.risk import WEIGHTS, RiskScoring, risk_index
from cindergrid.operators.weather import county_days
from cindergrid.plans.fire_activity import (
    CELL_KEY,
    STATIC_CELLS_PER_DEGREE,
    fire_static_sources,
)
from cindergrid.plans.risk import read_history, load_risk_scoring
from cindergrid.plans.risk_reports import TOP_N_COUNTIES
from cindergrid.schemas import MEASURES
from cindergrid.sources.scratch import materialize, materialize_with_count

# Inclusive lower bounds of score bands 1 to 4.
BAND_LIMITS = (0.15, 0.2, 0.25, 0.3)
MAX_LAG_DAYS = 7


def risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-day fire rate and mean next-day fire count for each score band.

    Band -1 contains the unscored county-days and serves as the baseline.
    """
    scoring = load_risk_scoring(spark, data_dir)
    band = coalesce(
        sum((col("score") >= threshold).cast("int") for threshold in BAND_LIMITS),
        lit(-1),
    )
    n_followed_by_fire = count_if(col("next_fires") > 0)
    return (
        with_next_day_fires(scoring.county_days(), scoring.fire_days)
        .groupBy(band.alias("band"))
        .agg(
            count("*").alias("n_county_days"),
            n_followed_by_fire.alias("n_followed"),
            (n_followed_by_fire / count("*")).alias("followed_share"),
            avg("next_fires").alias("avg_next_fires"),
        )
    )


def risk_weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each input's weight to zero in turn and measure the change in scores and in the daily top ten."""
    scoring = load_risk_scoring(spark, data_dir)
    ablated_scores = (
        F.max(risk_index(scoring.scaled, {**WEIGHTS, name: 0.0})).alias(name)
        for name in WEIGHTS
    )

    def is_top_n(score_col: str) -> Column:
        return (
            row_number().over(
                Window.partitionBy("date").orderBy(desc(score_col), "geoid")
            )
            <= TOP_N_COUNTIES
        )

    def compute_sensitivity(name: str) -> Column:
        top_n_overlap = count_if(col("top_by_score") & col(f"top_by_{name}"))
        return struct(
            lit(name).alias("term"),
            count("*").alias("n_county_days"),
            avg(F.abs(col(name) - col("score"))).alias("avg_abs_change"),
            try_divide(top_n_overlap, count_if("top_by_score")).alias("top_ten_kept"),
        )

    ranked = scoring.scores(*ablated_scores).withColumns(
        {f"top_by_{name}": is_top_n(name) for name in ("score", *WEIGHTS)}
    )
    return ranked.agg(
        array(*map(compute_sensitivity, WEIGHTS)).alias("effects")
    ).select(inline("effects"))


def risk_without_static_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the history, excluding static heat sources (flares, furnaces) found by ``fire_static_sources``.

    Each scored county-day has its baseline ``score`` and an ``open_fire_score``, which is normalized and
    computed from non-static fires only, and is null where all fires came from static sources.
    """
    weather, detections = read_history(spark, data_dir)
    n_fires = F.max("num_fires")

    def score_non_static_fires() -> DataFrame:
        x, y = (
            grid_cell(axis, STATIC_CELLS_PER_DEGREE).cast("int")
            for axis in ("longitude", "latitude")
        )
        static_cells = broadcast_if_small(
            *materialize_with_count(
                fire_static_sources(spark, data_dir), "static-cells"
            )
        )
        non_static_detections = detections.withColumns({"cell_x": x, "cell_y": y}).join(
            static_cells, CELL_KEY, "left_anti"
        )
        scores = RiskScoring.from_detections(weather, non_static_detections).scores(
            n_fires.alias("n_open_fires")
        )
        return scores.withColumnRenamed("score", "open_fire_score")

    baseline, rescored = run_concurrently(
        spark,
        lambda: RiskScoring.from_detections(weather, detections),
        score_non_static_fires,
    )
    return baseline.scores(n_fires.alias("n_fires")).join(
        rescored, COUNTY_DAY_KEY, "left"
    )


def weather_fire_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each weather measure with the county's fire count 0 to 7 days later.

    Days after the last observed fire are excluded because their fire counts are not yet known.
    """
    weather, detections = read_history(spark, data_dir)
    fire_days = materialize(
        aggregate_fires_by_county_day(get_distinct_fires(detections)).select(
            *COUNTY_DAY_KEY, "num_fires"
        ),
        "fire-days",
    )
    lags = list(range(MAX_LAG_DAYS + 1))
    pairs = (
        county_days(weather)
        .withColumn("lag_days", explode(lit(lags)))
        .withColumn("date", date_add("date", "lag_days"))
        .filter(col("date") <= last_fire_date(fire_days))
        .join(fire_days, COUNTY_DAY_KEY, "left")
        .fillna({"num_fires": 0})
    )

    def compute_correlation(measure: str) -> Column:
        fire_count = when(col(measure).isNotNull(), col("num_fires"))
        both_vary = (F.min(measure) < F.max(measure)) & (
            F.min(fire_count) < F.max(fire_count)
        )
        pearson = try_divide(
            covar_pop(measure, fire_count), stddev_pop(measure) * stddev_pop(fire_count)
        )
        return struct(
            count(measure).alias("n_pairs"),
            when(both_vary, pearson).alias("correlation"),
        )

    correlations = pairs.groupBy("lag_days").agg(
        *(compute_correlation(measure).alias(measure) for measure in MEASURES)
    )
    all_lags = spark.range(len(lags), numPartitions=1).select(
        col("id").cast("int").alias("lag_days")
    )
    return (
        all_lags.join(correlations, "lag_days", "left")
        .unpivot("lag_days", list(MEASURES), "measure", "relation")
        .select("measure", "lag_days", "relation.*")
        .fillna({"n_pairs": 0})
    )

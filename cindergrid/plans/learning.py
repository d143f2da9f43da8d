"""ML training jobs on the historical weather and fire data."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    log,
    log1p,
    struct,
    when,
)

from cindergrid.operators.fires import (
    COUNTY_DAY_KEY,
    get_distinct_fires,
    aggregate_fires_by_county_day,
    get_valid_detections,
    is_confident,
    with_next_day_fires,
)
from cindergrid.operators.models import (
    fit_least_squares,
    fit_linear_chance,
    fit_logistic_chance,
    train_and_predict,
)
from cindergrid.operators.risk import WEIGHTS
from cindergrid.operators.weather import complete_county_days
from cindergrid.plans.risk import read_history, load_risk_scoring
from cindergrid.schemas import MEASURES
from cindergrid.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    output_folder,
)
from cindergrid.sources.sinks import write_table
from cindergrid.sources.tables import read_table

# Codes that mark a detection as low confidence.
LOW_CONFIDENCE_CODES = ("L", "l")

N_REGIMES = 6
REGIME_MAX_ITERATIONS = 40
SEED = 7


def learn_next_day_fire(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a model to predict next-day fire probability from a county's daily weather and fire count.

    Returns predictions for the holdout county-days. Writes the model and its error to ``next_day_fire``.
    """
    weather, detections = read_history(spark, data_dir)
    fire_days = materialize(
        aggregate_fires_by_county_day(get_distinct_fires(detections)).select(
            *COUNTY_DAY_KEY, "num_fires"
        ),
        "fire-days",
    )
    examples = (
        with_next_day_fires(complete_county_days(weather), fire_days)
        .join(fire_days, COUNTY_DAY_KEY, "left")
        .withColumn("log_fires", log1p(coalesce("num_fires", lit(0))))
        .withColumn("label", (col("next_fires") > 0).cast("double"))
    )
    path = f"{output_folder(spark, out_dir)}/next_day_fire"
    predictions = train_and_predict(
        examples, [*MEASURES, "log_fires"], fit_linear_chance, path
    )
    return predictions.selectExpr(
        *COUNTY_DAY_KEY, "next_fires > 0 AS fire_next_day", "prediction AS probability"
    )


def learn_fire_power(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Regress the log of a county-day's mean fire radiative power (FRP) on its weather.

    Returns predictions for the holdout county-days. Writes the model and its error to ``fire_power``.
    """
    weather, detections = read_history(spark, data_dir)
    fire_days = aggregate_fires_by_county_day(get_distinct_fires(detections)).filter(
        "avg_frp > 0"
    )
    examples = (
        complete_county_days(weather)
        .join(fire_days, COUNTY_DAY_KEY)
        .withColumn("label", log("avg_frp"))
    )
    predictions = train_and_predict(
        examples,
        MEASURES,
        fit_least_squares,
        f"{output_folder(spark, out_dir)}/fire_power",
    )
    return predictions.selectExpr(
        *COUNTY_DAY_KEY, "label AS log_frp", "prediction AS predicted_log_frp"
    )


def learn_low_confidence(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a classifier on sensor readings to predict the probability that a detection is low confidence.

    Returns predictions for the holdout set and for all readings without a known confidence code, which
    the risk table silently drops. Writes the model and its error to ``low_confidence``.
    """
    reading_cols = ["bright_ti4", "bright_ti5", "frp"]
    is_low = when(col("confidence").isin(*LOW_CONFIDENCE_CODES), True).when(
        is_confident(), False
    )
    examples = (
        read_table(spark, data_dir, "fire_detections")
        .filter(col("daynight").isin("D", "N"))
        .dropna(subset=["acq_date", *reading_cols])
        .select(
            col("acq_date").alias("date"),
            *reading_cols,
            "daynight",
            is_low.alias("is_low"),
        )
        .distinct()
        .withColumns(
            {
                "by_day": (col("daynight") == "D").cast("double"),
                "label": col("is_low").cast("double"),
            }
        )
    )
    path = f"{output_folder(spark, out_dir)}/low_confidence"
    predictions = train_and_predict(
        examples, [*reading_cols, "by_day"], fit_logistic_chance, path
    )
    return predictions.selectExpr(
        "date AS acq_date",
        *reading_cols,
        "daynight",
        "is_low",
        "prediction AS probability",
    )


def learn_risk_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the eight risk index weights to next-day fire occurrence using least squares."""
    scoring = load_risk_scoring(spark, data_dir)
    examples = with_next_day_fires(
        scoring.rows().filter(scoring.score.isNotNull()), scoring.fire_days
    ).select(
        *(value.alias(name) for name, value in scoring.scaled.items()),
        (col("next_fires") > 0).cast("double").alias("label"),
    )
    examples, n_examples = materialize_with_count(examples, "examples")
    fixed_weights = {**WEIGHTS, "intercept": 0.0}
    learned_weights = [None] * len(fixed_weights)
    if n_examples:
        model = fit_least_squares(examples, WEIGHTS).stages[-1]
        learned_weights = [*model.coefficients.toArray().tolist(), model.intercept]
    terms = (
        struct(
            lit(term),
            lit(fixed_weight),
            lit(learned_weight).cast("double"),
            lit(n_examples).cast("bigint"),
        )
        for (term, fixed_weight), learned_weight in zip(
            fixed_weights.items(), learned_weights
        )
    )
    return spark.tvf.inline(array(*terms)).toDF(
        "term", "fixed_weight", "learned_weight", "n_examples"
    )


def learn_weather_regimes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster county-days into six weather regimes using k-means on their standardized measures.

    Writes each cluster's mean weather, size and share of fire days to ``weather_regimes``. The
    ``converged`` flag records whether k-means stopped before the iteration limit.
    """
    weather, detections = read_history(spark, data_dir)
    fire_days = (
        get_valid_detections(detections)
        .select(*COUNTY_DAY_KEY, lit(True).alias("had_fire"))
        .distinct()
    )
    stat_exprs = {
        f"{stat}_{name}": expr(f"{stat}({name})")
        for name in MEASURES
        for stat in ("avg", "stddev_pop")
    }
    days = (
        complete_county_days(weather)
        .join(fire_days, COUNTY_DAY_KEY, "left")
        .fillna({"had_fire": False})
    )
    days, stats = materialize_with_metrics(days, "county-days", **stat_exprs)

    def standardize(name: str) -> Column:
        mean = stats[f"avg_{name}"]
        stddev = stats[f"stddev_pop_{name}"]
        return (col(name) - mean) / stddev if stddev else lit(0.0)

    # K-means fails unless there are at least two distinct feature vectors.
    if any(stats[f"stddev_pop_{name}"] for name in MEASURES):
        feature_cols = {f"z_{name}": standardize(name) for name in MEASURES}
        features = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(days.withColumns(feature_cols))
        model = KMeans(
            k=N_REGIMES,
            seed=SEED,
            maxIter=REGIME_MAX_ITERATIONS,
            tol=0.01,
            predictionCol="regime",
        ).fit(features)
        clustered_days = model.transform(features)
        converged = model.summary.numIter < REGIME_MAX_ITERATIONS
    else:
        clustered_days = days.withColumn("regime", lit(0))
        converged = True
    profiles = clustered_days.groupBy("regime").agg(
        *(avg(name).alias(name) for name in MEASURES),
        count("*").alias("n_county_days"),
        avg(col("had_fire").cast("double")).alias("fire_share"),
        lit(converged).alias("converged"),
    )
    write_table(profiles, f"{output_folder(spark, out_dir)}/weather_regimes")
    return clustered_days.select(*COUNTY_DAY_KEY, "regime", "had_fire")

"""The risk index: a weighted sum of eight inputs, each min-max normalized over the full history."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lpad, try_divide, when

from cindergrid.operators.fires import (
    COUNTY_DAY_KEY,
    get_distinct_fires,
    aggregate_fires_by_county_day,
)
from cindergrid.operators.joins import Lookup
from cindergrid.schemas import MEASURES
from cindergrid.sources.scratch import materialize_with_count

# Signed weight of each normalized input, in summation order.
WEIGHTS = {
    "temp_max_f": 0.20,
    "wind_gusts_max_mph": 0.20,
    "sunshine_duration_s": 0.10,
    "num_fires": 0.10,
    "avg_frp": 0.05,
    "avg_bright": 0.05,
    "rain_sum_in": -0.20,
    "temp_min_f": -0.10,
}
FIRE_INPUTS = ("num_fires", "avg_bright", "avg_frp")
SCORE_DECIMALS = 4
GEOID_WIDTH = 5


def _input_column(name: str) -> Column:
    """Return an input column. Null fire inputs default to zero; null weather inputs stay null."""
    return (
        coalesce(col(name).cast("double"), lit(0.0))
        if name in FIRE_INPUTS
        else col(name)
    )


def input_bounds_aggregates() -> list[Column]:
    """Return the ``min_<input>`` and ``max_<input>`` aggregate expressions."""
    min_exprs = [F.min(_input_column(name)).alias(f"min_{name}") for name in WEIGHTS]
    return min_exprs + [
        F.max(_input_column(name)).alias(f"max_{name}") for name in WEIGHTS
    ]


def normalize_inputs(bounds: Row | DataFrame) -> dict[str, Column]:
    """Min-max normalize each input to [0, 1]. Constant inputs become null.

    ``bounds`` is either a single Row of constants or a DataFrame with per-row min and max columns.
    """
    normalized = {}
    for name in WEIGHTS:
        lower, upper = (
            lit(bounds[f"{agg}_{name}"]).cast("double") for agg in ("min", "max")
        )
        normalized[name] = try_divide(_input_column(name) - lower, upper - lower)
    return normalized


def weighted_score(
    normalized: Mapping[str, Column], weights: Mapping[str, float]
) -> Column:
    """Return the rounded weighted sum, or null if any term is null."""
    terms = (normalized[name] * weight for name, weight in weights.items())
    return F.round(reduce(operator.add, terms), SCORE_DECIMALS)


def risk_index(
    normalized: Mapping[str, Column], weights: Mapping[str, float] = WEIGHTS
) -> Column:
    """Return the risk score, or null for county-days without fires."""
    return when(col("num_fires").isNotNull(), weighted_score(normalized, weights))


def build_risk_table(df: DataFrame, score: Column) -> DataFrame:
    """Project joined weather and fire rows to the published risk schema."""
    geoid = lpad(col("geoid").cast("string"), GEOID_WIDTH, "0")
    return df.select(
        "date", geoid.alias("geoid"), *MEASURES, *FIRE_INPUTS, score.alias("risk_index")
    )


class RiskScoring:
    """Computes the risk index, normalized over a given weather and fire history.

    The fire summary is materialized once so that normalization and scoring use identical means.
    The bounds are collected as one row and inlined as literals, avoiding an unpartitioned window.
    Duplicate weather rows do not affect the bounds, so that pass needs no shuffle if the summary is small.
    """

    def __init__(self, weather: DataFrame, fire_days: DataFrame):
        self.weather = weather
        self.fire_days, n_fire_days = materialize_with_count(fire_days, "fire-days")
        self._join_fires = Lookup(self.fire_days, n_fire_days, COUNTY_DAY_KEY).join_for(
            weather
        )
        self.scaled = normalize_inputs(
            self.with_fires(weather).agg(*input_bounds_aggregates()).first()
        )
        self.score = risk_index(self.scaled)

    @classmethod
    def from_detections(
        cls, weather: DataFrame, detections: DataFrame
    ) -> "RiskScoring":
        return cls(
            weather, aggregate_fires_by_county_day(get_distinct_fires(detections))
        )

    def with_fires(self, weather: DataFrame, how: str = "left") -> DataFrame:
        """Join the fire summary on county and date."""
        return self._join_fires(weather, how)

    def rows(self) -> DataFrame:
        """Join deduplicated weather rows with fires. Differing forecasts for a county-day are all retained."""
        return self.with_fires(self.weather.distinct())

    def table(self) -> DataFrame:
        return build_risk_table(self.rows(), self.score)

    def county_days(self, *extra_aggs: Column) -> DataFrame:
        """Return the maximum ``score``, possibly null, for each county and date in the weather data."""
        joined = self.with_fires(self.weather.filter(col("date").isNotNull()))
        return joined.groupBy(*COUNTY_DAY_KEY).agg(
            F.max(self.score).alias("score"), *extra_aggs
        )

    def scores(self, *extra_aggs: Column) -> DataFrame:
        """Return county-days with a non-null ``score``. Those without fires are dropped before the shuffle."""
        joined = self.with_fires(self.weather, "inner")
        max_scores = joined.groupBy(*COUNTY_DAY_KEY).agg(
            F.max(self.score).alias("score"), *extra_aggs
        )
        return max_scores.filter(col("score").isNotNull())

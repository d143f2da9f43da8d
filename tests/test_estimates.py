"""Accuracy tests for approximate aggregations and ML models, on sample and edge-case data."""

import json
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from cindergrid.operators.risk import WEIGHTS
from cindergrid.plans import learning
from cindergrid.plans.fire_activity import (
    approx_burning_cells,
    approx_fire_power_quantiles,
)
from cindergrid.plans.learning_sql import (
    FIRE_POWER_EXAMPLES,
    LOW_CONFIDENCE_EXAMPLES,
    NEXT_DAY_EXAMPLES,
    REGIME_DAYS,
    RISK_WEIGHT_EXAMPLES,
)
from cindergrid.plans.risk_reports import approx_risk_classes
from cindergrid.plans.risk_sql import RISK_TABLE
from cindergrid.plans.shared_sql import FIRES
from cindergrid.schemas import MEASURES
from tests.support import (
    assert_rows_equal,
    make_date,
    make_detection,
    make_forecast,
    collect_sorted_rows,
    run_sql,
    read_parquet_rows,
    read_text_files,
)

MODELS = {
    "next_day_fire": (learning.learn_next_day_fire, NEXT_DAY_EXAMPLES),
    "fire_power": (learning.learn_fire_power, FIRE_POWER_EXAMPLES),
    "low_confidence": (learning.learn_low_confidence, LOW_CONFIDENCE_EXAMPLES),
}


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantile(values: list[float], estimate: float, quantile: float) -> None:
    assert estimate in values
    assert np.mean(np.array(values) <= estimate) >= quantile - 0.005
    assert np.mean(np.array(values) < estimate) <= quantile + 0.005


def build_design_matrix(examples: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([[*row["inputs"], 1] for row in examples]), np.array(
        [row["label"] for row in examples], float
    )


def test_fire_power_quantiles_are_within_tolerance(spark, data_dir):
    frp_by_geoid = defaultdict(list)
    for fire in run_sql(
        f"FROM ({FIRES}) WHERE geoid IS NOT NULL", data_dir
    ).to_pylist():
        for group in (fire["geoid"], None):
            frp_by_geoid[group].append(fire["frp"])
    rows = collect_sorted_rows(approx_fire_power_quantiles(spark, data_dir))
    assert len(rows) == len(frp_by_geoid)
    for geoid, n_fires, *estimates in rows:
        assert n_fires == len(frp_by_geoid[geoid])
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert_quantile(frp_by_geoid[geoid], estimate, quantile)


def test_burning_cell_counts_are_within_tolerance(spark, data_dir, out):
    cells = defaultdict(set)
    for fire in run_sql(
        f"FROM ({FIRES}) WHERE geoid + latitude + longitude IS NOT NULL", data_dir
    ).to_pylist():
        geoid = fire["geoid"]
        month = fire["date"].replace(day=1)
        keys = (
            ("county_month", geoid, month),
            ("county", geoid, None),
            ("month", None, month),
            ("all", None, None),
        )
        for key in keys:
            cells[key].add(
                (
                    math.floor(fire["longitude"] * 256),
                    math.floor(fire["latitude"] * 256),
                )
            )
    estimates = {
        row[:3]: row[3]
        for row in collect_sorted_rows(approx_burning_cells(spark, data_dir, out))
    }
    assert estimates == pytest.approx(
        {key: len(group) for key, group in cells.items()}, rel=0.05, abs=2
    )
    assert (
        max(
            len(sketch)
            for (sketch,) in read_parquet_rows(f"{out}/burning_cell_sketches", "sketch")
        )
        < 17_000
    )


def test_risk_classes_match_score_quintiles(spark, data_dir, out):
    scores = run_sql(RISK_TABLE, data_dir)["risk_index"].drop_null().to_pylist()
    classes, upper_bounds, counts = zip(
        *collect_sorted_rows(approx_risk_classes(spark, data_dir, out))
    )
    assert classes == (1, 2, 3, 4, 5) and upper_bounds[-1] == max(scores)
    for risk_class, upper_bound in zip(classes, upper_bounds):
        assert_quantile(scores, upper_bound, risk_class / 5)
    expected = np.searchsorted(upper_bounds, sorted(scores)) + 1
    assert list(counts) == list(np.bincount(expected)[1:])
    assert read_parquet_rows(
        f"{out}/classified_risk", "risk_index", "risk_class"
    ) == list(zip(sorted(scores), expected))


@pytest.mark.parametrize("name", MODELS)
def test_held_out_error_is_no_worse_than_least_squares(spark, data_dir, out, name):
    job, sql = MODELS[name]
    predictions_df = job(spark, data_dir, out)
    keys = predictions_df.columns[:-1]
    expected_rows = collect_sorted_rows(
        run_sql(f"FROM ({sql}) WHERE held_out OR label IS NULL", data_dir),
        *keys,
        "label",
    )
    rows = collect_sorted_rows(predictions_df)
    assert_rows_equal([row[:-1] for row in rows], [row[:-1] for row in expected_rows])
    assert all(
        (
            0 <= row[-1] <= 1
            if "probability" in predictions_df.columns
            else math.isfinite(row[-1])
        )
        for row in rows
    )
    mse = np.mean(
        [
            (row[-1] - expected[-1]) ** 2
            for row, expected in zip(rows, expected_rows)
            if expected[-1] is not None
        ]
    )

    examples = run_sql(f"FROM ({sql}) WHERE label IS NOT NULL", data_dir).to_pylist()
    weights = np.linalg.lstsq(
        *build_design_matrix([row for row in examples if not row["held_out"]])
    )[0]
    features, labels = build_design_matrix([row for row in examples if row["held_out"]])
    assert mse <= 1.05 * np.mean((features @ weights - labels) ** 2)
    assert json.loads(read_text_files(f"{out}/{name}/report"))[
        "mean_squared_error"
    ] == pytest.approx(mse)


def test_saved_model_scores_new_rows(spark, odd_dir, out):
    predictions_df = learning.learn_fire_power(spark, odd_dir, out)
    held_out_df = spark.createDataFrame(
        run_sql(f"FROM ({FIRE_POWER_EXAMPLES}) WHERE held_out", odd_dir).drop_columns(
            "label"
        )
    )
    scored_df = PipelineModel.load(f"{out}/fire_power/model").transform(held_out_df)
    assert_rows_equal(
        collect_sorted_rows(scored_df, "geoid", "date", "prediction"),
        collect_sorted_rows(predictions_df.drop("log_frp")),
    )


def test_single_date_leaves_no_training_data(spark, tables):
    tables.add("county_weather", [make_forecast()]).add(
        "fire_detections", [make_detection(frp=1.0)]
    )
    assert collect_sorted_rows(
        learning.learn_fire_power(spark, tables.dir), "log_frp", "predicted_log_frp"
    ) == [(0.0, None)]
    assert collect_sorted_rows(
        learning.learn_weather_regimes(spark, tables.dir), "regime", "had_fire"
    ) == [(0, True)]


@pytest.mark.parametrize(("code", "chance"), [("n", 0.0), ("l", 1.0)])
def test_single_class_training_data_predicts_that_class(spark, tables, code, chance):
    training_rows = [
        make_detection(confidence=code, frp=float(frp)) for frp in range(5)
    ]
    tables.add(
        "fire_detections",
        [*training_rows, make_detection(confidence="nominal", acq_date=make_date(2))],
    )
    assert collect_sorted_rows(
        learning.learn_low_confidence(spark, tables.dir), "is_low", "probability"
    ) == [(None, chance)]


def test_risk_weights_match_least_squares_fit(spark, data_dir):
    features, labels = build_design_matrix(
        run_sql(RISK_WEIGHT_EXAMPLES, data_dir).to_pylist()
    )
    expected = dict(zip([*WEIGHTS, "intercept"], np.linalg.lstsq(features, labels)[0]))
    rows = learning.learn_risk_weights(spark, data_dir).collect()
    assert {row.term: row.learned_weight for row in rows} == pytest.approx(
        expected, abs=1e-6
    )
    assert {row.term: row.fixed_weight for row in rows} == WEIGHTS | {"intercept": 0}
    assert {row.n_examples for row in rows} == {len(labels)}


def test_weather_regimes_have_low_within_cluster_variance(spark, sample_dir, out):
    days = collect_sorted_rows(
        run_sql(REGIME_DAYS, sample_dir), "geoid", "date", "had_fire", *MEASURES
    )
    rows = collect_sorted_rows(
        learning.learn_weather_regimes(spark, sample_dir, out),
        "geoid",
        "date",
        "had_fire",
        "regime",
    )
    assert [row[:3] for row in rows] == [row[:3] for row in days]

    weather = np.array([row[3:] for row in days])
    regimes = np.array([row[3] for row in rows])
    scaled_features = (weather - weather.mean(axis=0)) / weather.std(axis=0)
    centroids = np.array(
        [scaled_features[regimes == regime].mean(axis=0) for regime in range(6)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == regimes) >= 0.95
    assert (
        squared_distances[np.arange(len(scaled_features)), regimes].sum()
        <= 0.55 * (scaled_features**2).sum()
    )
    profiles = [
        (k, int(sum(regimes == k)), float(weather[regimes == k, 0].mean()))
        for k in range(6)
    ]
    assert_rows_equal(
        read_parquet_rows(
            f"{out}/weather_regimes", "regime", "n_county_days", "temp_max_f"
        ),
        profiles,
    )


def test_six_distinct_climates_map_to_six_regimes(spark, tables, out):
    days = [
        make_forecast(
            geoid=climate,
            date=make_date(n),
            temp_max_f=30.0 * (climate % 3) + n / 50,
            rain_sum_in=climate // 3,
        )
        for climate in range(6)
        for n in range(20)
    ]
    edge_cases = [
        days[0],
        days[0] | {"temp_max_f": -99.0},
        make_forecast(date=None),
        make_forecast(temp_min_f=None),
    ]
    tables.add("county_weather", days + edge_cases).add(
        "fire_detections", [make_detection(county_geoid="5")]
    )
    rows = collect_sorted_rows(
        learning.learn_weather_regimes(spark, tables.dir, out),
        "geoid",
        "regime",
        "had_fire",
    )
    assert read_parquet_rows(f"{out}/weather_regimes", "converged") == [(True,)] * 6
    assert len(rows) == 120 and [geoid for geoid, _, had_fire in rows if had_fire] == [
        5
    ]
    assert sorted(regime for _, regime in {row[:2] for row in rows}) == list(range(6))

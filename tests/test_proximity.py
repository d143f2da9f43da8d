"""Tests for nearest-neighbor matching of detections, checked against all-pairs results."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cindergrid.functions.neighbors import find_nearest_in_groups
from cindergrid.plans.fire_activity import fire_satellite_confirmation
from cindergrid.plans.fire_activity_sql import CONFIRMATIONS
from tests.support import (
    assert_rows_equal_unordered,
    make_date,
    make_detection,
    collect_sorted_rows,
    run_sql,
)


def points_strategy(minutes: st.SearchStrategy) -> st.SearchStrategy:
    point = st.tuples(*[st.integers(0, 6)] * 3, minutes)
    return st.lists(point, min_size=2, max_size=60).map(
        lambda rows: np.array(rows, float)
    )


@settings(deadline=None, database=None)
@given(points_strategy(st.integers(-70, 190)), points_strategy(st.integers(0, 120)))
def test_finds_nearest_target_within_time_window(queries, targets):
    group_starts = np.array([0, len(targets) // 2])
    query_groups = np.arange(len(queries)) % 2
    deltas = queries[:, None] - targets
    distances = np.linalg.norm(deltas[..., :3], axis=2)
    in_group = (np.arange(len(targets)) >= group_starts[1]) == query_groups[:, None]
    distances[~in_group | (np.abs(deltas[..., 3]) > 60) | (distances > 3)] = np.inf

    nearest_indices = find_nearest_in_groups(
        queries, query_groups, targets, group_starts, reach=3.0, minutes=60
    )
    assert list(nearest_indices >= 0) == list(np.isfinite(distances.min(axis=1)))
    assert list(distances[np.arange(len(queries)), nearest_indices]) == list(
        distances.min(axis=1)
    )


def test_confirmation_handles_thresholds_midnight_antimeridian_and_pole(spark, tables):
    cases = [
        (
            {"latitude": 10.0, "acq_time": 2330},
            {"acq_date": make_date(2), "acq_time": 30},
            1,
        ),
        ({"latitude": 20.0}, {"acq_time": 1301}, 0),
        ({"latitude": 30.0}, {"latitude": 30.0089}, 1),
        ({"latitude": 40.0}, {"latitude": 40.0091}, 0),
        ({"latitude": 50.0, "longitude": 179.999}, {"longitude": -179.999}, 1),
        ({"latitude": 60.0}, {"satellite": "N", "acq_time": 1201}, 0),
        ({"latitude": 89.999, "longitude": 0.0}, {"longitude": 180.0}, 1),
    ]
    for base_fields, overrides, _ in cases:
        tables.add(
            "fire_detections",
            [
                make_detection(**base_fields),
                make_detection(**base_fields, satellite="N20") | overrides,
            ],
        )
    actual = collect_sorted_rows(
        fire_satellite_confirmation(spark, tables.dir), "latitude", "n_other_satellites"
    )
    assert [count for _, count in actual] == [
        count for *_, count in cases for _ in range(2)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_dense_clusters_are_subdivided_without_losing_matches(spark, tables):
    rng = random.Random(6)
    clusters = [
        ("N", 40.0, 0.0005),
        ("N20", 40.008, 0.0005),
        ("N21", 40.004, 0.01),
        ("X", 40.0, 0.0),
    ]
    rows = [
        make_detection(
            satellite=satellite,
            latitude=latitude + rng.uniform(-spread, spread),
            longitude=-100 + rng.uniform(-spread, spread),
            acq_time=rng.choice([1100, 1200]) + rng.randrange(60),
        )
        for satellite, latitude, spread in clusters
        for _ in range(200)
    ]
    tables.add("fire_detections", rows)
    assert_rows_equal_unordered(
        fire_satellite_confirmation(spark, tables.dir),
        run_sql(CONFIRMATIONS, tables.dir),
    )

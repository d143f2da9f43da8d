"""Tests for assigning points to counties."""

import math
import random

import pytest

from cindergrid.operators.county_map import CountyMap
from cindergrid.plans.enrichment import approx_county_lookup
from cindergrid.sources.tables import read_table
from tests.plain_geometry import (
    distance_to_boundary,
    contains,
    find_nearest_county,
    get_valid_shapes,
)
from tests.support import (
    make_box_ring,
    make_detection,
    make_landed_detection,
    collect_sorted_rows,
    shape,
)


def assign_points_to_counties(
    spark, tables, shapes: list[dict], points: list, **options
) -> list[tuple]:
    """Return the assigned county GEOID and distance for each point, in input order."""
    tables.add("county_shapes", shapes)
    tables.add(
        "fire_detections",
        [
            make_detection(acq_time=n, longitude=x, latitude=y)
            for n, (x, y) in enumerate(points)
        ],
    )
    county_map = CountyMap(read_table(spark, tables.dir, "county_shapes"), **options)
    assigned_df = county_map.assign(
        read_table(spark, tables.dir, "fire_detections").drop("county_geoid")
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            assigned_df, "acq_time", "county_geoid", "distance_deg"
        )
    ]


def make_star_ring(
    rng: random.Random,
    x: float,
    y: float,
    radius_range: tuple[float, float],
    n_vertices: int,
    grid_scale: int,
) -> list:
    """Build a clockwise ring with vertices snapped to a grid, so points can lie exactly on its edges."""
    polar_coords = (
        (-2 * math.pi * i / n_vertices, rng.uniform(*radius_range))
        for i in range(n_vertices)
    )
    vertices = (
        (x + radius * math.cos(angle), y + radius * math.sin(angle))
        for angle, radius in polar_coords
    )
    return [
        (round(a * grid_scale) / grid_scale, round(b * grid_scale) / grid_scale)
        for a, b in vertices
    ]


def test_assigns_interior_boundary_and_exterior_points(spark, tables):
    shapes = [
        shape(
            1,
            "00002",
            make_box_ring(0, 0, 4, 4),
            make_box_ring(1, 1, 2, 2)[::-1],
            make_box_ring(3, 3, 3.5, 3.5)[::-1],
        ),
        shape(2, "00001", make_box_ring(4, 0, 8, 4), make_box_ring(20, 0, 21, 1)),
        shape(3, "", make_box_ring(3, 3, 3.5, 3.5), geoid_lower="00009"),
        shape(4, "00005", make_box_ring(7, 3, 9, 5)),
        shape(5, None, make_box_ring(-3, 0, -1, 4)),
    ]
    cases = {
        "inside": ((0.5, 0.5), ("00002", None)),
        "level with a vertex": ((0.5, 1), ("00002", None)),
        "in a lake": ((1.25, 1.5), ("00002", 0.25)),
        "in a city that fills a hole": ((3.25, 3.25), ("00009", None)),
        "on a shared border": ((4, 2), ("00001", 0.0)),
        "on a level edge": ((2, 4), ("00002", 0.0)),
        "on a corner": ((0, 0), ("00002", 0.0)),
        "on an island": ((20.5, 0.5), ("00001", None)),
        "in an overlap": ((7.5, 3.5), ("00001", None)),
        "on one border but inside another county": ((8, 3.5), ("00005", None)),
        "in a shape without id": ((-2, 2), ("00002", 2.0)),
        "equally far from two": ((4, -3), ("00001", 3.0)),
        "very far": ((21 + 2.0**20, 0.5), ("00001", 2.0**20)),
        "without a coordinate": ((None, 1), (None, None)),
    }
    assignments = assign_points_to_counties(
        spark, tables, shapes, [point for point, _ in cases.values()]
    )
    assert dict(zip(cases, assignments)) == {
        name: expected for name, (_, expected) in cases.items()
    }


@pytest.mark.parametrize(
    ("seed", "expected_lookups"), [(1, 0), (2, 20_000), (3, 2_000_000)]
)
def test_matches_brute_force_across_grid_sizes(spark, tables, seed, expected_lookups):
    rng = random.Random(seed)
    shapes = []
    for feature_id in range(12):
        x, y = rng.uniform(-6, 6), rng.uniform(-6, 6)
        rings = (
            make_star_ring(rng, x, y, (1.5, 3), 14, 4),
            make_star_ring(rng, x, y, (0.5, 0.9), 5, 4)[::-1],
        )
        shapes.append(shape(feature_id, f"{rng.randint(1, 9):05}", *rings))
    points = [(rng.randint(-80, 80) / 8, rng.randint(-80, 80) / 8) for _ in range(3000)]
    points += [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(100)]
    assignments = assign_points_to_counties(
        spark, tables, shapes, points, expected_lookups=expected_lookups
    )
    assert [geoid for geoid, _ in assignments] == [
        find_nearest_county(shapes, *point) for point in points
    ]
    assert any(distance == 0 for _, distance in assignments)


def test_assigns_county_to_extreme_coordinates(spark, tables):
    points = [(1.7e308, -1.7e308), (-1e300, 0.5), (5e-324, -0.0)]
    assignments = assign_points_to_counties(
        spark, tables, [shape(1, "00001", make_box_ring(0, 0, 4, 4))], points
    )
    assert [geoid for geoid, _ in assignments] == ["00001"] * 3


def test_raises_without_valid_shapes(spark, tables):
    with pytest.raises(ValueError, match="no county shape"):
        assign_points_to_counties(
            spark,
            tables,
            [shape(1, None, make_box_ring(0, 0, 1, 1)), shape(2, "00001")],
            [(0, 0)],
        )


def test_approx_lookup_is_within_tolerance(spark, tables):
    rng = random.Random(4)
    shapes = [
        shape(
            n,
            f"{n + 1:05}",
            make_star_ring(rng, n % 3 / 4, n // 3 / 4, (0.08, 0.14), 60, 10**6),
        )
        for n in range(6)
    ]
    shapes.append(shape(9, "00009", make_box_ring(0.9001, 0.2001, 0.9002, 0.2002)))
    points = [(rng.uniform(-0.3, 1), rng.uniform(-0.3, 0.6)) for _ in range(1500)]
    tables.add("county_shapes", shapes)
    tables.add(
        "fire_landed",
        [make_landed_detection(*point) for point in [*points, points[0], ("n/a", 1)]],
    )

    rows = collect_sorted_rows(approx_county_lookup(spark, tables.dir))
    assert {(x, y): n_rows for y, x, _, n_rows in rows} == dict.fromkeys(points, 1) | {
        points[0]: 2
    }
    for y, x, geoid, _ in rows:
        distances = {
            shape_geoid: (
                0 if contains(rings, x, y) else distance_to_boundary(rings, x, y)
            )
            for shape_geoid, rings in get_valid_shapes(shapes)
        }
        assert distances[geoid] <= min(distances.values()) + 0.01

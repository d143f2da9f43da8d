"""Tests for fire events, growth and outlines, checked against brute-force results."""

import json
import math
import random
from collections import defaultdict
from itertools import groupby, permutations
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from cindergrid.functions.geometry import KM_PER_DEGREE
from cindergrid.operators import ignitions, outlines
from cindergrid.operators.boxes import union_boxes
from cindergrid.operators.components import connected_components
from cindergrid.operators.county_map import CountyMap
from cindergrid.plans.fire_events import (
    fire_event_growth,
    fire_event_perimeters,
    fire_events,
    fire_ignitions,
)
from cindergrid.plans.fire_events_sql import EVENT_FIRES, EVENTS
from cindergrid.settings import SMALL_INPUT_BYTES, TASK_ROWS
from cindergrid.sources.scratch import materialize, scratch_path, scratch_scope
from cindergrid.sources.tables import read_table
from tests.plain_geometry import contains, signed_area
from tests.support import (
    assert_rows_equal,
    assert_rows_equal_unordered,
    make_box_ring,
    make_date,
    make_detection,
    collect_sorted_rows,
    run_sql,
    shape,
    read_parquet_rows,
)

# Grid size in degrees. Test pixels align to this grid so the area of their union can be found by counting squares.
UNIT = 1 / 1024


def make_detection_in_cell(x: int, y: int, day: int) -> dict:
    return make_detection(
        longitude=(x + 0.5) / 64, latitude=(y + 0.5) / 64, acq_date=make_date(day)
    )


def get_scratch_file_row_counts(spark, label: str = "*") -> list[int]:
    """Return the number of rows each task wrote to the current scope's scratch tables matching `label`."""
    scratch_dir = Path(urlparse(scratch_path(spark, "any")).path).parent
    return [
        pq.read_metadata(file).num_rows
        for file in scratch_dir.glob(f"{label}-*/part-*")
    ]


def make_unit_squares_df(spark, squares: list[tuple[int, int, int]]):
    rows = [
        (event, x * UNIT, y * UNIT, (x + 1) * UNIT, (y + 1) * UNIT)
        for event, x, y in squares
    ]
    return spark.createDataFrame(
        rows, "event bigint, west double, south double, east double, north double"
    )


def compute_convex_hull_area(cells: set[tuple[int, int]]) -> float:
    """Compute the area of the cells' convex hull by brute force.

    A pair of corners is a hull edge if no corner lies to its right or is collinear beyond its endpoints.
    """
    corners = {(x + dx, y + dy) for x, y in cells for dx in (0, 1) for dy in (0, 1)}

    def is_hull_edge(a, b) -> bool:
        cross_products = (
            ((b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0]), c)
            for c in corners
        )
        return all(
            cross > 0 or (cross == 0 and min(a, b) <= c <= max(a, b))
            for cross, c in cross_products
        )

    return (
        sum(
            a[0] * b[1] - b[0] * a[1]
            for a, b in permutations(corners, 2)
            if is_hull_edge(a, b)
        )
        / 2
    )


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_labels_paths_and_stars_with_min_node(spark):
    path_df = spark.range(100, 400).selectExpr("id AS a", "id + 1 AS b")
    star_df = spark.range(2, 60).selectExpr("id", "60L")
    expected = [(node, 2) for node in range(2, 61)] + [
        (node, 100) for node in range(100, 401)
    ]
    assert (
        collect_sorted_rows(
            connected_components(path_df.union(star_df)), "node", "component"
        )
        == expected
    )


def test_event_spans_spatial_and_temporal_blocks(spark, tables, out):
    chain = [
        make_detection_in_cell(step - 300, 300 - step, 2 * step) for step in range(600)
    ]
    too_far = make_detection_in_cell(-302, 300, 0)
    too_late = make_detection_in_cell(299, -299, 2 * 599 + 3)
    events_df = fire_events(
        spark, tables.add("fire_detections", [*chain, too_far, too_late]).dir, out
    )
    assert collect_sorted_rows(events_df, "n_fires") == [(1,), (1,), (600,)]
    assert_rows_equal_unordered(events_df, run_sql(EVENTS, tables.dir))
    assert read_parquet_rows(f"{out}/event_fires", "origin_x").count((-300,)) == 600


def test_growth_matches_brute_force(spark, odd_dir):
    events = defaultdict(lambda: defaultdict(list))
    for fire in run_sql(EVENT_FIRES, odd_dir).to_pylist():
        events[fire["start_date"], fire["origin_x"], fire["origin_y"]][
            fire["date"]
        ].append((fire["x"], fire["y"]))
    expected = []
    for event_key, cells_by_date in sorted(events.items()):
        burned_cells = set()
        for date, cells in sorted(cells_by_date.items()):
            new_cells, burned_cells = set(cells) - burned_cells, burned_cells | set(
                cells
            )
            max_distance = max(math.dist(cell, event_key[1:]) for cell in burned_cells)
            expected.append(
                (
                    *event_key,
                    date,
                    len(cells),
                    len(new_cells),
                    len(burned_cells),
                    compute_convex_hull_area(burned_cells),
                    max_distance,
                )
            )
    assert_rows_equal(collect_sorted_rows(fire_event_growth(spark, odd_dir)), expected)


def test_growth_treats_fires_that_merge_later_as_one_event(spark, tables):
    cells = [(0, 0, 1), (2, 2, 1), (1, 1, 2), (1, 1, 3), (2, 0, 5)]
    growth_df = fire_event_growth(
        spark,
        tables.add(
            "fire_detections", [make_detection_in_cell(*cell) for cell in cells]
        ).dir,
    )
    assert collect_sorted_rows(growth_df, "date", "n_new_cells", "hull_cells") == [
        (make_date(1), 2, 5.0),
        (make_date(2), 1, 5.0),
        (make_date(3), 0, 5.0),
        (make_date(5), 1, 7.0),
    ]


@pytest.mark.parametrize("is_large", [False, True], ids=["small", "large"])
def test_outlines_and_county_areas_match_rasterized_pixels(
    spark, tables, out, request, monkeypatch, is_large
):
    """Check outlines and county areas for an event that spans four tiles."""
    if is_large:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(outlines, "STEPS_PER_LINE", 5)
    rng = random.Random(3)
    pixels = {
        (rng.randint(-12, 12), rng.randint(-12, 12)): (rng.randint(1, 2), 1)
        for _ in range(110)
    }
    burned_squares = {
        (x + dx, y + dy)
        for (x, y), (w, h) in pixels.items()
        for dx in range(-w, w)
        for dy in range(-h, h)
    }
    unit_km = UNIT * KM_PER_DEGREE
    fires = [
        make_detection(
            longitude=x * UNIT,
            latitude=y * UNIT,
            scan=2 * w * unit_km,
            track=2 * h * unit_km,
        )
        for (x, y), (w, h) in pixels.items()
    ]
    shapes = [
        shape(1, "00001", make_box_ring(-1, -1, 3 * UNIT, 1)),
        shape(2, "00002", make_box_ring(3 * UNIT, -1, 1, 1)),
    ]
    tables.add("county_shapes", shapes).add(
        "fire_detections", [*fires, fires[0], make_detection(latitude=None)]
    )
    rows = fire_event_perimeters(spark, tables.dir, out).collect()

    for geoid, n_squares in (
        ("00001", sum(x < 3 for x, _ in burned_squares)),
        ("00002", sum(x >= 3 for x, _ in burned_squares)),
    ):
        area = sum(row.burned_km2 for row in rows if row.county_geoid == geoid)
        assert area == pytest.approx(n_squares * unit_km**2, rel=1e-6)
    assert sum(row.share for row in rows) == pytest.approx(1)

    n_boundary_edges = sum(
        (x + dx, y + dy) not in burned_squares
        for x, y in burned_squares
        for dx, dy in ((0, 1), (1, 0), (0, -1), (-1, 0))
    )
    assert [row.perimeter_km for row in rows] == pytest.approx(
        [n_boundary_edges * unit_km] * 2, rel=1e-6
    )

    rings = []
    for (_, is_hole), lines in groupby(
        read_parquet_rows(
            f"{out}/event_outlines", "ring", "is_hole", "line_no", "line"
        ),
        lambda row: row[:2],
    ):
        ring = [
            point for *_, line in lines for point in json.loads(line)["coordinates"]
        ]
        assert ring[0] == ring[-1] and (signed_area(ring) < 0) == is_hole
        rings.append(ring)
    assert any(signed_area(ring) < 0 for ring in rings)
    for x in range(-15, 15):
        for y in range(-15, 15):
            assert contains(rings, (x + 0.5) * UNIT, (y + 0.5) * UNIT) == (
                (x, y) in burned_squares
            )


def test_rows_per_task_stay_bounded_for_large_burned_area(spark, tables, configure):
    tables.add("county_shapes", [shape(1, "00001", make_box_ring(0, 0, 1, 1))])
    county_map = CountyMap(read_table(spark, tables.dir, "county_shapes"))
    squares_df = make_unit_squares_df(
        spark, [(n, 1 + n % 50, 1 + n // 50) for n in range(2500)]
    )
    configure(TASK_ROWS.key, 100)
    configure(SMALL_INPUT_BYTES.key, 0)
    with scratch_scope(spark):
        footprint_df = materialize(union_boxes(squares_df, "event", 2500), "ground")
        steps_df = materialize(outlines.outline_steps(footprint_df, "event"), "steps")
        assert (
            materialize(
                outlines.build_geojson_rings(steps_df, "event"), "rings"
            ).count()
            == 2500
        )
        assert (
            county_map.assign_boxes(footprint_df, 2048)
            .filter("county_geoid = '00001'")
            .count()
            == 2500
        )
        for label in ("ground", "steps", "rings", "tested-positions"):
            assert max(get_scratch_file_row_counts(spark, label)) < 300, label


def test_rings_are_unchanged_when_outline_exceeds_task_row_limit(spark, configure):
    rng = random.Random(5)
    grid_size_by_event = {1: 12, 2: 4, 3: 4}
    squares = [
        (event, x, y)
        for event, n in grid_size_by_event.items()
        for x in range(n)
        for y in range(n)
        if rng.random() < 0.6
    ]
    footprint_df = materialize(make_unit_squares_df(spark, squares), "ground")

    def collect_rings() -> list[tuple]:
        return collect_sorted_rows(
            outlines.build_geojson_rings(
                materialize(outlines.outline_steps(footprint_df, "event"), "steps"),
                "event",
            )
        )

    expected = collect_rings()
    areas = (signed_area(json.loads(line)["coordinates"]) for *_, line in expected)
    square_area = signed_area([(0, 0), (UNIT, 0), (UNIT, UNIT), (0, UNIT), (0, 0)])
    assert sum(areas) == pytest.approx(len(squares) * square_area)
    configure(TASK_ROWS.key, 40)
    assert collect_rings() == expected


def test_very_large_and_very_small_pixels_produce_outlines(spark, tables):
    fires = [
        make_detection(scan=10.5, track=1.0),
        make_detection(acq_date=make_date(9), scan=0.01, track=0.01),
    ]
    tables.add("county_shapes", [shape(1, "00001", make_box_ring(0, 0, 1, 1))]).add(
        "fire_detections", fires
    )
    (_, large_km2), (_, small_km2) = collect_sorted_rows(
        fire_event_perimeters(spark, tables.dir), "start_date", "event_km2"
    )
    assert large_km2 == pytest.approx(10.5, rel=0.05) and 0.01**2 <= small_km2 < 0.003


def test_ignitions_match_day_by_day_clustering(spark, tables):
    rng = random.Random(8)
    nodes = sorted(
        {
            (rng.randint(1, 9), rng.randint(-9, 9), rng.randint(-9, 9))
            for _ in range(260)
        }
    )
    root_by_node, expected = {}, {}
    for day, day_nodes in groupby(nodes, lambda node: node[0]):
        for node in day_nodes:
            neighbor_roots = {
                root_by_node[other]
                for other in root_by_node
                if day - other[0] <= 2
                and max(abs(node[1] - other[1]), abs(node[2] - other[2])) <= 1
            }
            root_by_node[node] = min(neighbor_roots | {node})
            root_by_node.update(
                {
                    other: root_by_node[node]
                    for other in root_by_node
                    if root_by_node[other] in neighbor_roots
                }
            )
        for root in set(root_by_node.values()) - expected.keys():
            expected[root] = [
                make_date(root[0]),
                *root[1:],
                list(root_by_node.values()).count(root),
                1001,
                None,
                None,
                None,
                None,
            ]
        for root, row in expected.items():
            if root_by_node[root] != root and row[5] is None:
                row[5:] = (
                    make_date(day),
                    make_date(root_by_node[root][0]),
                    *root_by_node[root][1:],
                )
    tables.add(
        "fire_detections", [make_detection_in_cell(x, y, day) for day, x, y in nodes]
    )
    assert collect_sorted_rows(fire_ignitions(spark, tables.dir)) == sorted(
        map(tuple, expected.values())
    )
    assert sum(row[5] is not None for row in expected.values()) > 10


def test_ignitions_materialize_fewer_rows_than_cell_days_for_dense_fire(spark, tables):
    fires = [
        make_detection_in_cell(x, y, day)
        for x in range(12)
        for y in range(12)
        for day in range(1, 21)
    ]
    with scratch_scope(spark):
        ignitions_df = fire_ignitions(spark, tables.add("fire_detections", fires).dir)
        assert collect_sorted_rows(
            ignitions_df, "start_date", "n_first_fires", "merged_on"
        ) == [(make_date(1), 144, None)]
        assert sum(get_scratch_file_row_counts(spark)) < len(fires)


def test_ignition_merges_are_independent_of_block_boundaries(spark, tables):
    origins = [(256 * n - n % 5, -(n % 3), n) for n in range(1, 65)]
    offsets = [(0, 0, 0), (1, 1, 0), (3, 1, 1), (4, 0, 1), (2, 2, 2), (5, 0, 3)]
    fires = [
        make_detection_in_cell(x + dx, y + dy, day + day_offset)
        for x, y, day in origins
        for dx, dy, day_offset in offsets
    ]
    expected = [
        (make_date(day), x, y, 2, 1001, None, None, None, None) for x, y, day in origins
    ]
    expected += [
        (
            make_date(day + 1),
            x + 3,
            y + 1,
            2,
            1001,
            make_date(day + 2),
            make_date(day),
            x,
            y,
        )
        for x, y, day in origins
    ]
    assert collect_sorted_rows(
        fire_ignitions(spark, tables.add("fire_detections", fires).dir)
    ) == sorted(expected)


def test_large_event_replay_respects_task_row_limit(
    spark, tables, configure, monkeypatch
):
    # A line of separate fires that merge over three days (most on the first), plus a small isolated event.
    fires = [(2 * n, 0, 1) for n in range(31)] + [
        (2 * n + 1, 0, (2, 2, 3, 2, 2, 4)[n % 6]) for n in range(30)
    ]
    fires += [(2 * n, 0, 2) for n in range(31)] + [(0, 9, 1), (2, 9, 1), (1, 9, 2)]
    tables.add("fire_detections", [make_detection_in_cell(*fire) for fire in fires])
    expected = collect_sorted_rows(fire_ignitions(spark, tables.dir))
    original_replay = ignitions._replay

    def replay_with_size_check(contacts):
        if len(contacts) > 15:
            raise ValueError(f"{len(contacts)} contacts in one task")
        return original_replay(contacts)

    configure(TASK_ROWS.key, 15)
    monkeypatch.setattr(ignitions, "_replay", replay_with_size_check)
    assert collect_sorted_rows(fire_ignitions(spark, tables.dir)) == expected
    assert {row[5] for row in expected} == {
        None,
        make_date(2),
        make_date(3),
        make_date(4),
    }


def test_missing_or_invalid_pixel_size_defaults_to_nominal(spark, tables):
    tables.add("county_shapes", [shape(1, "00001", make_box_ring(0, 0, 1, 1))])
    tables.add("fire_detections", [make_detection(scan=None, track=-1.0)])
    (row,) = fire_event_perimeters(spark, tables.dir).collect()
    assert (row.county_geoid, row.share) == ("00001", 1.0)
    assert (row.burned_km2, row.perimeter_km) == pytest.approx(
        (0.375**2, 4 * 0.375), rel=0.1
    )

"""Tests for GeoJSON import and export of county boundaries, and for the overlap audit."""

import json
import random
from collections import defaultdict

import pytest

from cindergrid.plans.counties import county_shape_catalog
from cindergrid.plans.counties_sql import SHAPE_CATALOG
from cindergrid.plans.enrichment import county_overlap_audit
from cindergrid.plans.imports import import_borders
from cindergrid.plans.risk_reports import risk_map_export
from cindergrid.plans.risk_sql import DAY_SCORES
from tests.plain_geometry import contains, signed_area
from tests.support import (
    assert_rows_equal,
    make_box_ring,
    collect_sorted_rows,
    run_sql,
    shape,
    read_parquet_rows,
    read_text_files,
)

SHAPE_METRIC_COLUMNS = [
    "geoid",
    "n_rings",
    "n_edges",
    "x_min",
    "y_min",
    "x_max",
    "y_max",
    "perimeter_deg",
    "area_deg2",
]


def test_risk_map_has_latest_scores_and_round_trips_boundaries(spark, sample_dir, out):
    layer_df = risk_map_export(spark, sample_dir, out)
    latest_scores = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            run_sql(DAY_SCORES, sample_dir).select([0, 1, 2]).drop_null()
        )
    }
    for geoid, date, score, geojson in collect_sorted_rows(
        layer_df, "geoid", "score_date", "score", "geojson"
    ):
        assert (date, score) == latest_scores.get(int(geoid), (None, None))
        assert json.loads(geojson)["properties"] == {
            "geoid": geoid,
            "score_date": date and str(date),
            "score": score,
        }

    import_borders(spark, f"{out}/risk_map", out)
    original_metrics = collect_sorted_rows(
        run_sql(SHAPE_CATALOG, sample_dir), *SHAPE_METRIC_COLUMNS
    )
    assert_rows_equal(
        collect_sorted_rows(county_shape_catalog(spark, out), *SHAPE_METRIC_COLUMNS),
        original_metrics,
    )


def test_nested_hole_is_assigned_to_innermost_enclosing_polygon(spark, tables, out):
    outer_shell, outer_hole, inner_shell, inner_hole = (
        make_box_ring(n, n, 10 - n, 10 - n) for n in range(4)
    )
    touching_hole = [(0, 0), (0.5, 0.25), (0.25, 0.5)]
    tables.add(
        "county_shapes",
        [
            shape(1, "00001", outer_hole[::-1], outer_shell, touching_hole),
            shape(2, "00001", inner_hole[::-1], inner_shell),
        ],
    )
    assert collect_sorted_rows(
        risk_map_export(spark, tables.dir, out), "n_polygons", "n_holes"
    ) == [(2, 3)]
    polygons = json.loads(read_text_files(f"{out}/risk_map"))["geometry"]["coordinates"]
    assert sorted([signed_area(ring) for ring in polygon] for polygon in polygons) == [
        [36, -16],
        [100, -64, -0.09375],
    ]
    assert all(ring[0] == ring[-1] for polygon in polygons for ring in polygon)


def test_feature_collection_is_imported_regardless_of_winding_order(
    spark, tmp_path, out
):
    square = {
        "type": "Polygon",
        "coordinates": [make_box_ring(0, 0, 3, 3), make_box_ring(1, 1, 2, 2)],
    }
    features = [
        ({"geoid": "00001"}, square),
        ({"GEOID": "00002"}, None),
        ({"NAME": "Nameless"}, square),
    ]
    collection = {
        "features": [
            {"properties": properties, "geometry": geometry}
            for properties, geometry in features
        ]
    }
    (tmp_path / "borders.geojson").write_text(json.dumps(collection, indent=2))
    import_borders(spark, str(tmp_path / "borders.geojson"), out)
    assert collect_sorted_rows(
        county_shape_catalog(spark, out, out), "geoid", "area_deg2"
    ) == [("00001", 8.0)]
    assert read_parquet_rows(f"{out}/skipped_shapes", "geoid", "skip_reason") == [
        (None, "no_id"),
        ("00002", "no_vertices"),
    ]
    assert read_parquet_rows(f"{out}/usable_shapes", "geoid") == [("00001",)]


def test_sample_overlaps_match_monte_carlo_estimate(spark, sample_dir):
    shapes_by_geoid = defaultdict(list)
    for row in run_sql(
        "FROM county_shapes WHERE len(rings) > 0", sample_dir
    ).to_pylist():
        rings = [
            [(vertex["x"], vertex["y"]) for vertex in ring] for ring in row["rings"]
        ]
        shapes_by_geoid[row["geoid_upper"] or row["geoid_lower"]].append(rings)
    overlaps = county_overlap_audit(spark, sample_dir).collect()
    rng = random.Random(1)
    assert overlaps
    for row in overlaps:
        xs, ys = zip(
            *(
                vertex
                for rings in shapes_by_geoid[row.geoid]
                for ring in rings
                for vertex in ring
            )
        )
        points = [
            (rng.uniform(min(xs), max(xs)), rng.uniform(min(ys), max(ys)))
            for _ in range(600)
        ]
        interior_points = [
            point
            for point in points
            if any(contains(rings, *point) for rings in shapes_by_geoid[row.geoid])
        ]
        n_shared = sum(
            any(contains(rings, *point) for rings in shapes_by_geoid[row.other_geoid])
            for point in interior_points
        )
        assert row.share == pytest.approx(n_shared / len(interior_points), abs=0.06)

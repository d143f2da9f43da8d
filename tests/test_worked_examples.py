"""Tests for subtle business rules, using small inputs with hand-calculated expected results."""

import json
import math

import pytest

from cindergrid.plans.enrichment import county_overlap_audit
from cindergrid.plans.fire_activity import (
    county_hops_to_fire,
    fire_hot_spots,
    fire_season_calendar,
)
from cindergrid.plans.fire_intake import fire_schema_report
from cindergrid.plans.quality import county_reconciliation
from cindergrid.plans.risk import risk_point_in_time, risk_refresh_changes
from cindergrid.plans.risk_evaluation import risk_without_static_sources
from cindergrid.plans.risk_reports import risk_regions
from cindergrid.plans.verdicts import ingest_day_verdict
from cindergrid.plans.weather import fire_site_weather, weather_gap_fill
from cindergrid.plans.weather_intake import ingest_backfill_plan
from cindergrid.schemas import MEASURES
from tests.support import (
    assert_rows_equal,
    make_box_ring,
    make_date,
    make_detection,
    make_county_forecast,
    make_fire_fetch,
    make_forecast,
    make_gazetteer_lines,
    make_landed_detection,
    make_timestamp,
    make_forecast_response,
    collect_sorted_rows,
    run,
    shape,
)


@pytest.fixture
def strip(tables):
    """Seed shapes for a row of adjacent counties 1 to 5 and an isolated county 9."""
    return tables.add(
        "county_shapes",
        [
            shape(n, f"{n:05}", make_box_ring(n, 0, n + 1, 1))
            for n in (1, 2, 3, 4, 5, 9)
        ],
    )


def make_detections(
    geoid: int, count: int = 1, date: int = 1, **overrides
) -> list[dict]:
    """Build detections with equal brightness and radiative power that differ only in latitude."""
    defaults = {
        "county_geoid": str(geoid),
        "acq_date": make_date(date),
        "run_date": make_date(date),
    }
    return [
        make_detection(latitude=40 + n / 1e4, **defaults | overrides)
        for n in range(count)
    ]


def weather(geoid: int, measure_value: float, date: int | None = 1) -> dict:
    """Build a forecast with all measures equal. Their weights sum to 0.2, as do those of the three fire features."""
    return make_forecast(
        geoid=geoid,
        date=date and make_date(date),
        **dict.fromkeys(MEASURES, measure_value),
    )


def test_gap_fill_uses_only_neighbor_values_from_previous_rounds(spark, strip):
    null_measures = dict.fromkeys(MEASURES)
    rows = [
        make_forecast(geoid=geoid, **null_measures | {"temp_max_f": max_temp})
        for geoid, max_temp in ((1, 5.0), (1, 10.0), (2, None), (5, 30.0))
    ]
    filled_df = weather_gap_fill(spark, strip.add("county_weather", rows).dir)
    assert collect_sorted_rows(filled_df, "geoid", "filled_value", "fill_round") == [
        (2, 10.0, 1),
        (3, 20.0, 2),
        (4, 30.0, 1),
    ]


def test_hops_to_nearest_burning_county_break_ties_by_lowest_geoid(spark, strip):
    strip.add(
        "fire_detections",
        make_detections(1, 10)
        + make_detections(5, 10)
        + make_detections(3, 9) * 2
        + make_detections(77, 10, date=2),
    )
    hops = collect_sorted_rows(
        county_hops_to_fire(spark, strip.dir), "geoid", "hops", "burning_geoid"
    )
    assert hops == [
        (1, 0, 1),
        (2, 1, 1),
        (3, 2, 1),
        (4, 1, 5),
        (5, 0, 5),
        (9, None, None),
    ]


def test_site_weather_interpolates_three_nearest_complete_forecasts(spark, tables):
    points = [
        (2, 1.0, 10.0),
        (1, -1.0, 20.0),
        (3, 2.0, 60.0),
        (4, 3.0, 999.0),
        (5, 0.0, None),
    ]
    tables.add(
        "county_weather",
        [
            make_forecast(geoid=geoid, lat=0.0, lon=lon, temp_max_f=max_temp)
            for geoid, lon, max_temp in points
        ],
    )
    tables.add(
        "fire_detections",
        [
            make_detection(latitude=0.0, longitude=0.0, acq_date=make_date(day))
            for day in (1, 2)
        ],
    )
    sites = collect_sorted_rows(
        fire_site_weather(spark, tables.dir), "date", "nearest_geoid", "temp_max_f"
    )
    assert_rows_equal(
        sites,
        [
            (make_date(1), 1, (10 + 20 + 60 / 4) / (1 + 1 + 1 / 4)),
            (make_date(2), None, None),
        ],
    )


def test_point_in_time_scaling_ignores_future_and_undated_rows(spark, tables):
    rows = [
        weather(1, 0.0, 1),
        weather(1, 10.0, 2),
        weather(1, 20.0, 3),
        weather(1, 40.0, None),
    ]
    tables.add("county_weather", rows).add(
        "fire_detections", make_detections(1, date=2)
    )
    scores = collect_sorted_rows(
        risk_point_in_time(spark, tables.dir), "date", "risk_index", "risk_to_date"
    )
    assert scores == [
        (make_date(1), None, None),
        (make_date(2), 0.25, 0.4),
        (make_date(3), None, None),
    ]


def test_change_feed_contains_only_added_and_changed_scores(spark, tables):
    tables.add(
        "county_weather",
        [
            weather(1, 10.0),
            weather(2, 0.0),
            weather(3, 0.0),
            weather(4, 0.0),
            weather(1, 20.0, 2),
        ],
    )
    tables.add(
        "fire_detections",
        make_detections(1)
        + make_detections(2)
        + make_detections(3, run_date=make_date(2)),
    )
    changes = collect_sorted_rows(
        risk_refresh_changes(spark, tables.dir),
        "geoid",
        "old_score",
        "new_score",
        "change_kind",
    )
    assert changes == [(1, 0.4, 0.3, "changed"), (3, None, 0.2, "added")]


def test_low_risk_county_splits_region(spark, strip):
    measure_by_geoid = {1: 20.0, 2: 5.0, 3: 4.0, 4: 10.0, 9: 20.0, 77: 20.0}
    strip.add(
        "county_weather",
        [
            *(weather(*county) for county in measure_by_geoid.items()),
            weather(5, 0.0),
            weather(1, 0.0),
        ],
    )
    strip.add(
        "fire_detections",
        [fire for geoid in measure_by_geoid for fire in make_detections(geoid)],
    )
    assert collect_sorted_rows(risk_regions(spark, strip.dir).drop("date")) == [
        (1, 0.4, 1, 2, 0.4),
        (2, 0.25, 1, 2, 0.4),
        (4, 0.3, 4, 1, 0.3),
        (9, 0.4, 9, 1, 0.4),
        (77, 0.4, 77, 1, 0.4),
    ]


def test_backfill_plan_lists_failed_sources_and_incomplete_weather_files(spark, tables):
    tables.add(
        "gazetteer_lines",
        make_gazetteer_lines(*(f"AA\t{n:05}\tAlder\t1\t1" for n in (1, 2, 3))),
    )
    tables.add(
        "ingest_runs",
        [
            run(1, "fire", make_timestamp(2)),
            run(2, "fire", make_timestamp(2, 7)),
            run(3, "weather", make_timestamp(2)),
        ],
    )
    empty_fetch = make_fire_fetch(1, 1, "VIIRS_SNPP_NRT")
    failed_store_fetch = make_fire_fetch(2, 1, "VIIRS_NOAA20_NRT", store_ok=False)
    tables.add(
        "fire_fetches",
        [
            empty_fetch,
            failed_store_fetch,
            make_fire_fetch(3, 2, "VIIRS_SNPP_NRT", http_status=500),
        ],
    )
    tables.add(
        "forecast_responses",
        [
            make_forecast_response(
                1, 3, 1, json.dumps([make_county_forecast(1, 1, make_date(1), 70)])
            )
        ],
    )
    assert collect_sorted_rows(ingest_backfill_plan(spark, tables.dir)) == [
        (make_date(1), "VIIRS_NOAA20_NRT", 1, 2),
        (make_date(1), "VIIRS_NOAA21_NRT", 1, 2),
        (make_date(1), "weather", 2, 1),
    ]


def test_schema_inference_picks_first_type_matching_all_values(spark, tables):
    body = (
        "\na,b,c,d,e\r\n-1,1,2025-02-28,2025-02-30,\r\n,2.5,,2025-02-28,\nshort,line\n"
    )
    tables.add(
        "fire_fetches",
        [
            make_fire_fetch(1, 1, "A", body=body, store_ok=False),
            make_fire_fetch(2, 1, "A", body=body, http_status=400),
        ],
    )
    assert collect_sorted_rows(
        fire_schema_report(spark, tables.dir).drop("source")
    ) == [
        (1, "a", "integer", 1, 2, 1),
        (2, "b", "double", 1, 2, 0),
        (3, "c", "date", 1, 2, 1),
        (4, "d", "string", 1, 2, 0),
        (5, "e", "empty", 1, 2, 2),
    ]


def test_hot_spot_z_score_uses_all_counties_with_shapes_as_baseline(spark, strip):
    # Counts 1, 0, 0, 0, 0 and 11 have mean 2 and variance 49 / 3.
    hot_spots_df = fire_hot_spots(
        spark,
        strip.add(
            "fire_detections",
            make_detections(1) + make_detections(9, 11) + make_detections(77, 30),
        ).dir,
    )
    stddev = math.sqrt(49 / 3)
    expected = [
        (1, 2, 1, (1 - 4) / (stddev * math.sqrt(8 / 5)), False),
        (2, 3, 1, (1 - 6) / (stddev * math.sqrt(9 / 5)), False),
        (9, 1, 11, (11 - 2) / stddev, True),
    ]
    assert_rows_equal(collect_sorted_rows(hot_spots_df.drop("month_start")), expected)


def test_reconciliation_counts_fires_on_days_without_weather(spark, tables):
    tables.add(
        "gazetteer_lines",
        make_gazetteer_lines("AA\t00001\tAlder\t1\t1", "AA\t00002\tBirch\t1\t1"),
    )
    tables.add(
        "county_shapes",
        [shape(1, "00001", make_box_ring(0, 0, 1, 1)), shape(2, "00002")],
    )
    tables.add(
        "county_weather", [weather(1, 1.0), weather(1, 2.0), weather(2, 1.0, None)]
    )
    tables.add(
        "fire_detections",
        make_detections(1, 2)
        + make_detections(1, 3, date=2)
        + make_detections(7)
        + [make_detection(county_geoid=None)],
    )
    assert collect_sorted_rows(
        county_reconciliation(spark, tables.dir).drop("issues")
    ) == [
        (1, True, True, 1, 5, 3),
        (2, True, False, 0, 0, 0),
        (7, False, False, 0, 1, 1),
    ]


def test_scores_are_rescaled_without_static_sources(spark, tables):
    static_detections = make_detections(1, 2) + make_detections(1, 2, date=2)
    open_fire_detections = make_detections(2, longitude=-90.0)
    tables.add("county_weather", [weather(1, 10.0), weather(2, 10.0), weather(3, 0.0)])
    rescored_df = risk_without_static_sources(
        spark,
        tables.add("fire_detections", static_detections + open_fire_detections).dir,
    )
    assert collect_sorted_rows(rescored_df, "geoid", "score", "open_fire_score") == [
        (1, 0.4, None),
        (2, 0.35, 0.4),
    ]


def test_season_calendar_uses_exact_percentiles_per_year(spark, tables):
    new_years_eve = 214
    counts_by_day = {1: 1, 7: 4, 8: 1, new_years_eve: 4, new_years_eve + 1: 3}
    tables.add(
        "fire_detections",
        [
            fire
            for day, count in counts_by_day.items()
            for fire in make_detections(1, count, day)
        ]
        * 2,
    )
    assert collect_sorted_rows(fire_season_calendar(spark, tables.dir)) == [
        (
            1,
            2025,
            10,
            make_date(1),
            make_date(7),
            make_date(new_years_eve),
            make_date(7),
            5,
        ),
        (1, 2026, 3, *[make_date(new_years_eve + 1)] * 4, 3),
    ]


def test_earlier_success_does_not_mask_later_failure(spark, tables):
    runs = [
        run(5, "fire", make_timestamp(2)),
        run(1, "fire", make_timestamp(2, 7)),
        run(2, "fire", make_timestamp(2), date_arg="soon"),
    ]
    tables.add("ingest_runs", runs).add("gazetteer_lines", make_gazetteer_lines())
    tables.add(
        "fire_fetches",
        [make_fire_fetch(1, 5, "A"), make_fire_fetch(2, 1, "A", http_status=None)],
    )
    assert collect_sorted_rows(ingest_day_verdict(spark, tables.dir)) == [
        ("fire", str(make_date(1)), 2, 1, 500, ["A"], 5, True),
        ("fire", "soon", 1, 2, 500, [], None, True),
    ]


def test_overlap_audit_reports_intersections_and_containment_but_not_borders_or_enclaves(
    spark, tables
):
    diamond = [(3.5, 2), (5, 3.5), (6.5, 2), (5, 0.5)]
    shapes = [
        shape(1, "00001", make_box_ring(0, 0, 4, 4), make_box_ring(1, 1, 2, 2)[::-1]),
        shape(2, "00001", make_box_ring(3, 0, 4, 4)),
        shape(3, "00002", diamond),
        shape(4, "00003", make_box_ring(1, 1, 2, 2)),
        shape(5, "00004", make_box_ring(0, 4, 4, 5)),
        shape(6, "00005", make_box_ring(0.25, 3, 0.75, 3.5)),
    ]
    points = [
        make_landed_detection(3.75, 2),
        make_landed_detection(3.75, 2),
        make_landed_detection(4, 2),
        make_landed_detection(3.6, 2.4),
        make_landed_detection("n/a", 2),
    ]
    overlaps_df = county_overlap_audit(
        spark, tables.add("county_shapes", shapes).add("fire_landed", points).dir
    )
    expected = [
        ("00001", "00002", 0.25, 0.25 / 15, 0.25 / 4.5, 2),
        ("00001", "00005", 0.25, 0.25 / 15, 1.0, 0),
    ]
    assert_rows_equal(collect_sorted_rows(overlaps_df), expected)

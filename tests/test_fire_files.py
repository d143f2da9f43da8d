"""Tests for ingesting, scanning and enriching fire files. The malformed files are synthetic."""

import logging
from pathlib import Path

import pytest

from cindergrid.plans.enrichment import (
    get_county_map,
    fire_county_restate,
    fire_enrich,
    read_landed_rows,
)
from cindergrid.plans.fire_intake import fire_area_filter, fire_day_scan, fire_ingest
from cindergrid.schemas import FIRE_SCHEMA
from cindergrid.sources.fire_files import FireFiles
from tests.support import (
    make_box_ring,
    make_date,
    make_detection,
    make_fire_fetch,
    make_fire_csv,
    make_landed_detection,
    make_timestamp,
    collect_sorted_rows,
    run,
    shape,
    read_parquet_rows,
    read_text_files,
)


def write_file(root: Path, name: str, text: str) -> str:
    (root / name).parent.mkdir(parents=True, exist_ok=True)
    (root / name).write_bytes(text.encode())
    return str(root)


@pytest.fixture
def mapped(tables):
    return tables.add(
        "county_shapes", [shape(1, "01001", make_box_ring(-101, 39, -99, 41))]
    )


def test_ingest_rerun_overwrites_only_its_date_and_source_partition(spark, tables, out):
    tables.add(
        "ingest_runs",
        [run(1, "fire", make_timestamp(2)), run(2, "fire", make_timestamp(3))],
    )
    initial_fetches = [
        make_fire_fetch(1, 1, "A", body="a\r\nb\r\n"),
        make_fire_fetch(2, 1, "B", body="old\n"),
        make_fire_fetch(3, 2, "B", body="next\n"),
    ]
    fire_ingest(spark, tables.add("fire_fetches", initial_fetches).dir, out)

    tables.add(
        "ingest_runs", [run(3, "fire", make_timestamp(9), date_arg=str(make_date(1)))]
    )
    tables.add(
        "fire_fetches",
        [
            make_fire_fetch(4, 3, "A", http_status=500),
            make_fire_fetch(5, 3, "B", body="new\n"),
        ],
    )
    assert collect_sorted_rows(
        fire_ingest(spark, tables.dir, out, make_date(1)), "fetch_id", "n_landings"
    ) == [(1, 1), (5, 2)]

    partitions = [
        f"run_date={make_date(day)}/source={source}"
        for day, source in ((1, "A"), (1, "B"), (2, "B"))
    ]
    assert [
        read_text_files(f"{out}/fire_files/{partition}") for partition in partitions
    ] == ["a\r\nb\r\n", "new\n", "next\n"]
    report_dir = f"{out}/fire_ingest_report"
    assert read_parquet_rows(
        f"{report_dir}/days={make_date(1)}", "run_id", "outcome"
    ) == [(1, "success"), (3, "partial success")]
    assert read_parquet_rows(f"{report_dir}/days=all", "run_id") == [(1,), (2,)]


def test_ingest_rejects_invalid_date_before_writing(spark, tables, out):
    with pytest.raises(ValueError):
        fire_ingest(spark, tables.dir, out, "2025-13-01")
    assert not Path(out).exists()


def test_malformed_files_and_lines_are_quarantined(spark, tables, out, tmp_path):
    files = {
        f"{make_date(1)}/GOOD-raw.csv": make_fire_csv(
            [make_detection(frp=1.0)], list(reversed(FIRE_SCHEMA))
        )
        + "1,2\n",
        f"{make_date(1)}/NOTE-raw.csv": "try later\n",
        f"{make_date(2)}/BLANK-raw.csv": "\n\n",
        "misc/LOST-raw.csv": make_fire_csv([]),
    }
    for name, text in files.items():
        csv_dir = write_file(tmp_path / "csv", name, text)
    valid_df = fire_day_scan(spark, tables.dir, out, csv_dir)
    assert collect_sorted_rows(valid_df, "run_date", "source", "frp", "latitude") == [
        (make_date(1), "GOOD", 1.0, 40.0)
    ]
    assert read_parquet_rows(f"{out}/fire_scan_quarantine", "reason", "line") == [
        ("bad_header", "try later"),
        ("bad_path", ",".join(FIRE_SCHEMA)),
        ("cell_count", "1,2"),
        ("empty_file", None),
    ]


def test_large_file_is_split_across_tasks(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    csv_text = make_fire_csv(
        [make_detection(acq_time=i) for i in range(300)], list(reversed(FIRE_SCHEMA))
    )
    df = FireFiles(
        spark,
        write_file(
            tmp_path,
            f"{make_date(1)}/A-raw.csv",
            "\n" * 2500 + csv_text.replace("\n", "\r\n"),
        ),
    ).rows()
    assert collect_sorted_rows(df, "acq_time", "latitude") == [
        (i, 40.0) for i in range(300)
    ]
    assert len(set(collect_sorted_rows(df.selectExpr("spark_partition_id()")))) > 5


def test_enriching_one_day_preserves_other_partitions(spark, mapped, out, caplog):
    caplog.set_level(logging.INFO, "cindergrid")
    mapped.add(
        "fire_landed",
        [make_landed_detection(-100, 40, 1), make_landed_detection("n/a", 40, 2)],
    )
    assert collect_sorted_rows(
        fire_enrich(spark, mapped.dir, out, make_date(2)), "run_date", "county_geoid"
    ) == [(make_date(2), None)]
    fire_enrich(spark, mapped.dir, out, make_date(1))
    assert read_parquet_rows(f"{out}/enriched_fires", "run_date", "county_geoid") == [
        (make_date(1), "01001"),
        (make_date(2), None),
    ]
    assert "input schema" in caplog.text and "bright_ti4:double" in caplog.text


@pytest.mark.parametrize("rerun", [make_date(1), "all"], ids=str)
def test_enrich_rerun_clears_partition_with_no_input_rows(
    spark, mapped, out, tmp_path, rerun
):
    for name in (
        f"{make_date(1)}/A-raw.csv",
        f"{make_date(2)}/A-raw.csv",
        f"{make_date(2)}/B-raw.csv",
    ):
        csv_dir = write_file(
            tmp_path / "csv", name, make_fire_csv([make_detection(latitude=" 40.5 ")])
        )
    assert (
        len(collect_sorted_rows(fire_enrich(spark, mapped.dir, out, csv_dir=csv_dir)))
        == 3
    )
    fire_enrich(
        spark,
        mapped.dir,
        out,
        rerun,
        write_file(tmp_path / "csv", f"{make_date(1)}/A-raw.csv", make_fire_csv([])),
    )
    assert (
        read_parquet_rows(
            f"{out}/enriched_fires", "run_date", "latitude", "county_geoid"
        )
        == [(make_date(2), 40.5, "01001")] * 2
    )


def test_rows_outside_area_are_quarantined_unchanged(spark, tables, out):
    tables.add(
        "fire_landed",
        [
            make_landed_detection(-124.8, 24.5),
            make_landed_detection(" -66.89", 40),
            make_landed_detection("n/a", 40),
        ],
    )
    fire_area_filter(spark, tables.dir, out)
    assert read_parquet_rows(
        f"{out}/fires_in_area", "run_date", "source", "longitude"
    ) == [(make_date(1), "SAT", "-124.8")]
    assert read_parquet_rows(f"{out}/fire_area_quarantine", "longitude", "reason") == [
        (" -66.89", "outside"),
        ("n/a", "unplaced"),
    ]


def test_restatement_updates_only_county_geoid(spark, mapped, out):
    rows = [
        make_detection(county_geoid="9"),
        make_detection(county_geoid="9"),
        make_detection(county_geoid="1001", frp=None),
    ]
    reassignments_df = fire_county_restate(
        spark, mapped.add("fire_detections", rows).dir, out
    )
    assert collect_sorted_rows(reassignments_df) == [
        (9, 1001, 2, make_date(1), make_date(1))
    ]
    original_rows = read_parquet_rows(
        f"{mapped.dir}/fire_detections.parquet", "run_date", *FIRE_SCHEMA
    )
    assert read_parquet_rows(
        f"{out}/restated_fires", "run_date", *FIRE_SCHEMA, "county_geoid"
    ) == [(*row, "01001") for row in original_rows]


def test_response_bodies_round_trip_unchanged(spark, tables, out):
    bodies = {"NULL": None, "OPEN": "a\nb", "CR": "1\r", "../ %é": "é\r\n\n"}
    tables.add("ingest_runs", [run(1, "fire", make_timestamp(2))])
    tables.add(
        "fire_fetches",
        [
            make_fire_fetch(fetch_id, 1, source, body=bodies[source])
            for fetch_id, source in enumerate(bodies)
        ],
    )
    assert dict(
        collect_sorted_rows(fire_ingest(spark, tables.dir, out), "source", "body")
    ) == bodies | {"NULL": ""}
    for source in ("NULL", "OPEN", "CR"):
        assert read_text_files(
            f"{out}/fire_files/run_date={make_date(1)}/source={source}"
        ) == (bodies[source] or "")
    rejected = set(
        collect_sorted_rows(
            FireFiles(spark, f"{out}/fire_files").rejected(), "source", "reason"
        )
    )
    assert rejected == {
        (source, "bad_header" if body else "empty_file")
        for source, body in bodies.items()
    }


def test_county_map_is_cached_until_shapes_change(spark, mapped):
    landed_df = read_landed_rows(spark, mapped.dir)
    cached_map = get_county_map(mapped.dir, landed_df)
    assert get_county_map(mapped.dir, landed_df) is cached_map
    mapped.rewrite(
        "county_shapes", 0, [shape(1, "02002", make_box_ring(-101, 39, -99, 41))]
    )
    assert get_county_map(mapped.dir, landed_df) is not cached_map

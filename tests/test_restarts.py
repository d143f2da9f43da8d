"""Tests for failure recovery, idempotency and incremental loads in table maintenance jobs."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from cindergrid.plans import chains, maintenance
from cindergrid.sources import upserts
from cindergrid.sources.changes import DayChangeTracker
from cindergrid.sources.commits import (
    CommittedTable,
    Manifest,
    overwrite_committed_table,
)
from tests.odd_data import generate_edge_case_rows
from tests.stated_results import REFERENCE_QUERIES
from tests.support import (
    assert_rows_equal_unordered,
    make_box_ring,
    make_date,
    make_detection,
    make_bucket_event,
    list_data_files,
    make_forecast,
    make_landed_detection,
    collect_sorted_rows,
    run_sql,
    shape,
    spoil,
    stop,
    read_parquet_rows,
    make_weather_csv,
)


def test_end_to_end_pipeline_can_be_rerun_after_failure(
    spark, odd_dir, out, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(chains, "publish_risk", stop)
        chains.risk_end_to_end(spark, odd_dir, out)
    assert_rows_equal_unordered(
        chains.risk_end_to_end(spark, odd_dir, out),
        run_sql(REFERENCE_QUERIES[chains.risk_end_to_end], odd_dir),
    )
    assert len(read_parquet_rows(f"{out}/enriched_fires", "run_date")) == len(
        generate_edge_case_rows()["fire_landed"]
    )


def test_incremental_catch_up_matches_single_run(spark, tables, out, monkeypatch):
    backlog_tables = ("bucket_events", "fire_landed")
    for name, rows in generate_edge_case_rows().items():
        tables.add(name, rows[::2] if name in backlog_tables else rows)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(maintenance, "enriched_rows", stop)
        chains.daily_catch_up(spark, tables.dir, out)
    assert not list_data_files(f"{out}/risk")
    chains.daily_catch_up(spark, tables.dir, out)

    for name in backlog_tables:
        tables.add(name, generate_edge_case_rows()[name][1::2])
    expected = run_sql(REFERENCE_QUERIES[chains.daily_catch_up], tables.dir)
    assert_rows_equal_unordered(chains.daily_catch_up(spark, tables.dir, out), expected)


def test_load_writes_only_new_or_changed_partitions(spark, tables, out):
    tables.add("county_shapes", [shape(1, "00007", make_box_ring(-101, 39, -99, 41))])
    tables.add(
        "fire_detections",
        [make_detection(run_date=make_date(day)) for day in (1, 2, 2)],
    )
    maintenance.fire_table_load(
        spark, tables.add("fire_landed", [make_landed_detection(-100, 40, 2)]).dir, out
    )
    original_files = list_data_files(f"{out}/fire_table")
    maintenance.fire_table_load(spark, tables.dir, out)
    summary_df = maintenance.fire_table_load(
        spark, tables.add("fire_landed", [make_landed_detection(-100, 40, 3)]).dir, out
    )
    assert collect_sorted_rows(
        summary_df, "run_date", "geoid", "n_rows", "day_state"
    ) == [
        (make_date(1), 1001, 1, "kept"),
        (make_date(2), 7, 1, "replaced"),
        (make_date(3), 7, 1, "added"),
    ]
    assert (
        list_data_files(f"{out}/fire_table")
        - list_data_files(f"{out}/fire_table/run_date={make_date(3)}")
        == original_files
    )


def test_weather_merge_inserts_only_missing_rows(spark, tables, out):
    existing_row = make_forecast(state=None)
    new_row = make_forecast(geoid=2, date=None)
    tables.add("county_weather", [existing_row, existing_row]).add(
        "bucket_events",
        [make_bucket_event(1, "a.csv", make_weather_csv([existing_row, new_row]))],
    )
    maintenance.weather_merge(spark, tables.dir, out)
    original_files = list_data_files(f"{out}/merged_weather")
    tables.add(
        "bucket_events",
        [
            make_bucket_event(
                2, "a.csv", make_weather_csv([new_row, make_forecast(geoid=3)])
            )
        ],
    )
    merged_df = maintenance.weather_merge(spark, tables.dir, out)
    assert collect_sorted_rows(merged_df, "geoid", "is_new") == [
        (2, True),
        (3, True),
        (1001, False),
    ]
    assert original_files < list_data_files(f"{out}/merged_weather")


def test_weather_merge_ignores_uncommitted_files_from_killed_run(spark, tables, out):
    maintenance.weather_merge(
        spark, tables.add("county_weather", [make_forecast()]).dir, out
    )
    for file in list_data_files(f"{out}/merged_weather"):
        # Completed task output is staged here until the job commits.
        staging_dir = (
            file.parent / "_temporary" / "0" / "task_202506010000_0001_m_000000"
        )
        staging_dir.mkdir(parents=True, exist_ok=True)
        (staging_dir / f"part-killed-{file.name}").write_bytes(file.read_bytes())
    merged_df = maintenance.weather_merge(
        spark, tables.add("county_weather", [make_forecast(geoid=2)]).dir, out
    )
    assert collect_sorted_rows(merged_df, "geoid") == [(2,), (1001,)]


def test_summary_merge_is_idempotent_and_backfills_missed_days(spark, tables, out):
    def append_and_merge(*rows: dict) -> list[tuple]:
        merged_df = maintenance.fire_county_day_merge(
            spark, tables.add("fire_detections", rows).dir, out
        )
        return collect_sorted_rows(
            merged_df, "geoid", "num_fires", "avg_frp", "row_state"
        )

    late_rows = [
        make_detection(run_date=make_date(2)),
        make_detection(run_date=make_date(2), frp=7.0),
    ]
    assert append_and_merge(make_detection(), *late_rows) == [(1001, 2, 6.0, "updated")]
    assert append_and_merge() == [(1001, 2, 6.0, "kept")]
    missed_row = make_detection(run_date=make_date(3), frp=9.0)
    latest_row = make_detection(run_date=make_date(4), county_geoid=None)
    assert append_and_merge(missed_row, latest_row) == [
        (None, 1, 5.0, "inserted"),
        (1001, 3, 7.0, "updated"),
    ]


@pytest.mark.parametrize("marks_success", [True, False])
def test_staged_upsert_is_recovered_and_applied_exactly_once(
    spark, out, monkeypatch, configure, marks_success
):
    configure("mapreduce.fileoutputcommitter.marksuccessfuljobs", marks_success)
    table = upserts.UpsertTable(spark, out, "total bigint, part bigint", "part")
    table.replace(spark.range(2).selectExpr("10L AS total", "id AS part"))

    def increment_total():
        return table.read([1]).withColumn("total", col("total") + 1)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(upserts, "replace_partitions", stop)
        table.update(1, increment_total)
    for update_id in (1, 1, 2):
        table.update(update_id, increment_total)
    assert collect_sorted_rows(table.read()) == [(10, 0), (12, 1)]


def test_failed_overwrite_preserves_existing_table(spark, out):
    overwrite_committed_table(spark.range(2), out)
    with pytest.raises(Exception, match="on purpose"):
        overwrite_committed_table(
            spark.range(9).selectExpr(
                "if(id = 8, raise_error('stopped on purpose'), id) AS id"
            ),
            out,
        )
    assert collect_sorted_rows(CommittedTable(spark, out).read()) == [(0,), (1,)]
    assert collect_sorted_rows(overwrite_committed_table(spark.range(0), out)) == []


def test_truncated_manifest_falls_back_to_previous_version(spark, out):
    manifest = Manifest(spark, out)
    for value in ("old", "new"):
        manifest.write(value=value)
    latest_path = Path(out, "_manifest-1.json")
    latest_path.write_bytes(latest_path.read_bytes()[:9])
    assert manifest.read()["value"] == "old"
    manifest.write(value="newest")
    assert manifest.read()["value"] == "newest"


def test_summary_merge_matches_full_recompute_after_source_changes(spark, tables, out):
    def run_merge() -> list[tuple]:
        return collect_sorted_rows(
            maintenance.fire_county_day_merge(spark, tables.dir, out),
            "date",
            "num_fires",
            "avg_frp",
        )

    july_detection = make_detection(run_date=make_date(40), acq_date=make_date(40))
    tables.add("fire_detections", [make_detection(), make_detection(frp=7.0)]).add(
        "fire_detections", [july_detection]
    )
    assert run_merge() == [(make_date(1), 2, 6.0), (make_date(40), 1, 5.0)]
    tables.rewrite(
        "fire_detections", 0, [make_detection(), make_detection(frp=70.0)]
    ).spoil("fire_detections", 1)
    assert run_merge() == [
        (make_date(1), 2, 37.5),
        (make_date(40), 1, 5.0),
    ], "a corrected value"
    tables.rewrite("fire_detections", 0, [make_detection()])
    assert run_merge() == [
        (make_date(1), 1, 5.0),
        (make_date(40), 1, 5.0),
    ], "a dropped fire"
    tables.rewrite("fire_detections", 0, [make_detection(confidence="l")])
    assert run_merge() == [(make_date(40), 1, 5.0)], "an emptied county-day and month"
    tables.add(
        "fire_detections",
        [make_detection(run_date=make_date(9), acq_date=make_date(8))],
    )
    assert run_merge() == [
        (make_date(8), 1, 5.0),
        (make_date(40), 1, 5.0),
    ], "a backfilled day"


def test_incremental_load_reads_only_changed_days_and_detects_all_changes(
    spark, tables, out, monkeypatch
):
    def run_load() -> list[tuple]:
        return collect_sorted_rows(
            maintenance.load_fire_table(spark, tables.dir, out), "run_date", "frp"
        )

    original_row = make_landed_detection(-100, 40, 2, frp=None)
    updated_row = make_landed_detection(-100, 40, 2, bright_ti5=None, frp=290.0)
    tables.add("county_shapes", [shape(1, "00007", make_box_ring(-101, 39, -99, 41))])
    tables.add("fire_detections", [make_detection(run_date=make_date(2), frp=1.0)])
    tables.add("fire_landed", [make_landed_detection(-100, 40, 1)]).add(
        "fire_landed", [original_row]
    )
    assert run_load() == [(make_date(1), 5.0), (make_date(2), None)]
    tables.spoil("fire_landed", 0).rewrite("fire_landed", 1, [updated_row])
    assert run_load() == [
        (make_date(1), 5.0),
        (make_date(2), 290.0),
    ], "a value moved into a null column"

    tables.rewrite("fire_landed", 1, [original_row])
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(DayChangeTracker, "commit", stop)
        run_load()
    tables.rewrite("fire_landed", 1, [updated_row])
    assert run_load() == [
        (make_date(1), 5.0),
        (make_date(2), 290.0),
    ], "a change that was undone after a stop"
    tables.rewrite("fire_landed", 1, [])
    assert run_load() == [(make_date(1), 5.0), (make_date(2), 1.0)], "a withdrawn day"


def test_incremental_weather_merge_reads_only_new_files_and_affected_months(
    spark, tables, out
):
    maintenance.weather_merge(
        spark,
        tables.add(
            "county_weather", [make_forecast(), make_forecast(date=make_date(40))]
        ).dir,
        out,
    )
    for june_file in list_data_files(f"{out}/merged_weather/month=2025-06"):
        spoil(june_file)
    july_csv = make_weather_csv(
        [make_forecast(date=make_date(40)), make_forecast(date=make_date(41))]
    )
    maintenance.weather_merge(
        spark,
        tables.spoil("county_weather", 0)
        .add("bucket_events", [make_bucket_event(1, "a.csv", july_csv)])
        .dir,
        out,
    )
    assert read_parquet_rows(
        f"{out}/merged_weather/month=2025-07", "date", "is_new"
    ) == [(make_date(40), False), (make_date(41), True)]

"""Streams end in the same table whatever the order of arrival, the batching and the stops."""

import json
import random
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cindergrid.schemas import MEASURES
from cindergrid.settings import BATCH_BYTES, LEDGER_BATCHES
from cindergrid.sources.commits import CommittedTable, Manifest
from cindergrid.streaming import batches, county_days, loads, monitoring
from tests.odd_data import generate_edge_case_rows
from tests.stated_results import REFERENCE_QUERIES
from tests.support import (
    assert_rows_equal_unordered,
    make_date,
    make_detection,
    make_county_forecast,
    make_fire_fetch,
    list_data_files,
    make_forecast,
    make_gazetteer_lines,
    make_timestamp,
    make_forecast_response,
    collect_sorted_rows,
    run,
    run_sql,
    stop,
)

STREAMED_TABLES = {
    loads.weather_load: ["bucket_events"],
    loads.stream_fire_enrich: ["fire_landed"],
    loads.stream_forecast_upsert: ["forecast_responses"],
    county_days.stream_fire_county_day: ["fire_detections"],
    county_days.stream_fire_weather_alerts: ["fire_detections", "county_weather"],
    county_days.stream_risk_refresh: ["fire_detections", "county_weather"],
    monitoring.stream_fire_activity: ["fire_detections"],
    monitoring.stream_fire_episodes: ["fire_detections"],
    monitoring.stream_source_outages: ["fire_fetches"],
}


@contextmanager
def stop_after_the_writes(_spark):
    """Stands in for a job that dies when a batch is written but not yet recorded as done."""
    yield
    raise RuntimeError("stopped on purpose")


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_shuffled_deliveries_with_stops(
    spark, tables, out, configure, monkeypatch, job
):
    def run_and_stop() -> None:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            patch.setattr(batches, "scratch_scope", stop_after_the_writes)
            job(spark, tables.dir, out)

    configure(LEDGER_BATCHES.key, 2)
    rows = generate_edge_case_rows()
    streamed = STREAMED_TABLES[job]
    for name in rows:
        random.Random(5).shuffle(rows[name])
        tables.add(name, rows[name][::3] if name in streamed else rows[name])
    run_and_stop()
    job(spark, tables.dir, out)

    for name in streamed:
        tables.add(name, rows[name][1::3])
    run_and_stop()

    configure(BATCH_BYTES.key, 1)
    for name in streamed:
        tables.add(name, []).add(name, rows[name][2::3])
    assert_rows_equal_unordered(
        job(spark, tables.dir, out), run_sql(REFERENCE_QUERIES[job], tables.dir)
    )


def test_a_stream_that_keeps_running_sees_new_runs_and_fetches(spark, tables, out):
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            monitoring.stream_source_outages,
            spark,
            tables.dir,
            out,
            every="100 milliseconds",
        )
        while not (spark.streams.active or running.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for number, status in enumerate((500, 200), 1):
                tables.add("ingest_runs", [run(number, "fire", make_timestamp(number))])
                tables.add(
                    "fire_fetches",
                    [make_fire_fetch(number, number, "A", http_status=status)],
                )
                query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted_rows(running.result()) == [
        ("A", 1, make_timestamp(1), 1, make_timestamp(2))
    ]


def test_a_late_detection_joins_two_episodes(spark, tables, out):
    def episodes(*rows: dict) -> list[tuple]:
        return collect_sorted_rows(
            monitoring.stream_fire_episodes(
                spark, tables.add("fire_detections", rows).dir, out
            )
        )

    assert (
        len(
            episodes(
                make_detection(acq_date=make_date(1), acq_time=0),
                make_detection(acq_date=make_date(4), acq_time=0),
            )
        )
        == 2
    )
    bridge = make_detection(acq_date=make_date(2), acq_time=1200)
    stronger_copy = make_detection(acq_time=0, frp=9.0)
    assert episodes(bridge, stronger_copy) == [
        (1001, make_timestamp(1, 0), make_timestamp(4, 0), 3, 9.0)
    ]


def test_a_late_success_splits_an_outage(spark, tables, out):
    def outages(*rows: dict) -> list[tuple]:
        return collect_sorted_rows(
            monitoring.stream_source_outages(
                spark, tables.add("fire_fetches", rows).dir, out
            )
        )

    tables.add(
        "ingest_runs",
        [run(number, "fire", make_timestamp(number * 20)) for number in (1, 2, 3)],
    )
    failures = make_fire_fetch(1, 1, "A", http_status=500), make_fire_fetch(
        3, 3, "A", http_status=None
    )
    assert outages(*failures) == [("A", 1, make_timestamp(20), 2, None)]
    assert outages(make_fire_fetch(2, 2, "A")) == [
        ("A", 1, make_timestamp(20), 1, make_timestamp(40)),
        ("A", 3, make_timestamp(60), 1, None),
    ]


def test_history_is_rescored_only_when_an_extreme_moves(spark, tables, out):
    def june_score(level: float, date: int) -> float:
        tables.add(
            "county_weather",
            [make_forecast(date=make_date(date), **dict.fromkeys(MEASURES, level))],
        )
        return collect_sorted_rows(
            county_days.stream_risk_refresh(spark, tables.dir, out),
            "date",
            "risk_index",
        )[0][1]

    tables.add("fire_detections", [make_detection()]).add(
        "county_weather", [make_forecast(**dict.fromkeys(MEASURES, 10.0))]
    )
    assert june_score(0.0, 2) == 0.4
    june = list_data_files(f"{out}/live_risk/_parts/part=2025-06")
    assert june_score(5.0, 40) == 0.4
    assert june and list_data_files(f"{out}/live_risk/_parts/part=2025-06") == june
    assert june_score(20.0, 41) == 0.3


@contextmanager
def stopped_before_the_commit_of(monkeypatch, note: str):
    """Lets a table whose commits carry that note write all its files, and stops before its manifest."""
    write = Manifest.write

    def write_others(manifest: Manifest, **fields) -> None:
        (stop if note in fields.get("notes", {}) else write)(manifest, **fields)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(Manifest, "write", write_others)
        yield


def test_a_stopped_rescale_leaves_the_whole_old_table(spark, tables, out, monkeypatch):
    def weather(level: float, *dates: int) -> list[dict]:
        return [
            make_forecast(date=make_date(date), **dict.fromkeys(MEASURES, level))
            for date in dates
        ]

    def scores() -> list[tuple]:
        return collect_sorted_rows(
            CommittedTable(spark, f"{out}/live_risk").read().dropna(), "risk_index"
        )

    tables.add(
        "fire_detections",
        [make_detection(acq_date=make_date(date)) for date in (1, 40, 70)],
    )
    county_days.stream_risk_refresh(
        spark,
        tables.add("county_weather", weather(10.0, 1, 40, 70) + weather(0.0, 2)).dir,
        out,
    )
    with stopped_before_the_commit_of(monkeypatch, "extremes"):
        county_days.stream_risk_refresh(
            spark, tables.add("county_weather", weather(20.0, 71)).dir, out
        )
    assert scores() == [(0.4,)] * 3
    county_days.stream_risk_refresh(spark, tables.dir, out)
    assert scores() == [(0.3,)] * 3


def test_many_batches_and_a_stopped_compaction_leave_few_folders(
    spark, tables, out, configure, monkeypatch
):
    def deliver(numbers: range) -> list[tuple]:
        for number in numbers:
            tables.add(
                "fire_detections",
                [
                    make_detection(frp=float(number)),
                    make_detection(frp=float(number // 2)),
                ],
            )
        return collect_sorted_rows(
            county_days.stream_fire_county_day(spark, tables.dir, out), "num_fires"
        )

    def folders() -> set[Path]:
        return {path for path in Path(out).rglob("*") if path.is_dir()}

    configure(BATCH_BYTES.key, 1)
    configure(LEDGER_BATCHES.key, 2)
    with stopped_before_the_commit_of(monkeypatch, "through"):
        deliver(range(1))
    assert deliver(range(1, 3)) == [(3,)]
    with stopped_before_the_commit_of(monkeypatch, "through"):
        deliver(range(3, 4))
    assert deliver(range(4, 5)) == [(5,)]
    settled = folders()
    assert deliver(range(5, 9)) == [(9,)]
    assert folders() == settled


def test_only_episodes_near_a_batch_are_rewritten(spark, tables, out):
    def episodes(*dates: int) -> list[tuple]:
        tables.add(
            "fire_detections",
            [make_detection(acq_date=make_date(date)) for date in dates],
        )
        return collect_sorted_rows(
            monitoring.stream_fire_episodes(spark, tables.dir, out),
            "first_seen",
            "n_sightings",
        )

    episodes(5, 61)
    june = list_data_files(f"{out}/fire_episodes/months=2025-06_2025-06")
    assert episodes(62) == [(make_timestamp(5, 12), 1), (make_timestamp(61, 12), 2)]
    assert (
        june and list_data_files(f"{out}/fire_episodes/months=2025-06_2025-06") == june
    )


def test_rows_that_arrive_before_their_run_wait_for_it(spark, tables, out):
    def n_rows() -> list[int]:
        return [
            job(spark, tables.dir, out).count()
            for job in (monitoring.stream_source_outages, loads.stream_forecast_upsert)
        ]

    tables.add("gazetteer_lines", make_gazetteer_lines("AA\t00001\tAlder\t1\t1"))
    tables.add("fire_fetches", [make_fire_fetch(1, 1, "A", http_status=500)])
    tables.add(
        "forecast_responses",
        [
            make_forecast_response(
                1, 2, 1, json.dumps([make_county_forecast(1, 1, make_date(1), 70)])
            )
        ],
    )
    assert n_rows() == [0, 0]
    tables.add(
        "ingest_runs",
        [run(1, "fire", make_timestamp(1)), run(2, "weather", make_timestamp(1))],
    )
    assert n_rows() == [1, 1]

"""Tests that intermediate results shared by several steps of a load are computed only once."""

from pathlib import Path

from pyspark.sql.functions import udf

from cindergrid.plans.risk import load_risk_scoring
from cindergrid.settings import BROADCAST_BYTES, TASK_ROWS
from cindergrid.sources.scratch import scratch_scope
from cindergrid.sources.tables import stream_table
from cindergrid.streaming.loads import append_weather_objects
from tests.support import (
    make_detection,
    make_bucket_event,
    make_forecast,
    collect_sorted_rows,
    read_parquet_rows,
    make_weather_csv,
)


def test_event_body_is_read_once_for_loaded_and_rejected_tables(spark, tables, out):
    read_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_reads(body):
        read_count.add(1)
        return body

    valid_event = make_bucket_event(
        1, "a.csv", make_weather_csv([make_forecast(state=None)])
    )
    # Synthetic file with a deliberately malformed row.
    malformed_event = make_bucket_event(
        2,
        "b.csv",
        make_weather_csv([make_forecast(geoid=2), make_forecast(lat="north")]),
    )
    events = [
        valid_event,
        valid_event,
        malformed_event,
        malformed_event,
        make_bucket_event(3, "c.csv", None),
        make_bucket_event(4, "d.csv", ""),
    ]
    stream_df = stream_table(
        spark, tables.add("bucket_events", events).dir, "bucket_events"
    )
    loaded_df = append_weather_objects(
        stream_df.withColumn("body", count_reads("body")), f"{out}/weather"
    )
    assert collect_sorted_rows(loaded_df, "geoid", "state") == [(1001, None)] * 2
    assert (
        read_parquet_rows(
            f"{out}/weather_rejected", "event_id", "object_name", "n_bad_lines"
        )
        == [(2, "b.csv", 1)] * 2
    )
    assert read_count.value == len(events)


def test_skewed_keys_are_counted_once_for_scaling_and_scoring(spark, tables, configure):
    skewed_rows = [make_forecast(temp_max_f=70.0 + i % 6) for i in range(12)]
    tables.add(
        "county_weather",
        [
            *skewed_rows,
            *[make_forecast(date=None)] * 5,
            make_forecast(geoid=2, rain_sum_in=None),
        ],
    )
    tables.add(
        "fire_detections",
        [make_detection(), make_detection(), make_detection(county_geoid=None)],
    )
    broadcast_result = collect_sorted_rows(load_risk_scoring(spark, tables.dir).table())
    configure(BROADCAST_BYTES.key, 0)
    configure(TASK_ROWS.key, 2)
    with scratch_scope(spark):
        assert (
            collect_sorted_rows(load_risk_scoring(spark, tables.dir).table())
            == broadcast_result
            and len(broadcast_result) == 8
        )
        assert (
            len(
                list(
                    Path(spark.conf.get("spark.checkpoint.dir")).glob(
                        "*/scope-*/hot-keys-*"
                    )
                )
            )
            == 1
        )

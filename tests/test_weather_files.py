"""Tests for the county list, forecast requests and daily weather files. Malformed response bodies are synthetic."""

import csv
import json
from pathlib import Path

import pytest

from cindergrid.plans.counties import county_list_build
from cindergrid.plans.quality import weather_validation
from cindergrid.plans.weather_intake import (
    forecast_realign,
    forecast_request_batches,
    weather_ingest,
)
from cindergrid.schemas import WEATHER_SCHEMA
from cindergrid.sources.forecast_json import parse_responses
from cindergrid.sources.tables import read_table
from cindergrid.streaming.loads import weather_load
from tests.support import (
    make_date,
    make_county_forecast,
    make_forecast,
    make_gazetteer_lines,
    make_timestamp,
    make_forecast_response,
    collect_sorted_rows,
    run,
    read_parquet_rows,
    read_text_files,
    make_weather_csv,
)


def make_county_gazetteer(n_counties: int) -> list[dict]:
    return make_gazetteer_lines(
        *(f"AA\t{n_counties - i:05}\tName\t{i}\t{-i}" for i in range(n_counties))
    )


@pytest.mark.usefixtures("as_if_large")
def test_published_county_list_preserves_order_across_files(
    spark, tables, out, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    tables.add("gazetteer_lines", make_county_gazetteer(250))
    for _ in range(2):
        county_list_build(spark, tables.dir, out)
    expected_geoids = [f"{geoid:05}" for geoid in range(250, 0, -1)]
    assert [
        json.loads(line)["geoid"]
        for line in read_text_files(f"{out}/county_list/json").splitlines()
    ] == expected_geoids
    header, *lines = csv.reader(read_text_files(f"{out}/county_list/csv").splitlines())
    assert header == ["geoid", "name", "state", "lat", "lon"]
    assert [line[0] for line in lines if line != header] == expected_geoids


@pytest.mark.parametrize("job", [forecast_request_batches, weather_ingest])
def test_rejects_empty_county_list(spark, tables, job):
    with pytest.raises(ValueError, match="county list is empty"):
        job(
            spark,
            tables.add(
                "gazetteer_lines", make_gazetteer_lines("HI\t15001\tIsland\t20\t-155")
            ).dir,
        )


def test_splits_requests_into_batches_of_100_counties(spark, tables, out):
    tables.add("gazetteer_lines", make_county_gazetteer(101)).add(
        "ingest_runs", [run(1, "weather", make_timestamp(2))]
    )
    assert collect_sorted_rows(
        forecast_request_batches(spark, tables.dir, out), "batch_no", "label"
    ) == [
        (1, "counties 1–100"),
        (2, "counties 101–101"),
    ]
    records = map(json.loads, read_text_files(f"{out}/forecast_requests").splitlines())
    request = next(record["request"] for record in records if record["batch_no"] == 2)
    assert len(request.pop("daily")) == 6
    assert request == {
        "latitude": [100.0],
        "longitude": [-100.0],
        "forecast_days": 1,
        "temperature_unit": "fahrenheit",
        "wind_speed_unit": "mph",
        "precipitation_unit": "inch",
        "timezone": ["America/Los_Angeles"],
    }


def test_parses_elements_only_from_well_formed_bodies(spark, tables):
    expected_sizes = {"[]": 0, "{}": 1, ' \n{"daily": null} ': 1, "[{}, {}]\n": 2}
    malformed_bodies = [
        "",
        "[{}",
        "[{},]",
        "{},{}",
        "{} {}",
        "[{}]]",
        "[{}],[]",
        "[{}],[]] x",
        "{'a': 1}",
        "null",
        "7",
        None,
    ]
    expected_sizes |= dict.fromkeys(malformed_bodies)
    tables.add(
        "forecast_responses",
        [
            make_forecast_response(response_id, 1, 1, body)
            for response_id, body in enumerate(expected_sizes)
        ],
    )
    parsed_df = parse_responses(read_table(spark, tables.dir, "forecast_responses"))
    assert (
        dict(collect_sorted_rows(parsed_df.selectExpr("body", "array_size(elements)")))
        == expected_sizes
    )


def test_latest_non_empty_run_overwrites_daily_file(spark, tables, out):
    tables.add(
        "gazetteer_lines", make_gazetteer_lines("\t01001\tAlder, Upper\t40.00004\t-100")
    )
    bodies = [
        make_county_forecast(40, -100, make_date(1), 70),
        {"daily": {"time": [str(make_date(2))], "rain_sum": [0]}},
        [],
    ]
    for run_id, body in enumerate(bodies):
        tables.add("ingest_runs", [run(run_id, "weather", make_timestamp(2, run_id))])
        tables.add(
            "forecast_responses",
            [make_forecast_response(run_id, run_id, 1, json.dumps(body))],
        )
        weather_ingest(spark, tables.dir, out, make_date(1))
    assert read_text_files(
        f"{out}/weather_files/run_day={make_date(1)}"
    ).splitlines() == [
        ",".join(WEATHER_SCHEMA),
        f'01001,"Alder, Upper",,40.0,-100.0,{make_date(2)},,,0.0,,,',
    ]
    outcomes = read_parquet_rows(f"{out}/weather_ingest_report", "run_id", "outcome")
    assert outcomes == [(0, "success"), (1, "success"), (2, "failure")]


def test_accepts_json_county_list_instead_of_gazetteer(spark, tables, tmp_path):
    (tmp_path / "list.json").write_text(
        json.dumps([{"geoid": "00009", "lat": 1}, {"geoid": "00002"}], indent=2)
    )
    body = json.dumps(
        [
            make_county_forecast(0, 0, make_date(1), max_temp)
            for max_temp in (70, 80, 90)
        ]
    )
    tables.add("ingest_runs", [run(1, "weather", make_timestamp(2))]).add(
        "forecast_responses", [make_forecast_response(1, 1, 1, body)]
    )
    weather_df = weather_ingest(
        spark, tables.dir, county_json=str(tmp_path / "list.json")
    )
    assert collect_sorted_rows(weather_df, "geoid", "lat", "temp_max_f") == [
        ("00002", None, 80.0),
        ("00009", 1.0, 70.0),
    ]


def test_realigns_forecasts_to_counties_after_missing_element(spark, tables):
    body = json.dumps(
        [make_county_forecast(lat, -lat, make_date(1), 70 + lat) for lat in (0, 2, 50)]
    )
    tables.add("gazetteer_lines", make_county_gazetteer(3)).add(
        "forecast_responses", [make_forecast_response(1, 1, 1, body)]
    )
    realigned = collect_sorted_rows(
        forecast_realign(spark, tables.dir),
        "element_no",
        "paired_geoid",
        "geoid",
        "temp_max_f",
    )
    assert realigned == [(2, "00002", "00001", 72.0), (3, "00001", None, 120.0)]


def test_drop_folder_files_are_loaded_or_rejected_individually(
    spark, tables, out, tmp_path
):
    folder = tmp_path / "drop" / str(make_date(1))
    folder.mkdir(parents=True)

    def write_and_load(files: dict[str, list[dict]]) -> list[tuple]:
        for name, rows in files.items():
            Path(folder, name).write_text(make_weather_csv(rows))
        return collect_sorted_rows(
            weather_load(spark, tables.dir, out, str(folder.parent)), "geoid"
        )

    assert write_and_load(
        {"a.csv": [make_forecast(geoid="00001")], "a.tmp": [make_forecast(geoid=2)]}
    ) == [(1,)]
    assert write_and_load(
        {
            "b.csv": [make_forecast(geoid=1)],
            "c d.csv": [make_forecast(geoid=3), make_forecast(lat="north")],
        }
    ) == [(1,), (1,)]
    assert read_parquet_rows(
        f"{out}/loaded_weather_rejected", "object_name", "n_bad_lines"
    ) == [(f"{make_date(1)}/c d.csv", 1)]


def test_validation_deduplicates_and_quarantines_invalid_rows(spark, tables, out):
    invalid_row = make_forecast(geoid=2, date=None, temp_min_f=99.0)
    weather_validation(
        spark,
        tables.add(
            "county_weather",
            [make_forecast(), make_forecast(), invalid_row, invalid_row],
        ).dir,
        out,
    )
    assert read_parquet_rows(f"{out}/clean_weather", "geoid") == [(1001,)]
    assert read_parquet_rows(
        f"{out}/weather_quarantine", "geoid", "reasons", "n_copies"
    ) == [(2, ["no_date", "temp_order"], 2)]

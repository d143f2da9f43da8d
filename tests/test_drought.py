"""Tests for the drought index against a day-by-day reference implementation."""

import datetime as dt
import math
from itertools import groupby

import pytest

from cindergrid.plans.shared_sql import COUNTY_DAYS
from cindergrid.plans.weather import weather_drought_index
from tests.support import (
    assert_rows_equal,
    make_date,
    make_forecast,
    collect_sorted_rows,
    run_sql,
)


def compute_expected_rows(days: list[tuple], normals: dict) -> list[tuple]:
    rain_by_date = {
        date: max(inches, 0) for _, date, _, inches in days if inches is not None
    }

    def sum_consecutive_rain(date: dt.date) -> float:
        return (
            rain_by_date[date] + sum_consecutive_rain(date - dt.timedelta(days=1))
            if rain_by_date.get(date)
            else 0
        )

    index, rows = 0.0, []
    for geoid, date, max_temp, _ in days:
        rain_history = [
            inches for rain_date, inches in rain_by_date.items() if rain_date <= date
        ]
        annual_rain = normals.get(geoid) or 365.25 * sum(rain_history) / max(
            len(rain_history), 1
        )
        index = max(
            0.0,
            index
            - 100
            * min(rain_by_date.get(date, 0), max(0, sum_consecutive_rain(date) - 0.2)),
        )
        if max_temp is not None:
            drought_factor = (
                (800 - index)
                * (0.968 * math.exp(0.0486 * max_temp) - 8.3)
                / (1 + 10.88 * math.exp(-0.0441 * annual_rain))
            )
            index += max(0, drought_factor / 1000)
        rows.append((geoid, date, index))
    return rows


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_matches_reference_for_every_county_day(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    days = collect_sorted_rows(
        run_sql(COUNTY_DAYS, data_dir), "geoid", "date", "temp_max_f", "rain_sum_in"
    )
    normals = dict(
        collect_sorted_rows(
            run_sql("FROM county_rain_normals WHERE annual_rain_in > 0", data_dir)
        )
    )
    expected = [
        row
        for _, county_days in groupby(days, key=lambda row: row[0])
        for row in compute_expected_rows(list(county_days), normals)
    ]
    assert_rows_equal(
        collect_sorted_rows(weather_drought_index(spark, data_dir)), expected
    )


def test_only_rain_above_canopy_interception_reduces_index(spark, tables):
    weather = [(100.0, 0.0)] * 10 + [
        (30.0, 0.15),
        (30.0, 0.15),
        (None, None),
        (30.0, 9.0),
    ]
    rows = [
        make_forecast(date=make_date(n), temp_max_f=max_temp, rain_sum_in=rain)
        for n, (max_temp, rain) in enumerate(weather)
    ]
    indexes = [
        row[-1]
        for row in collect_sorted_rows(
            weather_drought_index(spark, tables.add("county_weather", rows).dir)
        )
    ]
    peak_index = indexes[9]
    assert indexes[:10] == sorted(set(indexes[:10]))
    assert indexes[10:] == pytest.approx(
        [peak_index, peak_index - 10, peak_index - 10, 0]
    )


def test_appending_days_does_not_change_earlier_indexes(spark, tables):
    def append_day_and_recompute(day_number: int, rain: float) -> list[tuple]:
        tables.add(
            "county_weather",
            [
                make_forecast(geoid=geoid, date=make_date(day_number), rain_sum_in=rain)
                for geoid in (1, 2, 3)
            ],
        )
        return collect_sorted_rows(
            weather_drought_index(spark, tables.dir), "date", "geoid", "drought_index"
        )

    tables.add(
        "county_rain_normals",
        [{"geoid": 1, "annual_rain_in": 50.0}, {"geoid": 2, "annual_rain_in": -9999.0}],
    )
    first_day_rows = append_day_and_recompute(1, 0.0)
    assert [index for *_, index in first_day_rows] == pytest.approx(
        [14.17, 2.62, 2.62], abs=0.01
    )
    assert append_day_and_recompute(2, 9.0)[:3] == first_day_rows

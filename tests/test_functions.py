"""Tests for parsing and date helpers. The malformed field values are synthetic."""

import csv
import datetime as dt
import io
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit

from cindergrid.functions.dates import (
    ALL_DAYS,
    forecast_day,
    resolve_day,
    detection_timestamp,
)
from cindergrid.functions.parsing import (
    MONTH_DAY_PATTERN,
    quoted_cells,
    split_lines,
    parse_field,
)

PARSE_CASES = {
    "double": {"-1.5": -1.5, "+2": 2.0, ".5": 0.5, "3.": 3.0, "1e3": 1000.0}
    | dict.fromkeys(
        ["", "NaN", "inf", "1e999", "1d", "0x10", "1,5", "39°", " 1", "1\n", "١", None]
    ),
    "int": {"0609": 609, "-5": -5} | dict.fromkeys(["12.0", "2147483648", "1e2", ""]),
    "date": {"2024-02-29": dt.date(2024, 2, 29)}
    | dict.fromkeys(
        ["2025-02-29", "2025-3-01", "2025", "2025-03-01T00:00", "0000-01-01", ""]
    ),
    "string": {" a ": " a ", "": None},
}


def evaluate_expression(spark, build_expr, values: list) -> list:
    df = spark.range(1).select(explode(lit(values).cast("array<string>")).alias("text"))
    return [row[0] for row in df.select(build_expr(col("text"))).collect()]


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("kind", PARSE_CASES)
def test_parse_field_returns_null_for_invalid_values(spark, configure, kind, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    assert evaluate_expression(
        spark, lambda text: parse_field(text, kind), list(PARSE_CASES[kind])
    ) == list(PARSE_CASES[kind].values())


def test_split_lines_splits_only_on_lf_or_crlf(spark):
    bodies = ["head\r\na\rb\n\n \nc", "\nhead\n", None]
    assert evaluate_expression(
        spark, lambda body: split_lines(body, skip=1), bodies
    ) == [["a\rb", " ", "c"], ["head"], []]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a," \\é', max_size=5), min_size=2, max_size=5),
        min_size=5,
        max_size=20,
    )
)
def test_quoted_cells_round_trips_csv_writer_output(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert (
        evaluate_expression(spark, quoted_cells, buffer.getvalue().splitlines()) == rows
    )


def test_month_day_pattern_matches_exactly_non_leap_year_dates():
    candidates = {f"{month:02}-{day:02}" for month in range(100) for day in range(100)}
    valid_dates = {
        (dt.date(2025, 1, 1) + dt.timedelta(days=offset)).strftime("%m-%d")
        for offset in range(365)
    }
    assert {
        text for text in candidates if re.fullmatch(MONTH_DAY_PATTERN, text)
    } == valid_dates


def test_resolve_day_defaults_to_yesterday_in_utc():
    today_at_start = dt.datetime.now(dt.timezone.utc).date()
    default_days = {resolve_day(None), resolve_day("")}
    assert {day + dt.timedelta(days=1) for day in default_days} <= {
        today_at_start,
        dt.datetime.now(dt.timezone.utc).date(),
    }
    assert resolve_day("2024-02-29") == dt.date(2024, 2, 29)
    assert resolve_day(ALL_DAYS) is None


@pytest.mark.parametrize("text", ["2025-02-29", "2025-6-1", "20250601", "latest"])
def test_resolve_day_rejects_invalid_date(text):
    with pytest.raises(ValueError):
        resolve_day(text)


def test_forecast_day_respects_daylight_saving_time(spark):
    df = spark.sql(
        """SELECT * FROM VALUES (DATE '2025-07-02', 659), (DATE '2025-07-02', 700), (DATE '2025-12-02', 759),
                                (DATE '2025-12-02', 800), (DATE '2025-12-02', 860) AS t(acq_date, acq_time)"""
    )
    days = [
        row[0]
        for row in df.select(
            forecast_day(detection_timestamp()).cast("string")
        ).collect()
    ]
    assert days == ["2025-07-01", "2025-07-02", "2025-12-01", "2025-12-02", None]

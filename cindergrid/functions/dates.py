"""Helpers for run dates, month partitions and observation timestamps."""

import datetime as dt
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    expr,
    hour,
    lit,
    minute,
    substring_index,
    to_date,
    trunc,
    unix_date,
)

ALL_DAYS = "all"

# Partition value for rows with a null date.
UNDATED = "undated"

# Time zone that defines forecast day boundaries.
FORECAST_ZONE = "America/Los_Angeles"

Day = str | dt.date | None


def resolve_day(day: Day) -> dt.date | None:
    """Return the run date for a daily job, or None for ``ALL_DAYS``.

    A missing or empty value defaults to yesterday in UTC. Any other value that is not a valid
    yyyy-MM-dd date raises ValueError, so that a typo fails the job before it writes.
    """
    if day == ALL_DAYS:
        return None
    if not day:
        return dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)
    if not re.fullmatch(r"\d{4}-\d\d-\d\d", str(day), re.ASCII):
        raise ValueError(f"day must be written as yyyy-MM-dd, not {day!r}")
    return dt.date.fromisoformat(str(day))


def month_start(date: str | Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def month_partition(date: str | Column) -> Column:
    """Return a date's partition value: its month as yyyy-MM, or ``undated`` if null."""
    return coalesce(substring_index(to_date(date).cast("string"), "-", 2), lit(UNDATED))


def month_name(date: dt.date | str | None) -> str:
    """Return the ``month_partition`` value for a Python date or date string."""
    return str(date or "").rpartition("-")[0] or UNDATED


def isin_null_safe(date: str, dates: Iterable[dt.date | None]) -> Column:
    """Test membership like ``isin``, except that None in ``dates`` matches null."""
    dates = set(dates)
    is_listed = col(date).isin(sorted(dates - {None}))
    return is_listed | col(date).isNull() if None in dates else is_listed


def detection_timestamp() -> Column:
    """Build a detection's UTC timestamp from ``acq_date`` and ``acq_time`` (hhmm); null if the time is invalid."""
    return expr(
        """CASE WHEN acq_time BETWEEN 0 AND 2359 AND acq_time % 100 < 60
                THEN CAST(acq_date AS timestamp_ntz)
                     + make_dt_interval(0, CAST(acq_time DIV 100 AS int), acq_time % 100) END"""
    )


def epoch_minute(ts_col: str) -> Column:
    """Convert a timezone-naive timestamp to whole minutes since the Unix epoch."""
    return (
        unix_date(col(ts_col).cast("date")).cast("bigint") * 1440
        + hour(ts_col) * 60
        + minute(ts_col)
    )


def forecast_day(timestamp: Column) -> Column:
    """Convert a UTC timestamp to a date in the forecast time zone."""
    return convert_timezone(lit("UTC"), lit(FORECAST_ZONE), timestamp).cast("date")

"""Timestamp arithmetic that is independent of the session time zone.

Spark's ``date_trunc``, ``date_format`` and ``unix_micros`` convert a ``timestamp_ntz`` using the session time zone,
which shifts timestamps that fall in a daylight-saving gap. These expressions use interval arithmetic instead.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

MIN_TIMESTAMP = datetime(1, 1, 1)
# Sentinel end timestamp for current SCD2 versions, and the time of day assigned to a business date's run.
OPEN_END_TIMESTAMP = datetime(2999, 12, 31, 23, 59, 59)
RUN_TIME_OF_DAY = time(23, 59, 59)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def moment(value: datetime) -> Column:
    """Return ``value`` as a ``timestamp_ntz`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def to_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since ``MIN_TIMESTAMP``, for use in window range frames."""
    return to_period_index(timestamp, MICROSECOND)


def to_period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between ``MIN_TIMESTAMP`` and ``timestamp``."""
    return F.call_function(
        "div", _to_column(timestamp) - moment(MIN_TIMESTAMP), F.lit(period)
    )


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return moment(MIN_TIMESTAMP) + F.lit(HOUR) * to_period_index(timestamp, HOUR)


def start_of_day(day: Column | str) -> Column:
    return _to_column(day).cast("timestamp_ntz")


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def run_time_of(day: date) -> datetime:
    """Return the timestamp that a business date's run writes to SCD2 versions and report rows."""
    return datetime.combine(day, RUN_TIME_OF_DAY)


def run_time(day: Column | str) -> Column:
    """Return the equivalent of ``run_time_of`` for a date column."""
    return start_of_day(day) + (run_time_of(MIN_TIMESTAMP) - MIN_TIMESTAMP)


def format_timestamp(timestamp: Column | str) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``. Strings are used because ``OPEN_END_TIMESTAMP`` overflows nanosecond types."""
    return F.substring_index(_to_column(timestamp).cast("string"), ".", 1)

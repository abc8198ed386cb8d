"""Arithmetic on ``timestamp_ntz`` values.

Spark's built-in truncation and epoch functions convert through the session time zone, which shifts
timestamps that fall in a daylight saving gap. These helpers use interval arithmetic instead.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from guildhall.functions.numbers import floor_divide

EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)
_MILLISECOND = timedelta(milliseconds=1)
_SECOND = timedelta(seconds=1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the raw tables' timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def interval(length: timedelta) -> Column:
    """Return an interval literal."""
    return F.expr(f"INTERVAL {length // _MICROSECOND} MICROSECONDS")


def _units_between(start: Column, end: Column, unit: timedelta) -> Column:
    microseconds = F.call_function("div", end - start, interval(_MICROSECOND))
    return floor_divide(microseconds, unit // _MICROSECOND)


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start``, rounded down to whole seconds."""
    return _units_between(start, end, _SECOND)


def time_slot(time: Column, length: timedelta) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket that contains the timestamp."""
    return _units_between(timestamp(EPOCH), time, length)


def truncate_to_second(time: Column) -> Column:
    """Truncate the timestamp to whole seconds."""
    return timestamp(EPOCH) + interval(_SECOND) * time_slot(time, _SECOND)


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC timestamp, or null outside the years 1 to 9999."""
    min_ms, max_ms = (
        (bound - EPOCH) // _MILLISECOND for bound in (datetime.min, datetime.max)
    )
    return timestamp(EPOCH) + interval(_MILLISECOND) * F.when(
        millis.between(min_ms, max_ms), millis
    )


def month_start(column: str) -> Column:
    """Return the first day of the month for a timestamp column."""
    return F.trunc(F.col(column).cast("date"), "month")

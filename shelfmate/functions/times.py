"""Date and time expressions in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

_DAY = timedelta(days=1)
_MICROSECOND = timedelta(microseconds=1)
# 1 January 1970 was a Thursday.
_EPOCH_WEEKDAY = 3


def time_bucket(moment: Column, interval: timedelta) -> Column:
    """Return the bucket index of ``moment``, in units of ``interval`` since the Unix epoch."""
    return floor(unix_seconds(moment) / interval.total_seconds())


def utc_date(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(moment, _DAY).cast("int"))


def utc_midnight(moment: Column) -> Column:
    """Truncate a timestamp to the start of its UTC day."""
    return timestamp_seconds(time_bucket(moment, _DAY) * int(_DAY.total_seconds()))


def utc_week(moment: Column) -> Column:
    """Return the UTC week index of ``moment`` since the Unix epoch. Weeks start on Monday."""
    return floor((time_bucket(moment, _DAY) + _EPOCH_WEEKDAY) / 7)


def week_start(week_index: Column) -> Column:
    """Return the start date (Monday) for a week index from :func:`utc_week`."""
    return date_from_unix_date((7 * week_index - _EPOCH_WEEKDAY).cast("int"))


def is_within_delay(moment: Column, start: Column, max_delay: timedelta) -> Column:
    """Check whether ``moment`` is no later than ``start`` plus ``max_delay``."""
    return unix_micros(moment) - unix_micros(start) <= max_delay // _MICROSECOND

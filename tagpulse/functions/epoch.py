"""Exact integer arithmetic on epoch instants.

Windows and calendar buckets are computed on BIGINT epoch values rather than
through timestamp casts, so results do not depend on the session time zone
and stay exact for any 64-bit input (no double rounding).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
#: Days since 1970-01-01 of 0001-01-01 and 9999-12-31.
MIN_DAY, MAX_DAY = -719162, 2932896
SECONDS_PER_DAY = 86_400


def floor_div(col: Column, divisor: int) -> Column:
    """Floor of ``col / divisor`` as BIGINT, for every BIGINT and a positive divisor."""
    d = F.lit(divisor)
    return F.call_function("div", col, d) - F.when(col % d < 0, 1).otherwise(0)


def ceil_div(col: Column, divisor: int) -> Column:
    """Ceiling of ``col / divisor`` as BIGINT, for every BIGINT and a positive divisor."""
    d = F.lit(divisor)
    return F.call_function("div", col, d) + F.when(col % d > 0, 1).otherwise(0)


def epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a TIMESTAMP column."""
    return F.unix_micros(ts)


def window_start_seconds(ts_us: Column, size_seconds: int = 10) -> Column:
    """Start, in epoch seconds, of the epoch-aligned tumbling window holding ``ts_us``."""
    return floor_div(ts_us, size_seconds * MICROS_PER_SECOND) * size_seconds


def window_end_for_time(seconds: Column, size_seconds: int = 10) -> Column:
    """Smallest window end ``e`` (a multiple of the size) with ``e - size < seconds <= e``."""
    return ceil_div(seconds, size_seconds) * size_seconds


def seconds_between(later_us: Column, earlier_us: Column) -> Column:
    """Seconds from one epoch-microsecond instant to another as DOUBLE, for any two BIGINTs."""
    return (later_us.cast("double") - earlier_us.cast("double")) / F.lit(float(MICROS_PER_SECOND))


def hour_of_seconds(seconds: Column) -> Column:
    """The UTC hour containing an epoch-second instant as a TIMESTAMP, null outside the years 1 to 9999."""
    has_date = seconds.between(MIN_DAY * SECONDS_PER_DAY, (MAX_DAY + 1) * SECONDS_PER_DAY - 1)
    return F.timestamp_seconds(F.when(has_date, floor_div(seconds, SECONDS_PER_HOUR) * SECONDS_PER_HOUR))


def hour_start(ts_us: Column) -> Column:
    """The UTC hour containing an epoch-microsecond instant as a TIMESTAMP, null outside the years 1 to 9999."""
    return hour_of_seconds(floor_div(ts_us, MICROS_PER_SECOND))


def utc_date(seconds: Column) -> Column:
    """The UTC calendar date of an epoch-second instant, null outside the years 1 to 9999."""
    day = floor_div(seconds, SECONDS_PER_DAY)
    return F.when(day.between(MIN_DAY, MAX_DAY), F.date_from_unix_date(day.try_cast("int")))

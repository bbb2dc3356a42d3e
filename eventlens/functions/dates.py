"""Date arithmetic on wall-clock timestamps, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    count_distinct,
    date_add,
    datediff,
    expr,
    floor,
    lit,
    to_date,
    trunc,
    unix_date,
)

from eventlens.functions.columns import bit_mask

_BITS_PER_LONG = 64


def moment(value: datetime | None) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def to_interval(duration: timedelta) -> Column:
    return expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def start_of_day(timestamp: Column, offset_days: int = 0) -> Column:
    """Truncate a date or timestamp to midnight and add ``offset_days`` days."""
    return date_add(to_date(timestamp), offset_days).cast("timestamp_ntz")


def start_of_week(timestamp: Column | str) -> Column:
    """Return the date of the Monday on or before a date or timestamp."""
    return trunc(to_date(timestamp), "week")


def weeks_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of weeks between two dates, rounded down."""
    return floor(datediff(end, start) / 7).cast("int")


def add_weeks(date: Column | str, weeks: Column | int) -> Column:
    return date_add(date, weeks * 7)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds between two timestamps as a decimal with microsecond precision."""
    return (end - start).cast("decimal(19,6)")


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return a sequential bucket index. Timestamps in one bucket are less than ``width`` apart."""
    seconds, remainder = divmod(width, timedelta(seconds=1))
    if seconds < 1 or remainder:
        raise ValueError("a time slot must be a positive, whole number of seconds wide")
    return floor((timestamp - moment(datetime.min)).cast("long") / seconds)


def count_distinct_dates(date: Column, span_days: int) -> Column:
    """Aggregate: count distinct dates, which must all fall within ``span_days`` consecutive days.

    Spans of up to 64 days use a single-integer bitmap to avoid the shuffle of a distinct count.
    """
    if span_days > _BITS_PER_LONG:
        return count_distinct(date)
    bitmap = bit_or(bit_mask(unix_date(date)))
    return coalesce(bit_count(bitmap), lit(0)).cast("long")

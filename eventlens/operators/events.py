"""Definitions shared by all analyses: event validity, event names and the as-of time.

The as-of time defaults to the latest event time in the log, never the wall clock. Operators given
an explicit ``as_of`` ignore later events and skip the scan for the latest event.
"""

from datetime import datetime, timedelta
from weakref import WeakSet

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, to_date, when

from eventlens.functions.dates import to_interval, start_of_day, moment

# The event names of the four funnel steps.
VIEW = "view_product"
CART = "add_to_cart"
CHECKOUT = "checkout"
PURCHASE = "purchase"

# Allowed lateness (arrival time minus event time) for jobs that need a cutoff for late data.
MAX_DELAY = timedelta(hours=72)

# In a pre-aggregated log, the column holding the number of same-name events a row represents.
MERGED_EVENTS = "merged_events"

_STORED_LOGS: WeakSet[DataFrame] = WeakSet()


def is_valid_event() -> Column:
    """Return whether an event has a non-null ``user_id`` and ``event_time``."""
    return col("user_id").isNotNull() & col("event_time").isNotNull()


def is_late_arriving(max_delay: timedelta = MAX_DELAY) -> Column:
    return col("received_at") > col("event_time") + to_interval(max_delay)


def has_event_name(name: str) -> Column:
    """Return whether ``event_name`` equals ``name``; a null name gives false, not null."""
    return col("event_name").eqNullSafe(name)


def purchase_cents(purchase: str = PURCHASE) -> Column:
    """Return ``revenue_cents`` for purchases, and 0 for other events or null amounts."""
    return coalesce(when(has_event_name(purchase), col("revenue_cents")), lit(0))


def event_weight(events: DataFrame) -> Column:
    """Return the number of events a row represents: 1, unless the log is pre-aggregated."""
    return col(MERGED_EVENTS) if MERGED_EVENTS in events.columns else lit(1)


def buyer_id(purchase: str = PURCHASE) -> Column:
    """Return ``user_id`` for purchases and null for all other events.

    Grouping by it collapses the other events into one null group before the shuffle, so a single
    scan yields both the buyers and the date range of the whole log.
    """
    return when(has_event_name(purchase), col("user_id")).alias("user_id")


def mark_as_stored_log(events: DataFrame) -> DataFrame:
    """Declare that every row has a ``user_id``, an ``event_time`` and a matching ``event_date``.

    The mark applies only to this DataFrame instance. Derived DataFrames are cleaned like raw
    events.
    """
    _STORED_LOGS.add(events)
    return events


def get_valid_events(events: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the valid events with their ``event_date``, up to ``as_of`` if given.

    A log marked as stored contains only valid events and is partitioned by that date. Date
    filters on it prune partitions, and date-level analyses never read ``event_time``.
    """
    if events not in _STORED_LOGS:
        valid_events = events.filter(is_valid_event()).withColumn(
            "event_date", to_date("event_time")
        )
        return (
            valid_events
            if as_of is None
            else valid_events.filter(col("event_time") <= moment(as_of))
        )
    if as_of is None:
        return events
    cutoff = moment(as_of)
    within_cutoff = (col("event_time") <= cutoff) & (
        col("event_date") <= to_date(cutoff)
    )
    return mark_as_stored_log(events.filter(within_cutoff))


def filter_date_range(
    events: DataFrame, start: Column, end: Column | None = None
) -> DataFrame:
    """Filter the output of :func:`get_valid_events` to ``[start, end)``, both at midnight.

    Each bound must be a literal or a bare scalar subquery; only those are pushed down to the
    Parquet scan.
    """
    time_col = (
        col("event_date").cast("timestamp_ntz")
        if events in _STORED_LOGS
        else col("event_time")
    )
    return events.filter(
        time_col >= start if end is None else (time_col >= start) & (time_col < end)
    )


def _max_event_time(events: DataFrame, lookback: timedelta) -> DataFrame:
    valid_events = get_valid_events(events)
    if events in _STORED_LOGS:
        valid_events = valid_events.filter(col("event_date") == as_of_date(events))
    return valid_events.agg(F.max("event_time") - to_interval(lookback))


def get_latest_event_time(events: DataFrame) -> datetime | None:
    """Eagerly compute the latest event time for reuse as ``as_of``; ``None`` for an empty log."""
    return _max_event_time(events, timedelta()).first()[0]


def days_ago(events: DataFrame, days: int, as_of: datetime | None = None) -> Column:
    """Return the timestamp ``days * 24`` hours before the as-of time."""
    if as_of is not None:
        return moment(as_of - timedelta(days=days))
    return _max_event_time(events, timedelta(days=days)).scalar()


def as_of_date(events: DataFrame, as_of: datetime | None = None) -> Column:
    """Return the date of ``as_of``, or else the latest event date (null for an empty log)."""
    if as_of is not None:
        return to_date(moment(as_of))
    return get_valid_events(events).agg(F.max("event_date")).scalar()


def lookback_start(
    events: DataFrame, num_days: int, as_of: datetime | None = None
) -> Column:
    """Return the start of the ``num_days`` dates ending on the as-of date, as a scan bound."""
    if as_of is not None:
        return start_of_day(as_of_date(events, as_of), 1 - num_days)
    return (
        get_valid_events(events)
        .agg(start_of_day(F.max("event_date"), 1 - num_days))
        .scalar()
    )


def filter_since(events: DataFrame, start: Column) -> DataFrame:
    """Return the events at or after the timestamp ``start``. Requires ``event_date``."""
    return events.filter(
        (col("event_time") >= start) & (col("event_date") >= to_date(start))
    )


def filter_trailing_days(
    events: DataFrame, days: int, as_of: datetime | None = None
) -> DataFrame:
    """Return the valid events of the last ``days * 24`` hours, which span ``days + 1`` dates."""
    return filter_since(get_valid_events(events, as_of), days_ago(events, days, as_of))

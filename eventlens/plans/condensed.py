"""Pre-aggregated forms of the event log, for backfilling reports over many as-of dates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lit,
    max_by,
    when,
)

from eventlens.functions.columns import named_struct
from eventlens.functions.dates import start_of_day, moment
from eventlens.operators.events import (
    MERGED_EVENTS,
    PURCHASE,
    VIEW,
    mark_as_stored_log,
    has_event_name,
    purchase_cents,
    get_valid_events,
)
from eventlens.session import create_scratch_dir
from eventlens.sources.tables import replace_table


def get_last_event_per_date(events: DataFrame) -> DataFrame:
    """Return the user and time of each date's last event.

    This is enough to find the latest event time as of the end of any date.
    """
    last_user = max_by("user_id", "event_time")
    last_time = F.max("event_time")
    return (
        get_valid_events(events)
        .groupBy("event_date")
        .agg(last_user.alias("user_id"), last_time.alias("event_time"))
    )


def materialize_aggregated_log(
    events: DataFrame, cutoffs: Sequence[Column]
) -> DataFrame:
    """Materialize the log aggregated by user and date: one row for purchases, one for other events.

    Dates are split into intervals at the ``cutoffs`` timestamps. Each row takes the start time of
    its interval, so it falls on the same side of every midnight and cutoff as its source events.
    Activity, views, purchases and revenue between those boundaries match the full log.
    """
    event_time = col("event_time")
    passed_cutoffs = [
        when((event_time >= cutoff) & (event_time < start_of_day(cutoff, 1)), cutoff)
        for cutoff in cutoffs
    ]
    last_cutoff = (
        greatest(moment(None), *passed_cutoffs) if passed_cutoffs else moment(None)
    )
    interval_totals = (
        get_valid_events(events)
        .groupBy("user_id", "event_date", last_cutoff.alias("cut"))
        .agg(
            count_if(has_event_name(VIEW)).alias("views"),
            count_if(has_event_name(PURCHASE)).alias("purchases"),
            F.sum(purchase_cents()).alias("cents"),
        )
    )

    def build_event_struct(name: str, count: Column, cents: Column) -> Column:
        event_name = when(count > 0, name)
        return named_struct(
            event_name=event_name, revenue_cents=cents, **{MERGED_EVENTS: count}
        )

    view_struct = build_event_struct(VIEW, col("views"), lit(0))
    purchase_struct = build_event_struct(PURCHASE, col("purchases"), col("cents"))
    event_structs = when(
        col("purchases") > 0, array(view_struct, purchase_struct)
    ).otherwise(array(view_struct))
    interval_start = coalesce("cut", start_of_day(col("event_date")))

    # Repartition by user so that partial aggregation combines a user's rows before the reports
    # shuffle. Sort by date so that scans can skip the dates they do not need.
    aggregated_log = (
        interval_totals.repartition("user_id")
        .sortWithinPartitions("event_date")
        .select(
            "user_id",
            "event_date",
            interval_start.alias("event_time"),
            inline(event_structs),
        )
    )
    return mark_as_stored_log(
        replace_table(aggregated_log, create_scratch_dir(events.sparkSession))
    )

"""Sessionization: split each user's events into sessions by inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lag, least, lit, when

from eventlens.functions.dates import to_interval, time_bucket
from eventlens.functions.ratios import cents_to_dollars, percent
from eventlens.operators.events import purchase_cents, get_valid_events
from eventlens.operators.funnel import (
    STEPS,
    FunnelStep,
    first_step_times,
    step_counts,
    strict_step_conditions,
)

SESSION_GAP = timedelta(minutes=30)


def session_funnel(
    events: DataFrame, gap: timedelta = SESSION_GAP, steps: Sequence[FunnelStep] = STEPS
) -> DataFrame:
    """Return one row per session with its strict funnel depth and revenue from the final step.

    Inactivity longer than ``gap`` ends a session. That cannot happen within a time bucket of width
    ``gap``, so events are pre-aggregated per bucket. The per-user window then runs over buckets,
    which limits skew: even the busiest account has a bounded number of buckets per day.
    """
    buckets = (
        get_valid_events(events)
        .groupBy("user_id", time_bucket(col("event_time"), gap).alias("slot"))
        .agg(
            F.min("event_time").alias("first_at"),
            F.max("event_time").alias("last_at"),
            count("*").alias("n_events"),
            F.sum(purchase_cents(steps[-1].event)).alias("revenue_cents"),
            *first_step_times(steps),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    exceeds_gap = col("first_at") > lag("last_at").over(user_window) + to_interval(gap)
    depth = sum(
        when(condition, 1).otherwise(0) for condition in strict_step_conditions(steps)
    )
    return (
        buckets.withColumn("after_pause", exceeds_gap)
        .withColumn("session_no", 1 + count_if("after_pause").over(user_window))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("first_at").alias("session_start"),
            F.max("last_at").alias("session_end"),
            F.sum("n_events").alias("n_events"),
            F.sum("revenue_cents").alias("revenue_cents"),
            *(F.min(step.time).alias(step.time) for step in steps),
        )
        .select(
            "user_id",
            "session_no",
            "session_start",
            "session_end",
            "n_events",
            depth.alias("depth"),
            "revenue_cents",
        )
    )


def repeat_session_conversion(
    events: DataFrame,
    session_no_cap: int = 10,
    gap: timedelta = SESSION_GAP,
    steps: Sequence[FunnelStep] = STEPS,
) -> DataFrame:
    """Compute the strict funnel and revenue per session number, pooling from ``session_no_cap`` up."""
    first_step, last_step = steps[0], steps[-1]
    return (
        session_funnel(events, gap, steps)
        .groupBy(least("session_no", lit(session_no_cap)).alias("session_no"))
        .agg(
            count("*").alias("sessions"),
            *step_counts(
                steps, [col("depth") > step_index for step_index in range(len(steps))]
            ),
            cents_to_dollars(avg("revenue_cents")).alias("dollars_per_session"),
        )
        .select(
            "session_no",
            "sessions",
            *(step.reached for step in steps),
            percent(last_step.reached, first_step.reached).alias(
                f"pct_{first_step.label}_to_{last_step.label}"
            ),
            "dollars_per_session",
        )
        .orderBy("session_no")
    )

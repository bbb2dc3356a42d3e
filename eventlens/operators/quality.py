"""Data quality checks for the raw event log."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lower, to_date, trim

from eventlens.operators.events import MAX_DELAY, has_event_name, is_late_arriving
from eventlens.operators.funnel import STEPS, FunnelStep


def event_log_quality(
    events: DataFrame,
    steps: Sequence[FunnelStep] = STEPS,
    max_delay: timedelta = MAX_DELAY,
) -> DataFrame:
    """Count rows per received date with each quality issue that can silently distort reports.

    A row can have several issues. ``misspelt_step`` is a step name with different casing or extra
    whitespace, which no analysis matches. ``unpriced_purchase`` has no positive revenue.
    """
    event_name = col("event_name")
    step_names = [step.event for step in steps]
    is_normalized_match = lower(trim(event_name)).isin(
        [step.lower() for step in step_names]
    )
    is_priced = (col("revenue_cents") > 0).eqNullSafe(True)
    checks = {
        "no_user": col("user_id").isNull(),
        "no_time": col("event_time").isNull(),
        "misspelt_step": is_normalized_match & ~event_name.isin(step_names),
        "unpriced_purchase": has_event_name(steps[-1].event) & ~is_priced,
        "clock_ahead": col("event_time") > col("received_at"),
        "overdue": is_late_arriving(max_delay),
    }
    return (
        events.groupBy(to_date("received_at").alias("received_date"))
        .agg(
            count("*").alias("n_rows"),
            *(count_if(checks[name]).alias(name) for name in checks)
        )
        .orderBy("received_date")
    )

"""Engagement metrics: active days, power-user curves and per-user features."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, lit, when

from eventlens.functions.columns import (
    explode_range,
    named_struct,
    explode_structs,
    total,
)
from eventlens.functions.dates import count_distinct_dates
from eventlens.functions.ratios import percent, rounded_percent
from eventlens.operators.events import (
    PURCHASE,
    VIEW,
    event_weight,
    has_event_name,
    purchase_cents,
    filter_trailing_days,
    get_valid_events,
)

FEATURES = ("views_28d", "active_days_28d", "purchase_count", "revenue_cents")


def active_days(
    events: DataFrame, days: int = 28, as_of: datetime | None = None
) -> DataFrame:
    """Count each active user's distinct dates in the trailing window, from 1 to ``days + 1``."""
    date_count = count_distinct_dates(col("event_date"), days + 1).alias(
        f"active_days_in_{days}"
    )
    return filter_trailing_days(events, days, as_of).groupBy("user_id").agg(date_count)


def power_user_curve(
    events: DataFrame, days: int = 28, as_of: datetime | None = None
) -> DataFrame:
    """Return the histogram of :func:`active_days`, with each bucket's share of active users."""
    total_users = F.sum("users").over(Window.partitionBy())
    return (
        active_days(events, days, as_of)
        .groupBy(col(f"active_days_in_{days}").alias("l_value"))
        .agg(count("*").alias("users"))
        .withColumn("pct_of_active_users", rounded_percent("users", total_users))
        .orderBy("l_value")
    )


def power_user_trend(events: DataFrame, windows: Sequence[int] = (7, 28)) -> DataFrame:
    """Compute the power-user curve for every date with events, over rolling calendar-day windows.

    A user's active-day count increases by one on each active date and decreases when that date
    leaves the window. Only these deltas are aggregated, so the cost does not grow with the
    window length.
    """
    deltas = (
        named_struct(
            window_days=lit(days),
            report_date=date_add("event_date", offset),
            move=lit(change),
        )
        for days in windows
        for offset, change in ((0, 1), (days, -1))
    )
    user_window = Window.partitionBy("user_id", "window_days").orderBy(
        "report_date", "move"
    )
    transition_counts = (
        get_valid_events(events)
        .select("user_id", "event_date")
        .distinct()
        .repartition("user_id")
        .select("user_id", explode_structs(*deltas))
        .withColumn("level", F.sum("move").over(user_window))
        .groupBy("window_days", "report_date", "level", "move")
        .agg(count("*").alias("movers"))
    )

    active_day_count = col("level")
    delta = col("move")
    bucket = col("l_value")
    direction = (
        when(active_day_count == bucket, 1)
        .when(active_day_count - delta == bucket, -1)
        .otherwise(0)
    )
    bucket_window = Window.partitionBy("window_days", "l_value").orderBy("report_date")
    date_window = Window.partitionBy("window_days", "report_date")
    return (
        transition_counts.withColumn("l_value", explode_range(1, col("window_days")))
        .groupBy("window_days", "report_date", "l_value")
        .agg(
            F.sum(direction * col("movers")).alias("gain"),
            F.max(delta).alias("top_move"),
        )
        .withColumn("users", F.sum("gain").over(bucket_window))
        .filter((col("top_move") > 0) & (col("users") > 0))
        .select("report_date", "window_days", bucket.cast("long"), "users")
        .withColumn(
            "pct_of_active_users", percent("users", F.sum("users").over(date_window))
        )
    )


def engagement_features(
    events: DataFrame,
    days: int = 28,
    as_of: datetime | None = None,
    view: str = VIEW,
    purchase: str = PURCHASE,
) -> DataFrame:
    """Compute :data:`FEATURES` over the trailing window for each user with a view in it."""
    weight = event_weight(events)
    return (
        filter_trailing_days(events, days, as_of)
        .groupBy("user_id")
        .agg(
            total(when(has_event_name(view), weight)).alias("views_28d"),
            count_distinct_dates(col("event_date"), days + 1).alias("active_days_28d"),
            total(when(has_event_name(purchase), weight)).alias("purchase_count"),
            F.sum(purchase_cents(purchase)).alias("revenue_cents"),
        )
        .filter(col("views_28d") > 0)
    )

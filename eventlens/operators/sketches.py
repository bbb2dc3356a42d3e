"""Approximate distinct user counts using mergeable sketches, without rescanning the event log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    unix_date,
)

from eventlens.functions.columns import explode_range
from eventlens.functions.dates import add_weeks, start_of_week
from eventlens.functions.ratios import percent
from eventlens.operators.events import PURCHASE, buyer_id, get_valid_events


def build_daily_hll_sketches(
    events: DataFrame, lg_config_k: int = 14, purchase_event: str = PURCHASE
) -> DataFrame:
    """Build HyperLogLog sketches of the users and buyers for each date.

    By default a sketch takes at most 16 KiB and has a standard error of 0.8%.
    """
    return (
        get_valid_events(events)
        .groupBy(col("event_date").alias("report_date"))
        .agg(
            hll_sketch_agg("user_id", lg_config_k).alias("users"),
            hll_sketch_agg(buyer_id(purchase_event), lg_config_k).alias("buyers"),
        )
    )


def active_users_approx(sketches: DataFrame) -> DataFrame:
    """Estimate DAU, WAU, 28-day active users and WPAU from :func:`build_daily_hll_sketches`."""

    def rolling_distinct_count(sketch_col: str, days: int) -> Column:
        window = Window.orderBy(unix_date("report_date")).rangeBetween(1 - days, 0)
        return hll_sketch_estimate(hll_union_agg(sketch_col).over(window))

    return sketches.select(
        "report_date",
        hll_sketch_estimate("users").alias("dau"),
        rolling_distinct_count("users", 7).alias("wau"),
        rolling_distinct_count("users", 28).alias("active_28d"),
        rolling_distinct_count("buyers", 7).alias("wpau"),
    )


def build_weekly_theta_sketches(
    events: DataFrame, lg_nom_entries: int = 15
) -> DataFrame:
    """Build a Theta sketch of each week's users. Unlike HyperLogLog, these support intersection.

    By default a sketch takes about 256 KiB at most and has a standard error of 0.6%.
    """
    events_by_week = get_valid_events(events).groupBy(
        start_of_week("event_date").alias("active_week")
    )
    return events_by_week.agg(
        theta_sketch_agg("user_id", lg_nom_entries).alias("users")
    )


def weekly_return_approx(sketches: DataFrame, max_offset: int = 11) -> DataFrame:
    """Estimate week-by-week returning users from :func:`build_weekly_theta_sketches`."""
    base_weeks = sketches.select(
        col("active_week").alias("base_week"),
        col("users").alias("base"),
        explode_range(1, max_offset).alias("week_offset"),
    )
    base_users = theta_sketch_estimate("base")
    returned_users = least(
        theta_sketch_estimate(theta_intersection("base", "users")), base_users
    )
    return (
        base_weeks.withColumn("active_week", add_weeks("base_week", col("week_offset")))
        .join(sketches, "active_week")
        .withColumns({"base_users": base_users, "returned_users": returned_users})
        .select("base_week", "week_offset", "base_users", "returned_users")
        .withColumn("return_pct", percent("returned_users", "base_users"))
    )

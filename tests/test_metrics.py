"""Tests for retention, value, engagement and north-star metrics, using hand-written rows."""

import inspect
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.sql.functions import col, lit

from eventlens.catalogue import QUERIES
from eventlens.functions.dates import moment
from eventlens.functions.ratios import rounded_percent
from eventlens.operators import (
    candidates,
    engagement,
    experiments,
    funnel,
    north_star,
    retention,
    revenue,
    rfm,
)
from eventlens.operators.events import PURCHASE, VIEW, get_latest_event_time
from eventlens.operators.identity import resolve_linked_ids
from eventlens.queries.inputs import read_events
from eventlens.sources.tables import scan_table
from tests.support import assert_same_rows, parse_time, events, rows, table, users


@pytest.mark.parametrize(
    "part, whole, expected",
    [(23, 4000, 0.57), (41, 4000, 1.02), (1, 3, 33.33), (-1, 800, -0.13), (0, 0, None)],
)
def test_percentages_round_the_scaled_double(spark, part, whole, expected):
    assert (
        spark.range(1).select(rounded_percent(lit(part), lit(whole))).first()[0]
        == expected
    )


def test_retention_uses_calendar_weeks_and_includes_inactive_users(spark):
    dates = ["01-07", "01-20", "01-21", "03-30 23:59:59.999999", "03-31 00:00"]
    events_df = events(
        spark,
        *((1, None, day) for day in dates),
        (3, VIEW, "01-12"),
        (3, VIEW, "01-13"),
    )
    users_df = users(spark, (1, "01-08"), (2, "01-12"), (3, "01-13"), (4, None))
    cohort_1 = date(2025, 1, 6)
    cohort_2 = date(2025, 1, 13)
    expected = [(cohort_1, offset, 50.0, 1, 2) for offset in (0, 2, 11)] + [
        (cohort_2, 0, 100.0, 1, 1)
    ]
    assert rows(retention.retention_weekly(events_df, users_df)) == expected

    observed = rows(retention.retention_observed(events_df, users_df))
    assert [row for row in observed if row[3]] == expected
    assert [row[1] for row in observed] == [*range(12), *range(11)]


@pytest.fixture
def seven_purchasers(spark):
    purchases = [
        (n, PURCHASE, f"01-0{n} 23:59", None, 100)
        for n in range(1, 8)
        for _ in range(n)
    ]
    return events(spark, *purchases, (8, VIEW, "01-08 00:01"))


def test_rfm_assigns_remainder_rows_to_first_ntiles(seven_purchasers):
    ranked = rfm.rfm_top(seven_purchasers).collect()
    assert [row.recency_days for row in ranked] == [1, 2, 3, 4, 5, 6, 7]
    expected_segments = ["555", "544", "433", "422", "322", "211", "111"]
    assert [row.rfm_segment for row in ranked] == expected_segments
    assert rfm.rfm_top(seven_purchasers, n=2).collect() == ranked[:2]


def test_cumulative_share_uses_unrounded_sums(seven_purchasers):
    shares = [row[3:] for row in rows(revenue.revenue_concentration(seven_purchasers))]
    assert [share for share, _ in shares] == [
        25.0,
        21.43,
        17.86,
        14.29,
        10.71,
        7.14,
        3.57,
    ]
    assert [cumulative for _, cumulative in shares] == [
        25.0,
        46.43,
        64.29,
        78.57,
        89.29,
        96.43,
        100.0,
    ]


def test_as_of_sets_reference_time_and_excludes_later_events(seven_purchasers):
    base_df = rfm.rfm_base(seven_purchasers, as_of=parse_time("01-03"))
    assert sorted(rows(base_df)) == [(1, 2, 1, 100), (2, 1, 2, 200)]


def find_operators_with_parameter(parameter: str) -> list:
    modules = (
        candidates,
        engagement,
        experiments,
        funnel,
        north_star,
        retention,
        revenue,
        rfm,
    )
    return [
        operator
        for module in modules
        for name, operator in vars(module).items()
        if name in QUERIES and parameter in inspect.signature(operator).parameters
    ]


@pytest.fixture
def run_on_odd_tables(spark, datasets):
    """Return a function that runs an operator, loading other inputs from the edge-case dataset."""
    scan = partial(scan_table, spark, datasets["odd"])
    loaders = {
        "users": lambda: scan("shop_users"),
        "assignments": lambda: scan("experiment_assignments"),
        "subscriptions": lambda: scan("subscriptions"),
        "persons": lambda: resolve_linked_ids(scan("account_links")),
    }

    def run(operator, **kwargs) -> list[tuple]:
        required = loaders.keys() & inspect.signature(operator).parameters
        inputs = {name: loaders[name]() for name in required}
        return rows(operator(**inputs, **kwargs))

    return run


@pytest.mark.parametrize("operator", find_operators_with_parameter("as_of"))
def test_as_of_matches_running_on_truncated_events(
    spark, datasets, run_on_odd_tables, operator
):
    events_df = read_events(spark, datasets["odd"])
    truncated_df = events_df.filter(
        col("event_time")
        <= moment(get_latest_event_time(events_df) - timedelta(days=9))
    )
    actual = run_on_odd_tables(
        operator, events=events_df, as_of=get_latest_event_time(truncated_df)
    )
    assert_same_rows(actual, run_on_odd_tables(operator, events=truncated_df))


@pytest.mark.parametrize("operator", find_operators_with_parameter("purchase"))
def test_purchase_event_name_is_configurable(
    spark, datasets, run_on_odd_tables, operator
):
    events_df = read_events(spark, datasets["odd"])
    actual = run_on_odd_tables(
        operator, events=events_df.replace(PURCHASE, "sale"), purchase="sale"
    )
    assert_same_rows(actual, run_on_odd_tables(operator, events=events_df))


def test_28_day_window_spans_29_calendar_dates(spark):
    daily_views = [(1, VIEW, f"01-{day:02d}") for day in range(1, 30)]
    events_df = events(
        spark, *daily_views, (2, VIEW, "01-01 11:59"), (3, PURCHASE, "01-15", None, 500)
    )
    assert rows(engagement.power_user_curve(events_df)) == [(1, 1, 50.0), (29, 1, 50.0)]
    assert rows(engagement.engagement_features(events_df)) == [(1, 29, 29, 0, 0)]


@pytest.mark.parametrize("days", [63, 64, 90])
def test_long_windows_count_every_date(spark, days):
    dates = (date(2025, 1, 1) + timedelta(days=n) for n in range(100))
    events_df = events(spark, *((1, VIEW, f"{day:%m-%d}") for day in dates))
    assert rows(engagement.active_days(events_df, days)) == [(1, days + 1)]


def test_wpau_series_covers_observed_dates_and_decomposition_always_has_two_rows(spark):
    views = [(3, VIEW, "01-08"), (3, VIEW, "01-09")]
    purchases = [(1, "sale", "01-01"), (1, "sale", "01-02"), (2, "sale", "01-02")]
    events_df = events(spark, *purchases, *views)
    series_df = north_star.wpau_daily(events_df, purchase="sale")
    assert [(day.day, wpau) for day, wpau in rows(series_df)] == [
        (1, 1),
        (2, 2),
        (8, 2),
        (9, 0),
    ]
    assert (
        rows(north_star.wpau_recent(events_df, n=2, purchase="sale"))
        == rows(series_df)[-2:]
    )
    assert rows(north_star.wpau_decomposition(events_df, purchase="sale")) == [
        ("this_week", 1, 0, 0.0),
        ("prev_week", 2, 2, 100.0),
    ]
    single_week_df = north_star.wpau_decomposition(events(spark, *views))
    assert rows(single_week_df) == [("this_week", 1, 0, 0.0), ("prev_week", 0, 0, None)]


@pytest.mark.parametrize(
    "visitors, buyers, dates, flags",
    [
        (60, 10, 1, (True, False, False)),
        (40, 10, 1, (False, True, False)),
        (50, 10, 2, (False, False, True)),
        (51, 10, 1, (False, False, False)),
        (60, 12, 2, (False, False, False)),
    ],
)
def test_gaming_flags_against_baseline_of_50_visitors_and_10_buyers(
    spark, visitors, buyers, dates, flags
):
    def make_week(days, visitors, buyers):
        return [
            (n, PURCHASE if n < buyers else VIEW, day)
            for n in range(visitors)
            for day in days
        ]

    this_week = make_week(["01-14", "01-13"][:dates], visitors, buyers)
    events_df = events(spark, *make_week(["01-07"], 50, 10), *this_week)
    assert rows(north_star.gaming_signals(events_df))[0][4:] == flags


def test_change_of_exactly_two_percent_is_not_flagged(spark):
    purchases = [(n, PURCHASE, day) for n in range(50) for day in ("01-07", "01-14")]
    (signals,) = north_star.gaming_signals(
        events(spark, *purchases, (0, VIEW, "01-13"))
    ).collect()
    assert signals.active_days_change_pct == pytest.approx(2)
    assert not signals.notification_spam


def test_subscription_ending_at_midnight_excludes_end_date(spark):
    events_df = events(spark, (1, PURCHASE, "01-10"), (9, VIEW, "01-11"))
    periods = [
        (1, 1, parse_time("01-01"), None, 900),
        (2, 1, parse_time("01-02"), parse_time("01-20"), 900),
        (3, 2, parse_time("01-01"), parse_time("01-05 00:00"), 900),
        (4, 3, parse_time("01-09"), parse_time("01-09"), 900),
        (5, 4, parse_time("01-09"), None, 0),
    ]
    paying_df = north_star.weekly_paying_users(
        events_df, table(spark, "subscriptions", periods)
    )
    assert [row[1:] for row in rows(paying_df)] == [(1, 2, 2), (1, 1, 1)]

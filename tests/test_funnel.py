"""Tests for funnel and sessionization rules, using hand-written user journeys."""

from datetime import timedelta

import pytest

from eventlens.operators import funnel
from eventlens.operators.events import CART, CHECKOUT, PURCHASE, VIEW
from eventlens.operators.funnel import FunnelStep
from eventlens.operators.sessions import session_funnel
from tests.support import assert_same_rows, parse_time, events, rows, table, users


@pytest.fixture
def journeys(spark):
    steps = {
        1: [(VIEW, "10:00"), (CART, "10:05"), (CHECKOUT, "10:10"), (PURCHASE, "10:15")],
        2: [(VIEW, "10:00"), (CHECKOUT, "10:05"), (CART, "10:10"), (PURCHASE, "10:15")],
        3: [(VIEW, "10:00"), (CART, "10:00"), (CART, "10:05")],
        4: [(CART, "09:00"), (VIEW, "10:00")],
        5: [(CART, "10:00"), (PURCHASE, "10:05")],
        6: [(VIEW, "10:00"), (CHECKOUT, "10:05"), (PURCHASE, "10:10")],
        None: [(VIEW, "10:00")],
    }
    same_day = [
        (user, name, f"01-06 {time}") for user in steps for name, time in steps[user]
    ]
    return events(spark, *same_day, (4, CART, "01-07 10:00"))


def test_adjacent_rule_allows_step_counts_to_increase(journeys):
    assert rows(funnel.funnel_overall(journeys)) == [(5, 2, 1, 3, 40.0, 50.0, 300.0)]


def test_strict_rule_is_non_increasing_and_flags_largest_dropoff(journeys):
    assert rows(funnel.funnel_dropoff(journeys)) == [
        (1, VIEW, 5, 100.0, None, False),
        (2, CART, 2, 40.0, 60.0, True),
        (3, CHECKOUT, 1, 20.0, 50.0, False),
        (4, PURCHASE, 1, 20.0, 0.0, False),
    ]


def test_funnel_by_dimension_excludes_unknown_users_and_sorts_largest_first(
    spark, journeys
):
    devices = ["mobile", "mobile", "mobile", "desktop", "tablet"]
    users_df = users(
        spark, *((n, "01-01", None, device) for n, device in enumerate(devices, 1))
    )
    assert rows(funnel.funnel_by_dimension(journeys, users_df)) == [
        ("mobile", 3, 66.67, 50.0, 200.0, 66.67),
        ("desktop", 1, 0.0, None, None, 0.0),
    ]


def test_steps_and_window_are_configurable(spark):
    steps = [
        FunnelStep("open", "open", "opened"),
        FunnelStep("share", "share", "shared"),
    ]
    events_df = events(
        spark,
        (1, "open", "03-07"),
        (1, "share", "03-10 11:59:59.999999"),
        (2, "open", "03-07"),
        (2, "share", "03-10"),
    )
    result = funnel.funnel_overall(events_df, steps, timedelta(days=3))
    assert result.columns == ["opened", "shared", "pct_open_to_share"]
    assert rows(result) == [(2, 1, 50.0)]
    with pytest.raises(ValueError, match="two steps"):
        funnel.funnel_overall(events_df, steps[:1])


def test_standard_steps_accept_custom_event_names(journeys):
    uppercase_df = journeys.selectExpr(
        "user_id", "upper(event_name) AS event_name", "event_time"
    )
    steps = funnel.build_funnel_steps(
        "VIEW_PRODUCT", "ADD_TO_CART", "CHECKOUT", "PURCHASE"
    )
    assert rows(funnel.funnel_overall(uppercase_df, steps)) == rows(
        funnel.funnel_overall(journeys)
    )


def test_product_funnel_ignores_steps_on_other_products(spark):
    events_df = events(
        spark,
        (1, VIEW, "01-06 10:00", 7),
        (1, VIEW, "01-06 10:01", 8),
        (1, CART, "01-06 10:05", 8),
        (1, VIEW, "01-06 10:06", None),
    )
    products_df = table(spark, "products", [(7, "lamp", "home", 100)])
    expected = [(7, "home", 1, 0, 0, 0, 0.0), (8, None, 1, 1, 0, 0, 0.0)]
    assert_same_rows(
        funnel.funnel_by_product(events_df, products_df).collect(), expected
    )


def test_session_continues_when_inactivity_equals_gap(spark):
    events_df = events(
        spark,
        (1, VIEW, "01-06 23:40"),
        (1, CART, "01-07 00:10"),
        (1, CART, "01-07 00:10"),
        (1, PURCHASE, "01-07 00:40:00.000001", None, 250),
    )
    assert sorted(rows(session_funnel(events_df))) == [
        (1, 1, parse_time("01-06 23:40"), parse_time("01-07 00:10"), 3, 2, 0),
        (1, 2, *[parse_time("01-07 00:40:00.000001")] * 2, 1, 0, 250),
    ]
    assert session_funnel(events_df, gap=timedelta(hours=1)).count() == 1

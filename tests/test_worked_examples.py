"""Test queries on small inputs against hand-calculated results. 2025-01-06 is a Monday."""

import math
from datetime import date

import pytest

from eventlens.catalogue import QUERIES
from eventlens.operators.events import CART, CHECKOUT, PURCHASE, VIEW
from eventlens.plans import checks
from eventlens.sources.tables import create_literal_df
from tests.odd_tables import make_empty_tables, write_tables
from tests.support import assert_same_rows, parse_time, event, rows, make_user_row


def day(month_day):
    return date.fromisoformat(f"2025-{month_day}")


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, events=(), users=(), **extra_tables):
        core_tables = {
            "shop_events": [event(*e) for e in events],
            "shop_users": [make_user_row(*u) for u in users],
        }
        return rows(
            QUERIES[name](
                spark,
                write_tables(
                    tmp_path, make_empty_tables() | core_tables | extra_tables
                ),
            )
        )

    return run_query


def make_funnel_events(user_id, event_date, n_steps):
    event_names = (VIEW, CART, CHECKOUT, PURCHASE)[:n_steps]
    return [
        (user_id, name, f"{event_date} 1{hour}:00")
        for hour, name in enumerate(event_names)
    ]


def make_experiment_assignments(experiment, control, treatment, assigned_at):
    arms = {"control": control, "treatment": treatment}
    return [
        (n, experiment, arm, parse_time(assigned_at))
        for arm, user_ids in arms.items()
        for n in user_ids
    ]


def test_cuped_with_user_in_both_arms_and_constant_covariate(run):
    pre_views = {1: 0, 2: 2, 3: 0, 4: 2}
    post_views = {1: 1, 2: 3, 3: 2, 4: 4, 5: 9}
    events = [(n, VIEW, f"01-2{d}") for n in pre_views for d in range(pre_views[n])]
    events += [
        (n, VIEW, f"02-1{d}") for n in post_views for d in range(post_views[n])
    ] + [(1, VIEW, "03-01")]
    assignments = make_experiment_assignments(
        "a", [1, 2, 5], [3, 4, 5], "02-01"
    ) + make_experiment_assignments("b", [1, 6], [3, 7], "02-01")
    assert_same_rows(
        run("experiment_cuped", events, experiment_assignments=assignments),
        [
            ("a", 2, 2, 1.0, math.sqrt(2), 1.0, 1.0, 0.0),
            ("b", 2, 2, 0.5, math.sqrt(1.25), 0.0, 0.5, math.sqrt(1.25)),
        ],
    )


def test_sequential_test_counts_users_after_conversion_window_closes(run):
    assignments = make_experiment_assignments(
        "a", range(10), [], "01-01"
    ) + make_experiment_assignments("a", [], range(10, 20), "01-02")
    assignments += make_experiment_assignments("a", [20], [], "01-03")
    events = [(n, PURCHASE, "01-05") for n in range(9, 19)] + [(19, PURCHASE, "01-09")]
    p_value = math.sqrt(0.0181 / 0.018) * math.exp(
        -0.0001 * 0.64 / (2 * 0.018 * 0.0181)
    )
    assert_same_rows(
        run("experiment_sequential_test", events, experiment_assignments=assignments),
        [
            ("a", day("01-08"), 10, 0, None, 1.0),
            ("a", day("01-09"), 10, 10, 0.8, p_value),
        ],
    )


def test_experiment_health_checks_sample_ratio_against_each_plan(run):
    assignments = [
        row
        for name in "abc"
        for row in make_experiment_assignments(name, range(91), range(90, 101), "01-01")
    ]
    plans = [("a", 0.1), ("b", 0.5), ("C", 0.5)]
    assert_same_rows(
        run(
            "experiment_health",
            experiment_assignments=assignments,
            experiment_plans=plans,
        ),
        [
            ("a", 90, 10, 1, 0.1, 0.0, False),
            ("b", 90, 10, 1, 0.5, -8.0, True),
            ("c", 90, 10, 1, None, None, None),
        ],
    )


def test_staggered_rollout_diff_in_diff(run):
    users = [
        (1, "01-01", "FR"),
        (2, "01-01", "FR"),
        (3, "01-01", "CA"),
        (4, "01-27", "FR"),
    ]
    events = [(1, PURCHASE, "01-28"), (1, PURCHASE, "02-03"), (2, PURCHASE, "02-09")]
    events += [(3, PURCHASE, "01-20"), (4, PURCHASE, "02-15")]
    rollouts = [("FR", day("02-05")), ("CA", None)]
    expected_by_week = {
        -4: (0.0, 0.0, -0.5),
        -3: (0.0, 0.0, -0.5),
        -2: (0.0, 1.0, -1.5),
    }
    expected_by_week |= {-1: (0.5, 0.0, 0.0), 0: (1.0, 0.0, 0.5)}
    assert_same_rows(
        run("rollout_staggered_did", events, users, country_rollouts=rollouts),
        [
            (day("02-03"), week, 2, 1, *metrics)
            for week, metrics in expected_by_week.items()
        ],
    )


def test_mobile_gap_decomposition(run):
    profiles = [
        ("US", "mobile", 2),
        ("US", "desktop", 2),
        ("US", "desktop", 2),
        ("US", "desktop", 2),
    ]
    profiles += [(None, "mobile", 1), (None, "desktop", 2), ("FR", "mobile", 2)]
    users = [
        (n, "01-01", country, device) for n, (country, device, _) in enumerate(profiles)
    ]
    events = [
        step
        for n, profile in enumerate(profiles)
        for step in make_funnel_events(n, "01-06", profile[2])
    ]
    assert_same_rows(
        run("mobile_gap_decomposition", events, users),
        [
            ("US", None, 1, 3, 1.0, 1.0, 0.25, 0.0),
            (None, None, 1, 1, 0.0, 1.0, -0.125, 0.375),
        ],
    )


def test_scorecard_at_window_boundaries(run):
    users = [(1, "01-06"), (2, "01-07"), (3, "01-27")]
    events = [(1, VIEW, "02-03"), (3, VIEW, "03-02")]
    payments = [(n, 1, 100, "settled", parse_time("02-03 00:00")) for n in range(99)]
    payments += [(99, 1, 1, "settled", parse_time("03-02 23:59"))]
    payments += [(100, 1, 1, "settled", parse_time("02-02 23:59"))]
    refunds = [(n, n, 1, parse_time("04-01"), None) for n in (0, 1, 99, 100)]
    answers = [
        (1, 1, parse_time("02-03 00:00"), 0),
        (2, 1, parse_time("02-03 00:00"), 9),
        (3, 2, parse_time("03-02"), 8),
    ]
    answers += [
        (4, 1, parse_time("01-06 00:00"), 6),
        (5, 2, parse_time("01-05"), 10),
        (6, 2, parse_time("03-03 00:00"), 0),
    ]
    tables = {"payments": payments, "refunds": refunds}
    tables["survey_answers"] = [(*answer, None) for answer in answers]
    assert_same_rows(
        run("guardrail_scorecard", events, users, **tables),
        [
            ("refund_rate", 3.0, 3.0, False),
            ("w4_retention", 100.0, 50.0, True),
            ("nps", 50.0, -100.0, False),
        ],
    )


def test_refund_rate_of_exactly_three_percent_breaches_guardrail(run):
    payments = [(n, n or None, 10, "settled", parse_time("01-12")) for n in range(100)]
    payments += [
        (100, 1, 10, "declined", parse_time("01-12")),
        (101, 1, 7, "settled", parse_time("01-13")),
    ]
    refund_specs = [
        (1, 1, 10),
        (1, 1, 10),
        (2, 2, 4),
        (3, 2, 8),
        (4, 3, 1),
        (5, 100, 10),
    ]
    refunds = [(*spec, parse_time("03-01"), None) for spec in refund_specs]
    assert_same_rows(
        run("refund_rate_guardrail", payments=payments, refunds=refunds),
        [
            (day("01-06"), 100, 3, 3.0, True, 1000, 977, 99, 97),
            (day("01-13"), 1, 0, 0.0, False, 7, 7, 1, 1),
        ],
    )


def test_reconciliation_reports_first_applicable_issue(run):
    events = [(n, PURCHASE, "01-06", None, 100) for n in (1, 2, 3, 3, 4)]
    payment_specs = [
        (1, 100, "01-06"),
        (2, 100, "01-07"),
        (3, 200, "01-06"),
        (4, 99, "01-06"),
    ]
    payments = [
        (n, n, cents, "settled", parse_time(paid_at))
        for n, cents, paid_at in payment_specs
    ]
    assert_same_rows(
        run("purchase_reconciliation", events, payments=payments),
        [
            (2, day("01-06"), 1, 100, 0, 0, "no_payment"),
            (2, day("01-07"), 0, 0, 1, 100, "no_purchase"),
            (3, day("01-06"), 2, 200, 1, 200, "count_differs"),
            (4, day("01-06"), 1, 100, 1, 99, "amount_differs"),
        ],
    )


@pytest.mark.parametrize("sound", [True, False])
def test_every_report_check_can_pass_and_fail(spark, sound):
    # Each report maps to (columns, rows that pass its checks, rows that narrowly fail them).
    reports = {
        "funnel_overall": (
            "viewed carted checkout purchased",
            [(10, 4, 4, 1)],
            [(10, 5, 1, 2)],
        ),
        "retention_weekly": ("week_offset", [(0,)], []),
        "funnel_by_device": ("viewed", [(1,)] * 3, [(1,)] * 4),
        "revenue_concentration": (
            "revenue_decile pct_of_total_revenue",
            [(1, 60), (2, 40)],
            [(1, 33), (2, 33), (3, 33)],
        ),
        "wpau_daily": ("wpau", [(1,)], [(1,), (0,)]),
        "wpau_decomposition": ("wau wpau", [(2, 2), (5, 1)], [(2, 3), (5, 1)]),
    }
    report_dfs = {
        name: create_literal_df(
            spark,
            valid_rows if sound else invalid_rows,
            columns.replace(" ", " int, ") + " int",
        )
        for name, (columns, valid_rows, invalid_rows) in reports.items()
    }
    expected_values = (
        [0, 0.4, 1, 3, 100, 20, 1, 0] if sound else [-1, 0.5, 0, 4, 99, 0, 0.5, -1]
    )
    assert [row[1:] for row in rows(checks.report_checks(report_dfs))] == [
        (x, sound) for x in expected_values
    ]


def test_cluster_and_cohort_checks_can_fail(spark):
    cluster_rows = [
        (3, "power_users"),
        (1, None),
        (1, "other"),
        (1, "power_users"),
        (0, "power_users"),
    ]
    retention_rows = [
        (day("01-06"), 0, 90.0),
        (day("01-13"), 0, 89.99),
        (day("01-20"), 1, 100.0),
    ]
    retention_df = create_literal_df(
        spark, retention_rows, "cohort_week date, week_offset int, retention_pct double"
    )
    segments_df = create_literal_df(
        spark, cluster_rows, "n_users bigint, segment string"
    )
    reports = {"engagement_segmentation": segments_df, "retention_weekly": retention_df}
    assert_same_rows(
        rows(
            checks.cluster_cohort_checks(
                reports, spark.range(7), retention_df.select("cohort_week")
            )
        ),
        [
            ("clustered_users", None, 6.0, False),
            ("filled_clusters", None, 4.0, False),
            ("invalid_names", None, 2.0, False),
            ("week0_retention", day("01-06"), 90.0, True),
            ("week0_retention", day("01-13"), 89.99, False),
            ("week0_retention", day("01-20"), 0.0, False),
        ],
    )


def test_survival_censors_users_seen_in_last_28_days(run):
    last_seen = ["01-01", "01-07", "02-01", "02-02", "03-01"]
    events = [(n, VIEW, event_date) for n, event_date in enumerate(last_seen)]
    assert_same_rows(
        run("retention_survival", events, [(n,) for n in range(6)]),
        [
            (None, 0, 5, 2, 0, 0.4, 0.6),
            (None, 4, 3, 1, 1, 1 / 3, 0.4),
            (None, 8, 1, 0, 1, 0.0, 0.4),
        ],
    )


def test_retention_fit_recovers_exact_power_law(run):
    active_counts = {"01-13": 6, "01-20": 3, "02-02": 2}
    events = [
        (n, VIEW, event_date)
        for event_date, count in active_counts.items()
        for n in range(count)
    ]
    log_rates = [math.log(rate) for rate in (1 / 2, 1 / 4, 1 / 6)]
    total_sum_of_squares = sum(x * x for x in log_rates) - sum(log_rates) ** 2 / 3
    exponential_fit = (
        3 / 48 ** (1 / 3),
        -math.log(3) / 2,
        math.log(3) ** 2 / 2 / total_sum_of_squares,
    )
    assert_same_rows(
        run("retention_power_law_fit", events, [(n, "01-06") for n in range(12)]),
        [(None, 3, 0.5, -1.0, 1.0, *exponential_fit)],
    )


def test_cohort_revenue_includes_week_without_purchases(run):
    purchases = [
        (1, "01-05", 900),
        (1, "01-06", 300),
        (1, "01-12", 100),
        (2, "01-20", -100),
    ]
    events = [
        (n, PURCHASE, event_date, None, cents) for n, event_date, cents in purchases
    ]
    expected_weeks = [(0, 2, 1, 400, 2.0), (1, 2, 0, 0, 2.0), (2, 2, 1, -100, 1.5)]
    assert_same_rows(
        run("cohort_revenue_curve", events, [(1, "01-08"), (2, "01-12")]),
        [(day("01-06"), *week) for week in expected_weeks],
    )


def test_growth_accounting_with_missing_week(run):
    users_by_week = {"01-06": (1, 2), "01-13": (1, 3, 4), "01-27": (1, 5)}
    assert_same_rows(
        run(
            "growth_accounting",
            [(n, VIEW, week) for week in users_by_week for n in users_by_week[week]],
        ),
        [
            (day("01-06"), 2, 2, 0, 0, 0, None),
            (day("01-13"), 3, 2, 1, 0, 1, 2.0),
            (day("01-27"), 2, 1, 0, 1, 0, None),
        ],
    )


def test_acquisition_steps_are_nested(run):
    events = [
        (n, PURCHASE, f"01-{d}") for n in (1, 2, 5) for d in range(10, 30 - (n == 2))
    ]
    events += [(3, PURCHASE, "01-10"), (4, VIEW, "01-10")]
    assert_same_rows(
        run("acquisition_funnel", events, [(1,), (2,), (3, "01-11"), (4,)]),
        [
            (1, "visit", 5, 100.0, None),
            (2, "signup", 4, 80.0, 20.0),
            (3, "activate", 2, 40.0, 50.0),
            (4, "habitual", 1, 20.0, 50.0),
        ],
    )


def test_funnel_stage_trend_with_missing_week(run):
    visits = [("01-06", 4), ("01-07", 2), ("01-13", 1), ("01-27", 4)]
    events = [
        step for n, visit in enumerate(visits) for step in make_funnel_events(n, *visit)
    ]
    assert_same_rows(
        run("funnel_stage_trend", events),
        [
            (day("01-06"), 2, 2, 1, 1, 1.0, 0.5, 1.0, 0.5, None),
            (day("01-13"), 1, 0, 0, 0, 0.0, None, None, 0.0, -0.5),
            (day("01-27"), 1, 1, 1, 1, 1.0, 1.0, 1.0, 1.0, None),
        ],
    )


def test_breakdown_distinguishes_null_value_from_subtotal(run):
    users = [(1, "01-01", "US", "mobile", "paid"), (2, "01-01", "US", None, "paid")]
    events = (
        make_funnel_events(1, "01-06", 4)
        + make_funnel_events(2, "01-06", 2)
        + make_funnel_events(3, "01-06", 4)
    )
    grouping_sets = {
        "": (None, None),
        ",country": ("US", None),
        ",channel": (None, "paid"),
    }
    grouping_sets[",country,channel"] = ("US", "paid")
    expected = []
    for suffix, values in grouping_sets.items():
        expected.append((suffix[1:] or "total", None, *values, 2, 2, 1, 1))
        expected.append((f"device{suffix}", "mobile", *values, 1, 1, 1, 1))
        expected.append((f"device{suffix}", None, *values, 1, 1, 0, 0))
    assert_same_rows(run("funnel_breakdown_totals", events, users), expected)


def test_north_star_tree_at_week_boundaries(run):
    events = [(1, PURCHASE, "01-14 00:00"), (1, CART, "01-20"), (2, CART, "01-15")]
    events += [(3, PURCHASE, "01-15"), (4, VIEW, "01-15"), (2, VIEW, "01-13 23:59")]
    events += [(5, VIEW, "01-07 00:00"), (6, CART, "01-06 23:59")]
    assert_same_rows(
        run("north_star_tree", events, [(1, "01-14"), (2, "01-13")]),
        [
            ("this_week", 4, 1, 3, 2, 2, 50.0, 50.0),
            ("prev_week", 2, 1, 1, 0, 0, 0.0, None),
        ],
    )


def test_wpau_change_decomposes_into_audience_and_conversion(run):
    events = [(1, PURCHASE, "01-06"), (2, VIEW, "01-06"), (4, VIEW, "01-13")]
    events += [(n, PURCHASE, "01-13") for n in (1, 2, 3)]
    assert_same_rows(
        run("wpau_driver_attribution", events),
        [
            (day("01-06"), 2, 1, 0.5, None, None, None),
            (day("01-13"), 4, 3, 0.75, 2, 1.25, 0.75),
        ],
    )


def test_weekday_seasonality_indices(run):
    events = [(1, PURCHASE, "01-06", None, 600), (1, VIEW, "01-07")]
    events += [(n, VIEW, "01-13") for n in range(4)]
    assert_same_rows(
        run("weekday_seasonality", events),
        [
            ("dau", 1, 2, 2.5, 1.25),
            ("dau", 2, 1, 1.0, 0.5),
            ("active_buyers", 1, 2, 0.5, 1.5),
            ("active_buyers", 2, 1, 0.0, 0.0),
            ("revenue", 1, 2, 3.0, 1.5),
            ("revenue", 2, 1, 0.0, 0.0),
            ("aov", 1, 1, 6.0, 1.0),
            ("wpau", 1, 2, 0.5, 0.75),
            ("wpau", 2, 1, 1.0, 1.5),
        ],
    )


def test_rfm_segment_migration(run):
    purchases = [
        (1, "01-01", 500),
        (2, "02-01", 100),
        (1, "03-01", 100),
        (3, "02-15", 50),
    ]
    assert_same_rows(
        run(
            "rfm_segment_migration",
            [
                (n, PURCHASE, event_date, None, cents)
                for n, event_date, cents in purchases
            ],
        ),
        [("412", "533", 1), ("521", "312", 1), (None, "421", 1)],
    )


def test_rfm_tenure_trajectory_covers_all_trends(run):
    purchase_dates = {
        1: ["01-22", "03-01"],
        2: ["01-31", "02-28"],
        3: ["02-01"],
        4: ["02-02"],
    }
    events = [
        (n, PURCHASE, event_date)
        for n in purchase_dates
        for event_date in purchase_dates[n]
    ]
    assert_same_rows(
        run("rfm_tenure_trajectory", events, [(1, "01-01"), (2, None)]),
        [
            (1, 59, 4, 0, 10, "improving"),
            (2, 29, 3, 1, 1, "steady"),
            (3, 28, 2, 28, 0, "worsening"),
            (4, 27, 1, 27, None, "new"),
        ],
    )


def test_reengagement_audience_suggests_viewed_unpurchased_product(run):
    events = [(n, PURCHASE, f"01-{16 - n}", 7, 100 * n) for n in range(1, 6)]
    events += [(5, VIEW, "01-13", 7), (5, VIEW, "01-12", 9), (5, VIEW, "01-12", 8)]
    assert_same_rows(
        run(
            "reengagement_audience", events, [(3,), (4,), (5, "01-01", "US", "mobile")]
        ),
        [(4, None, None, 3, 400, 3, None), (5, "US", "mobile", 4, 500, 2, 8)],
    )

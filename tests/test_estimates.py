"""Check sketch and bootstrap estimates against brute-force results, within their error bounds."""

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from eventlens.operators import bootstrap, sketches
from eventlens.queries import funnel, north_star, retention, value
from eventlens.queries.inputs import read_events
from eventlens.queries.shared_sql import LOG_CTE, STAGES_CTE
from tests.support import assert_same_rows, events, rows, sql

DATASETS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_active_user_estimates_are_within_tolerance(spark, datasets, dataset):
    exact = sql(
        datasets[dataset],
        f"""WITH {LOG_CTE}
        SELECT d, count(DISTINCT user_id) FILTER (day = d),
               count(DISTINCT user_id) FILTER (day > d - 7), count(DISTINCT user_id),
               count(DISTINCT user_id) FILTER (day > d - 7 AND bought)
        FROM (SELECT DISTINCT day AS d FROM log) JOIN log ON day BETWEEN d - 27 AND d
        GROUP BY d ORDER BY d""",
    ).fetchall()
    actual = sorted(rows(north_star.active_users_approx(spark, datasets[dataset])))
    assert [row[0] for row in actual] == [row[0] for row in exact]
    for estimates, counts in zip(actual, exact):
        assert estimates[1:] == pytest.approx(counts[1:], rel=0.03)


@pytest.mark.parametrize("dataset", DATASETS)
def test_weekly_returns_are_exact_below_sketch_capacity(spark, datasets, dataset):
    users_by_week = defaultdict(set)
    for user, week in sql(datasets[dataset], retention.WEEKLY_ACTIVITY_SQL).fetchall():
        users_by_week[week].add(user)
    expected = [
        (
            week,
            offset,
            len(base),
            len(base & later),
            100 * len(base & later) / len(base),
        )
        for week, base in users_by_week.items()
        for offset in range(1, 12)
        if (later := users_by_week.get(week + timedelta(weeks=offset)))
    ]
    assert_same_rows(
        retention.weekly_return_approx(spark, datasets[dataset]).collect(), expected
    )


def test_sketch_size_and_error_are_bounded_at_high_cardinality(spark):
    # 300,000 users in each of two weeks, with an overlap of 100,000.
    events_df = spark.range(600_000).selectExpr(
        "id - 100000 * (id div 300000) AS user_id",
        "'search' AS event_name",
        "TIMESTAMP_NTZ '2025-01-12' + make_dt_interval(int(id div 300000)) AS event_time",
    )
    daily = sketches.build_daily_hll_sketches(events_df)
    weekly = sketches.build_weekly_theta_sketches(events_df)
    assert daily.agg(F.max(length("users"))).first()[0] < 17_000
    assert weekly.agg(F.max(length("users"))).first()[0] < 270_000
    latest_row = max(rows(sketches.active_users_approx(daily)))
    assert latest_row[1:] == pytest.approx((300_000, 500_000, 500_000, 0), rel=0.03)
    (overlap,) = rows(sketches.weekly_return_approx(weekly))
    assert overlap[2:4] == pytest.approx((300_000, 100_000), rel=0.03)


@pytest.mark.parametrize("dataset", DATASETS)
def test_approximate_rfm_scores_match_percentile_ranks(spark, datasets, dataset):
    actual = value.rfm_scores_approx(spark, datasets[dataset]).toPandas()
    exact = sql(datasets[dataset], value.RFM_BASE_SQL).fetchall()
    assert_same_rows(actual.iloc[:, :4].itertuples(index=False), exact)
    metrics = {
        "r": -actual.recency_days,
        "f": actual.frequency,
        "m": actual.monetary_cents,
    }
    for prefix, metric in metrics.items():
        pct_rank, score = (metric.rank(method="min") - 1) / len(actual), actual[
            f"{prefix}_score"
        ]
        low, high = (
            1 + np.floor(5 * (pct_rank + error)).clip(0, 4) for error in (-0.001, 0.001)
        )
        assert score.between(low, high).all()
        assert score.groupby(metric).nunique().max() == 1


@pytest.mark.parametrize("dataset", DATASETS)
def test_funnel_time_percentiles_are_observed_values_within_rank_error(
    spark, datasets, dataset
):
    durations = defaultdict(list)
    stages_sql = f"WITH {STAGES_CTE} SELECT device, s.* FROM stages s JOIN shop_users USING (user_id)"
    for device, _, *times in sql(datasets[dataset], stages_sql).fetchall():
        for step, start, end in zip(
            ["add_to_cart", "checkout", "purchase"], times, times[1:]
        ):
            if start and end and end > start:
                durations[device, step].append((end - start).total_seconds())

    actual = rows(funnel.funnel_time_percentiles(spark, datasets[dataset]))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(durations[key]) for key in durations
    }
    for device, step, _, *percentiles in actual:
        sample = np.array(durations[device, step])
        for fraction, estimate in zip([0.5, 0.9, 0.99], percentiles):
            assert estimate in sample
            assert (
                (sample < estimate).mean() - 0.001
                <= fraction
                <= (sample <= estimate).mean() + 0.001
            )


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_funnel_intervals_match_user_level_bootstrap(spark, datasets, dataset):
    outcomes = defaultdict(list)
    outcomes_sql = f"""WITH {STAGES_CTE} SELECT device, cart, cart AND till, cart AND till AND sale
        FROM passed JOIN shop_users USING (user_id) ORDER BY user_id"""
    for device, *reached in sql(datasets[dataset], outcomes_sql).fetchall():
        for step, outcome in zip(["add_to_cart", "checkout", "purchase"], reached):
            outcomes[device, step].append(outcome)

    actual = rows(funnel.funnel_bootstrap_intervals(spark, datasets[dataset]))
    assert {row[:2] for row in actual} == set(outcomes)
    for device, step, n, rate, *bounds in actual:
        sample = outcomes[device, step]
        rates = (
            np.random.default_rng(0).choice(sample, (4000, len(sample))).mean(axis=1)
        )
        assert (n, rate) == (len(sample), np.mean(sample))
        expected = np.quantile(rates, [0.025, 0.975])
        assert bounds == pytest.approx(expected, abs=0.3 * rates.std() + 1 / n)
    assert_same_rows(
        funnel.funnel_bootstrap_intervals(spark, datasets[dataset]).collect(), actual
    )


@pytest.mark.parametrize("dataset", DATASETS)
def test_revenue_share_intervals_match_naive_bootstrap(spark, datasets, dataset):
    spend = sql(datasets[dataset], value.REVENUE_DECILES_SQL).df().revenue_cents
    spend = np.sort(spend[spend > 0])
    resampled = np.sort(
        np.random.default_rng(0).choice(spend, (5000, len(spend))), axis=1
    )

    actual = sorted(rows(value.revenue_share_bootstrap(spark, datasets[dataset])))
    assert [row[0] for row in actual] == [10, 30, 50]
    for top_pct, share, low, high in actual:
        top_n = math.ceil(len(spend) * top_pct / 100)
        shares = resampled[:, -top_n:].sum(axis=1) / resampled.sum(axis=1)
        assert share == pytest.approx(spend[-top_n:].sum() / spend.sum())
        assert 0.01 < (shares < low).mean() < 0.045
        assert 0.01 < (shares > high).mean() < 0.045
    repartitioned_df = read_events(spark, datasets[dataset]).repartition(5)
    assert_same_rows(
        bootstrap.revenue_share_bootstrap(repartitioned_df).collect(), actual
    )


def test_equal_spend_gives_zero_width_intervals(spark):
    purchases = [(user, "purchase", "01-01", None, 700) for user in range(15)]
    events_df = events(
        spark,
        *purchases,
        (20, "purchase", "01-01", None, -5),
        (21, "purchase", "01-01"),
    )
    expected = [(pct, *[top_n / 15] * 3) for pct, top_n in [(10, 2), (30, 5), (50, 8)]]
    assert_same_rows(bootstrap.revenue_share_bootstrap(events_df).collect(), expected)

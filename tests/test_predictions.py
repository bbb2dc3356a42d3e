"""Test churn, lifetime value and propensity models against holdout data and reference formulas."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from eventlens.functions.dates import moment
from eventlens.models import churn, lifetime_value
from eventlens.models.propensity import mobile_propensity_effect
from eventlens.models.vectors import distinct_vectors
from eventlens.operators.events import get_latest_event_time
from eventlens.queries import causal, engagement, value
from eventlens.queries.inputs import read_events, read_users
from eventlens.queries.shared_sql import LOG_CTE, STAGES_CTE
from eventlens.sources.tables import read_table, create_literal_df
from tests.support import assert_same_rows, events, rows, sql, users


def area_under_curve(scores, labels):
    ranks = scores.rank()[labels]
    n_positives = labels.sum()
    return (ranks.mean() - (n_positives + 1) / 2) / (len(scores) - n_positives)


def test_churn_model_beats_active_days_baseline_on_holdout(spark, datasets, tmp_path):
    data_dir = datasets["sf0.01"]
    predictions = engagement.churn_prediction(spark, data_dir, str(tmp_path))
    result = predictions.orderBy("user_id").toPandas()
    expected = sql(
        data_dir,
        f"""WITH {LOG_CTE}
        SELECT user_id, max(event_time) <= cutoff AS churned,
               count(DISTINCT day) FILTER (event_time <= cutoff) AS dates
        FROM (SELECT *, (SELECT now - INTERVAL 28 DAYS FROM latest) AS cutoff FROM log)
        WHERE event_time > cutoff - INTERVAL 28 DAYS
        GROUP BY user_id, cutoff HAVING dates > 0 ORDER BY user_id""",
    ).df()

    assert result[["user_id", "churned"]].equals(expected[["user_id", "churned"]])
    baseline_auc = area_under_curve(-expected.dates, expected.churned)
    assert (
        area_under_curve(result.churn_probability, expected.churned)
        > baseline_auc + 0.03
    )
    assert result.churn_probability.mean() == pytest.approx(
        expected.churned.mean(), abs=0.06
    )
    assert set(result.cluster.dropna()) == {0, 1, 2, 3}
    report = read_table(spark, f"{tmp_path}/churn_by_cluster").toPandas()
    assert (report.n_users * report.actual_churn).sum() == pytest.approx(
        expected.churned.sum()
    )


def test_churn_scores_ignore_events_after_cutoff(spark, datasets):
    events_df = read_events(spark, datasets["odd"])
    users_df = read_users(spark, datasets["odd"])
    latest = get_latest_event_time(events_df)
    event_time = col("event_time")
    filtered_df = events_df.where(
        (event_time <= moment(latest - timedelta(days=28)))
        | (event_time == moment(latest))
    )
    full_scores, filtered_scores = (
        churn.churn_prediction(df, users_df).drop("churned")
        for df in (events_df, filtered_df)
    )
    assert_same_rows(full_scores.collect(), filtered_scores.collect())


def test_churn_without_history_ranks_by_active_days(spark):
    events_df = events(
        spark,
        (1, "search", "01-01"),
        (2, None, "01-01"),
        (2, "", "01-02"),
        (2, "search", "01-30"),
    )
    result = churn.churn_prediction(events_df, users(spark))
    assert_same_rows(
        result.collect(), [(1, None, 1 / 2, True), (2, None, 1 / 3, False)]
    )


def reference_log_likelihood(parameters, histories):
    r, alpha, a, b = parameters
    x, span, age = histories.T
    lgamma = np.vectorize(math.lgamma)
    common_term = lgamma(r + x) - lgamma(r) + r * np.log(alpha)
    common_term += lgamma(a + b) + lgamma(b + x) - lgamma(b) - lgamma(a + b + x)
    dropout_term = np.log(a / (b + np.maximum(x - 1, 0))) - (r + x) * np.log(
        alpha + span
    )
    active_term = -(r + x) * np.log(alpha + age)
    return np.mean(
        common_term + np.logaddexp(active_term, np.where(x > 0, dropout_term, -np.inf))
    )


def best_likelihood_by_random_search(histories):
    rng = np.random.default_rng(1)
    best_score = -np.inf
    mean, covariance = np.zeros(4), 9 * np.eye(4)
    for _ in range(40):
        points = rng.multivariate_normal(mean, covariance, 60).clip(-12, 12)
        scores = np.array(
            [reference_log_likelihood(np.exp(point), histories) for point in points]
        )
        elite = points[scores.argsort()[-12:]]
        best_score = max(best_score, scores.max())
        mean, covariance = elite.mean(axis=0), (elite - mean).T @ (elite - mean) / len(
            elite
        )
    return best_score


def reference_forecast(parameters, x, span, age, horizon=90):
    r, alpha, a, b = parameters
    z = horizon / (alpha + age + horizon)
    term = 1.0
    hypergeometric = 1.0
    for j in range(5000):
        term *= (r + x + j) * (b + x + j) / (a + b + x - 1 + j) / (j + 1) * z
        hypergeometric += term
    p_alive = 1 / (
        1 + (x > 0) * a / (b + x - 1) * ((alpha + age) / (alpha + span)) ** (r + x)
    )
    return p_alive, p_alive * (a + b + x - 1) / (a - 1) * (
        1 - (1 - z) ** (r + x) * hypergeometric
    )


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "odd"])
def test_lifetime_value_fits_all_purchase_histories(spark, datasets, dataset):
    result = (
        value.lifetime_value_forecast(spark, datasets[dataset])
        .orderBy("user_id")
        .collect()
    )
    expected = sql(
        datasets[dataset],
        f"""WITH {LOG_CTE}
        SELECT user_id, count(DISTINCT day) - 1, max(day) - min(day),
               (SELECT today FROM latest) - min(day), sum(cents) / count(DISTINCT day)
        FROM log WHERE bought GROUP BY user_id ORDER BY user_id""",
    ).fetchall()
    histories = np.array([row[1:4] for row in expected], dtype=float)
    (parameters,) = {row[4:8] for row in result}

    assert [row[:4] for row in result] == [row[:4] for row in expected]
    best_likelihood = best_likelihood_by_random_search(histories)
    assert reference_log_likelihood(parameters, histories) >= best_likelihood - 1e-4
    for row, (*_, mean_cents) in zip(result, expected):
        assert row.expected_value_cents == pytest.approx(
            row.expected_transactions * mean_cents
        )


def test_forecasts_match_closed_form(spark, datasets):
    for row in value.lifetime_value_forecast(spark, datasets["sf0.01"]).collect():
        expected = reference_forecast(row[4:8], *row[1:4])
        assert (row.p_alive, row.expected_transactions) == pytest.approx(
            expected, abs=1e-8
        )


def test_forecast_is_close_to_holdout_actuals(spark, datasets):
    result = value.lifetime_value_backtest(spark, datasets["sf0.01"])
    expected_sql = f"""WITH {LOG_CTE},
        purchasers AS (
            SELECT count(DISTINCT day) FILTER (known) - 1 AS repeats,
                   count(DISTINCT day) FILTER (NOT known) AS later,
                   coalesce(sum(cents) FILTER (NOT known), 0) AS spent
            FROM (SELECT *, day <= (SELECT today - 28 FROM latest) AS known FROM log WHERE bought)
            GROUP BY user_id HAVING repeats >= 0
        )
        SELECT least(repeats, 7), count(*), sum(later), sum(spent) FROM purchasers GROUP BY 1"""
    actual = result.drop("expected_transactions", "expected_value_cents")
    assert_same_rows(actual.collect(), sql(datasets["sf0.01"], expected_sql).fetchall())
    totals = result.toPandas().sum()
    assert totals.expected_transactions == pytest.approx(
        totals.actual_transactions, rel=0.15
    )
    assert totals.expected_value_cents == pytest.approx(
        totals.actual_value_cents, rel=0.15
    )


@pytest.mark.parametrize(
    "histories",
    [
        [(0, 0, 0)],
        [(0, 0, 40), (0, 0, 3), (0, 0, 0)],
        [(99, 99, 99)] * 3,
        [(1, 1, 300), (1, 2, 250), (0, 0, 0)],
        [(900, 2000, 9000), (0, 0, 20_000), (0, 0, 0), (2, 5, 5)],
    ],
)
def test_fit_handles_optimum_at_zero_or_infinity(spark, histories):
    df = create_literal_df(
        spark, histories, "repeats bigint, span_days bigint, age_days bigint"
    )
    with distinct_vectors(df, lifetime_value.HISTORY_COLUMNS) as vectors:
        fitted = lifetime_value.fit_parameters(vectors)
    data = np.array(histories, dtype=float)
    assert (
        reference_log_likelihood(fitted, data)
        >= best_likelihood_by_random_search(data) - 1e-4
    )
    for repeats, _, age in histories:
        assert (
            0
            <= lifetime_value.expected_transactions_if_active(fitted, repeats, age, 90)
            < 1000
        )


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "odd"])
def test_propensity_weights_match_per_user_newton_fit(spark, datasets, dataset):
    subjects = sql(
        datasets[dataset],
        f"""WITH {STAGES_CTE}
        SELECT device, cart, country, channel, strftime(signup_date, '%Y-%m') AS month
        FROM passed JOIN shop_users USING (user_id) WHERE device IN ('mobile', 'desktop')""",
    ).df()
    design = pd.get_dummies(subjects.iloc[:, 2:], dummy_na=True).to_numpy(float)
    is_mobile = (subjects.device == "mobile").to_numpy()
    coefs = np.zeros(design.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-design @ coefs))
        coefs += (
            np.linalg.pinv((design.T * p * (1 - p)) @ design, 1e-12)
            @ design.T
            @ (is_mobile - p)
        )
    subjects["weight"] = abs(is_mobile - p)

    result = causal.mobile_propensity_effect(spark, datasets[dataset]).collect()
    assert {row.device for row in result} == {"mobile", "desktop"}
    for device, *metrics in result:
        group = subjects[subjects.device == device]
        adjusted_rate = np.average(group.cart, weights=group.weight)
        expected = [len(group), group.cart.mean(), group.weight.sum(), adjusted_rate]
        assert metrics == pytest.approx(expected, rel=5e-4)


@pytest.mark.parametrize("second_device", ["desktop", "mobile"])
def test_propensity_adjusted_rate_is_null_without_overlap(spark, second_device):
    events_df = events(
        spark, (1, "view_product", "01-06"), (2, "view_product", "01-06")
    )
    users_df = users(
        spark, (1, "01-01", "CA", "mobile"), (2, "01-01", "FR", second_device)
    )
    result = mobile_propensity_effect(events_df, users_df)
    assert set(rows(result.select("cart_rate", "adjusted_cart_rate"))) == {(0.0, None)}


def test_propensity_weights_converge_with_many_perfectly_separated_users(spark):
    users_df = spark.range(1_000_000).selectExpr(
        "id AS user_id",
        "TIMESTAMP_NTZ '2025-01-01' AS signup_date",
        "if(id IN (0, 11), 'shared', string(id % 12)) AS country",
        "if(id % 12 < 5, 'mobile', 'desktop') AS device",
        "'paid' AS channel",
    )
    events_df = users_df.selectExpr(
        "user_id", "'view_product' event_name", "signup_date event_time"
    )
    weights = [
        row.weight_sum
        for row in mobile_propensity_effect(events_df, users_df).collect()
    ]
    assert weights == pytest.approx([0.5, 0.5], rel=1e-3)

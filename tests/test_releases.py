"""Test segmentation releases, the churn target audience and report history."""

import itertools
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from eventlens.catalogue import QUERIES, plain_sql
from eventlens.cli import main
from eventlens.models.matching import max_weight_matching
from eventlens.operators.engagement import FEATURES, engagement_features
from eventlens.plans import history as history_module
from eventlens.plans.history import ReportHistory, get_past_month_ends
from eventlens.plans.releases import get_latest_release
from eventlens.queries.inputs import read_events, read_users
from eventlens.sources.tables import read_table
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import assert_same_rows, get_file_mtimes, rows, sql


def test_max_weight_matching_equals_brute_force():
    rng = np.random.default_rng(0)
    for size in rng.integers(1, 7, 200):
        weights = rng.integers(0, rng.choice([2, 50]), (size, size))
        columns = max_weight_matching(weights)
        best = max(
            weights[range(size), perm].sum()
            for perm in itertools.permutations(range(size))
        )
        assert (
            sorted(columns) == list(range(size))
            and weights[range(size), columns].sum() == best
        )


def test_refit_preserves_cluster_ids_for_as_many_users_as_possible(
    spark, datasets, tmp_path
):
    data_dir = datasets["sf0.01"]
    output_dir = str(tmp_path)
    transitions = QUERIES["segmentation_refit"](spark, data_dir, output_dir).toPandas()
    matched = transitions.dropna()
    overlap = np.zeros((5, 5), int)
    np.add.at(
        overlap, (matched.cluster.astype(int), matched.previous_cluster.astype(int)), 1
    )
    perms = itertools.permutations(range(5))
    assert overlap.trace() == max(overlap[range(5), perm].sum() for perm in perms)
    assert transitions.cluster.count() == len(
        sql(data_dir, plain_sql("engagement_features")).df()
    )
    assert (
        transitions.cluster.isna().any() and transitions.previous_segment.isna().any()
    )
    release = get_latest_release(spark, output_dir)
    sizes = transitions.cluster.value_counts().to_dict()
    for table in (release.model, release.profiles):
        assert dict(rows(table.select("cluster", "n_users"))) == sizes

    mtimes_before = get_file_mtimes(output_dir)
    options = ["--k", "3", "--seed", "0", "--as-of", "2024-02-01T12:00"]
    options += ["--input", data_dir, "--output", output_dir]
    assert main(["run", "segmentation_release", *options]) == 0
    third_release = get_latest_release(spark, output_dir)
    as_of = datetime(2024, 2, 1, 12)
    assert rows(third_release.parameters) == [(3, 0, as_of)]
    assert mtimes_before.items() <= get_file_mtimes(output_dir).items()
    assert {row.cluster for row in third_release.profiles.collect()} == {0, 1, 2}
    as_of_events = read_events(spark, data_dir).where(
        "event_time <= '2024-02-01 12:00:00'"
    )
    features = third_release.assignments.select("user_id", *FEATURES)
    assert_same_rows(rows(features), rows(engagement_features(as_of_events)))


def test_audience_is_highest_churn_cluster_with_returning_users(
    spark, datasets, tmp_path
):
    data_dir = datasets["sf0.01"]
    result = QUERIES["churn_target_audience"](spark, data_dir, str(tmp_path)).toPandas()
    events = sql(
        data_dir, "FROM shop_events WHERE user_id NOTNULL AND event_time NOTNULL"
    ).df()
    age = events.event_time.max() - events.event_time
    events["date"], events["views"] = (
        events.event_time.dt.date,
        events.event_name == "view_product",
    )
    events["orders"] = events.event_name == "purchase"
    events["cents"] = events.revenue_cents.fillna(0) * events.orders

    def compute_features(min_age_days, max_age_days):
        by_user = events[
            age.between(timedelta(min_age_days), timedelta(max_age_days))
        ].groupby("user_id")
        features = by_user.agg(
            {"views": "sum", "date": "nunique", "orders": "sum", "cents": "sum"}
        )
        return features[features.views > 0].astype(float)

    current = compute_features(0, 28)
    past = compute_features(56, 84)
    centroids = current.groupby(result.set_index("user_id").cluster).mean().to_numpy()
    scaled_diffs = (past.to_numpy()[:, None] - centroids) / current.std(
        ddof=0
    ).to_numpy()
    nearest = (scaled_diffs**2).sum(axis=2).argmin(axis=1)
    after_cutoff = age < timedelta(56)
    churned = ~past.index.isin(events.user_id[after_cutoff & (age >= timedelta(28))])
    returned = past.index.isin(events.user_id[after_cutoff])
    rates = {}
    for cluster, members in result.groupby("cluster"):
        outcomes = churned[nearest == cluster], returned[churned & (nearest == cluster)]
        rates[cluster] = [x.mean() if len(x) else np.nan for x in outcomes]
        assert np.allclose(
            members[["churn_rate", "return_rate"]], rates[cluster], equal_nan=True
        )

    target = max(
        (cluster for cluster in rates if rates[cluster][1] > 0),
        key=lambda c: rates[c][0],
    )
    is_registered = result.user_id.isin(sql(data_dir, "FROM shop_users").df().user_id)
    assert result.arm.notna().equals(is_registered & (result.cluster == target))
    n_control, n_treatment = result.arm.value_counts()[["control", "treatment"]]
    assert abs(n_control - n_treatment) <= 4 * (n_control + n_treatment) ** 0.5
    assert (
        read_table(spark, f"{tmp_path}/experiment_arms").count()
        == n_control + n_treatment
    )
    risks = read_table(spark, f"{tmp_path}/cluster_risks")
    assert risks.where("is_target").first().cluster == target


def test_history_matches_reports_on_truncated_input(
    spark, datasets, tmp_path, monkeypatch
):
    month_end = date(2024, 1, 31)
    cutoff = datetime(2024, 2, 1)
    tables = generate_edge_case_tables(seed=1)
    tables["shop_events"] = [
        row for row in tables["shop_events"] if row[2] and row[2] < cutoff
    ]
    tables["shop_users"] = [
        row for row in tables["shop_users"] if not row[1] or row[1] < cutoff
    ]
    truncated_dir = write_tables(tmp_path, tables)
    report_names = ("funnel_retention_report", "segmentation_report")
    expected = [
        (month_end, *row)
        for name in report_names
        for row in sql(truncated_dir, plain_sql(name)).fetchall()
    ]
    for period, period_date, *values in sql(
        truncated_dir, plain_sql("north_star_report")
    ).fetchall():
        for metric, value in zip(("wau", "wpau", "purchase_conversion_pct"), values):
            metric_value = None if value is None else float(value)
            expected.append(
                (
                    month_end,
                    "north_star",
                    f"{period}/{period_date}",
                    metric,
                    metric_value,
                )
            )

    events = read_events(spark, datasets["odd"])
    users = read_users(spark, datasets["odd"])
    assert get_past_month_ends(events)[-3:] == [
        month_end,
        date(2024, 2, 29),
        date(2024, 3, 31),
    ]
    history = ReportHistory(spark, f"{tmp_path}/history")
    history.fill(events, users, [month_end])
    mtimes_before = get_file_mtimes(history.folder)
    history.fill(events, users, [month_end, month_end])
    assert get_file_mtimes(history.folder) == mtimes_before

    # Simulate a failure after the first report of an attempt has been written.
    partial_reports = {"rfm_top": lambda: users.limit(0)}
    monkeypatch.setattr(history_module, "all_reports", lambda *_: partial_reports)
    with pytest.raises(KeyError):
        history.fill(events, users, [month_end, date(2024, 2, 29)], redo=True)
    assert (
        history.finished_dates() == [month_end]
        and history.report(month_end, "rfm_top").count() > 0
    )
    assert_same_rows(rows(history.read()), expected)

"""Test k-means and Gaussian mixture segmentation against single-node reference implementations."""

import numpy as np
import pytest

from eventlens.models import kmeans, mixture, segments
from eventlens.models.mixture import gaussian_mixture_segments
from eventlens.models.scaling import Scaling, standardize_features
from eventlens.models.vectors import ConvergenceError, distinct_vectors
from eventlens.operators.engagement import FEATURES
from eventlens.queries import engagement as queries
from eventlens.queries.value import RFM_NAMED_SEGMENTS_SQL
from eventlens.sources.tables import read_table, create_literal_df
from tests.support import assert_same_rows, rows, sql

DATASETS = ["sf0.001", "sf0.01", "odd"]


def make_features_df(spark, vectors):
    schema = ", ".join(f"{name} bigint" for name in ("user_id", *FEATURES))
    return create_literal_df(
        spark, [(user_id, *vector) for user_id, vector in enumerate(vectors)], schema
    )


def load_feature_matrix(data_dir):
    feature_rows = sql(
        data_dir, f"{queries.ENGAGEMENT_FEATURES_SQL} ORDER BY user_id"
    ).fetchall()
    return np.array([row[1:] for row in feature_rows], dtype=float)


def z_scores(x):
    return (x - x.mean(axis=0)) / np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), np.inf)


def squared_distances(points, targets):
    return ((points[:, None] - targets) ** 2).sum(axis=2)


def compute_centroids(z, labels):
    return np.array([z[labels == label].mean(axis=0) for label in np.unique(labels)])


def compute_inertia(z, labels):
    clusters = (z[labels == label] for label in np.unique(labels))
    return sum(members.var(axis=0).sum() * len(members) for members in clusters)


def reference_kmeans(z, k, starts=30):
    rng, fits = np.random.default_rng(5), []
    for _ in range(starts):
        centroids = z[[rng.integers(len(z))]]
        while len(centroids) < k:
            weights = squared_distances(z, centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, z[rng.choice(len(z), p=weights / weights.sum())]]
            )
        for _ in range(60):
            labels = squared_distances(z, centroids).argmin(axis=1)
            centroids = compute_centroids(z, labels)
        fits.append(labels)
    return min(fits, key=lambda labels: compute_inertia(z, labels))


def predict_with_stored_models(spark, path, key_column, x):
    """Return the nearest-centroid label of each row of ``x`` for each stored model."""
    centroids = {}
    for row in read_table(spark, path).orderBy("cluster").collect():
        centroids.setdefault(row[key_column], []).append(row.centre)
    scale = x.std(axis=0)
    return {
        key: squared_distances(x / scale, np.array(centroids[key]) / scale).argmin(
            axis=1
        )
        for key in centroids
    }


@pytest.mark.parametrize("dataset", DATASETS)
def test_kmeans_converges_and_matches_reference_inertia(
    spark, datasets, dataset, tmp_path
):
    result = queries.kmeans_segments(spark, datasets[dataset], str(tmp_path))
    assignments = result.orderBy("user_id").toPandas()
    x = load_feature_matrix(datasets[dataset])
    z = z_scores(x)
    labels = assignments.cluster.to_numpy()
    distances = squared_distances(z, compute_centroids(z, labels))

    assert np.array_equal(assignments[list(FEATURES)], x)
    assert set(labels) == {0, 1, 2, 3}
    assert np.allclose(
        assignments.squared_distance, distances[np.arange(len(z)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 1 - kmeans.TOLERANCE
    assert assignments.squared_distance.sum() <= 1.01 * compute_inertia(
        z, reference_kmeans(z, 4)
    )

    saved_model = kmeans.KMeansModel.load(spark, f"{tmp_path}/kmeans_model")
    assert np.array_equal(saved_model.labels(x), labels)
    assert np.allclose(saved_model.scaling.deviations, x.std(axis=0))
    assert saved_model.inertia == pytest.approx(compute_inertia(z, labels))


def test_kmeans_does_not_depend_on_partitioning(spark, datasets):
    features = queries.engagement_features(spark, datasets["sf0.01"])
    single_partition, multi_partition = (
        segments.kmeans_segments(features.repartition(n))[0] for n in (1, 13)
    )
    assert_same_rows(single_partition.collect(), multi_partition.collect())


def test_kmeans_recovers_separated_groups_and_single_outlier(spark):
    rng = np.random.default_rng(0)
    groups = [(2, 2, 0, 0), (60, 20, 0, 0), (30, 10, 12, 50_000)]
    vectors = [
        np.add(group, rng.integers(0, 2, 4)).tolist()
        for group in groups
        for _ in range(50)
    ]
    labelled, _ = segments.kmeans_segments(
        make_features_df(spark, [*vectors, (90_000, 29, 0, 9)])
    )
    labels = [row.cluster for row in labelled.orderBy("user_id").collect()]
    assert [len(set(labels[start : start + 50])) for start in (0, 50, 100)] == [1, 1, 1]
    assert len(set(labels[::50])) == 4
    assert labels[100] == 0


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_kmeans_with_at_most_k_distinct_vectors_assigns_one_cluster_each(
    spark, distinct
):
    features = make_features_df(spark, [(n + 1, 1, 0, 0) for n in range(distinct)] * 3)
    labelled, model = segments.kmeans_segments(features)
    assert {(row.cluster, row.squared_distance) for row in labelled.collect()} == {
        (cluster, 0.0) for cluster in range(distinct)
    }
    assert model.inertia == 0
    assert [row.k for row in segments.kmeans_choose_k(features)[0].collect()] == [
        *range(2, distinct + 1)
    ]
    assert segments.kmeans_stability(features)[0].collect() == []


def test_kmeans_finds_four_clusters_despite_extreme_outlier(spark):
    vectors = [(1, 1, 0, cents) for cents in (0, 1, 2, 3, 4, 10**12)]
    labelled, _ = segments.kmeans_segments(make_features_df(spark, vectors))
    assert {row.cluster for row in labelled.collect()} == {0, 1, 2, 3}


def test_kmeans_selects_best_of_ten_full_fits_on_large_input(spark):
    x = np.random.default_rng(0).lognormal(3, 1, (6000, 4)).round()
    features = make_features_df(spark, x.astype(int).tolist()).repartition(5)
    _, model = segments.kmeans_segments(features)
    with distinct_vectors(features, FEATURES) as vectors:
        assert vectors.frame.count() > 4096
        initial_centroids = kmeans.init_centres(
            vectors, model.scaling, 4, 10, 0, kmeans.MIXED_TRIES
        )

    z, inertias = z_scores(x), []
    for centroids in (initial_centroids - x.mean(axis=0)) / x.std(axis=0):
        n_reassigned, labels = len(z), None
        nearest = squared_distances(z, centroids).argmin(axis=1)
        while n_reassigned > kmeans.TOLERANCE * len(z):
            labels = nearest
            nearest = squared_distances(z, compute_centroids(z, nearest)).argmin(axis=1)
            n_reassigned = (labels != nearest).sum()
        inertias.append(compute_inertia(z, labels))
    assert max(inertias) > 1.01 * min(inertias)
    assert model.inertia == pytest.approx(min(inertias))


def test_kmeans_init_samples_by_user_count_then_squared_distance(spark):
    features = make_features_df(
        spark, [(0, 0, 0, 0)] * 8 + [(1, 0, 0, 0), (3, 0, 0, 0)]
    )
    with distinct_vectors(features, FEATURES) as vectors:
        initial_centroids = kmeans.init_centres(
            vectors, Scaling.fit(features, FEATURES), 2, 2000, 0
        )
    first, second = initial_centroids[:, :, 0].T
    assert (first == 0).mean() == pytest.approx(0.8, abs=0.03) and (
        first != second
    ).all()
    assert (second[first == 0] == 3).mean() == pytest.approx(0.9, abs=0.03)


def test_stability_detects_second_local_optimum(spark):
    # Two large groups and a few outliers: some initializations place a centroid on the outliers.
    vectors = [(0, 0, 0, 0)] * 500 + [(10, 0, 0, 0)] * 500 + [(90, 0, 0, 0)] * 2
    runs = segments.kmeans_stability(make_features_df(spark, vectors), k=2)[0].collect()
    assert max(run.inertia for run in runs) > 1.5 * min(run.inertia for run in runs)
    assert min(run.adjusted_rand for run in runs) < 0.1


@pytest.mark.parametrize(
    "module, fit",
    [(kmeans, segments.kmeans_segments), (mixture, gaussian_mixture_segments)],
)
def test_fit_raises_when_max_iterations_exceeded(spark, monkeypatch, module, fit):
    monkeypatch.setattr(module, "MAX_PASSES", 1)
    with pytest.raises(ConvergenceError):
        fit(make_features_df(spark, [(n * n, n % 7, 0, 0) for n in range(50)]))


def test_scaling_uses_population_stddev_and_zeroes_constant_features(spark):
    scaled, scaling = standardize_features(
        make_features_df(spark, [(1, 7, 0, -10), (3, 7, 0, 10)]), FEATURES
    )
    assert sorted(row[5:] for row in rows(scaled)) == [(-1, 0, 0, -1), (1, 0, 0, 1)]
    assert scaling == Scaling(FEATURES, (2, 7, 0, 0), (1, 0, 0, 10))
    assert Scaling.from_frame(scaling.to_frame(spark)) == scaling


@pytest.mark.parametrize("dataset", DATASETS)
def test_choose_k_matches_pairwise_silhouettes(spark, datasets, dataset, tmp_path):
    metrics = queries.kmeans_choose_k(spark, datasets[dataset], str(tmp_path)).collect()
    x = load_feature_matrix(datasets[dataset])
    z = z_scores(x)
    pairwise = squared_distances(z, z)
    labels_by_k = predict_with_stored_models(spark, f"{tmp_path}/centres_by_k", "k", x)

    def compute_silhouette(user, labels):
        same_cluster = labels == labels[user]
        if same_cluster.sum() == 1:
            return 0
        intra_dist = pairwise[user, same_cluster].sum() / (same_cluster.sum() - 1)
        inter_dist = min(
            pairwise[user, labels == other].mean()
            for other in np.unique(labels[~same_cluster])
        )
        return (inter_dist - intra_dist) / max(intra_dist, inter_dist)

    assert [row.k for row in metrics] == [2, 3, 4, 5, 6, 7, 8]
    for row in metrics:
        labels = labels_by_k[row.k]
        assert len(set(labels)) == row.k
        assert row.inertia == pytest.approx(compute_inertia(z, labels))
        assert row.inertia <= 1.03 * compute_inertia(z, reference_kmeans(z, row.k))
        assert row.silhouette == pytest.approx(
            np.mean([compute_silhouette(u, labels) for u in range(len(z))])
        )
        assert row.chosen == (row is max(metrics, key=lambda other: other.silhouette))


def test_stability_matches_pairwise_adjusted_rand_index(spark, datasets, tmp_path):
    runs = queries.kmeans_stability(spark, datasets["sf0.001"], str(tmp_path)).collect()
    x = load_feature_matrix(datasets["sf0.001"])
    labels = predict_with_stored_models(
        spark, f"{tmp_path}/centres_by_run", "run_no", x
    )
    same_cluster = {
        n: (ls[:, None] == ls)[np.triu_indices(len(x), 1)] for n, ls in labels.items()
    }
    best_run = min(runs, key=lambda run: run.inertia)

    assert [run.run_no for run in runs] == list(range(10))
    assert [run for run in runs if run.is_best] == [best_run]
    assert best_run.adjusted_rand == 1
    for run in runs:
        a = same_cluster[run.run_no]
        b = same_cluster[best_run.run_no]
        chance_rate = a.mean() * b.mean()
        expected_ari = ((a & b).mean() - chance_rate) / (
            (a.mean() + b.mean()) / 2 - chance_rate
        )
        assert run.adjusted_rand == pytest.approx(expected_ari)


def test_profile_rounds_half_to_even_and_rounds_revenue_twice(spark):
    features = make_features_df(spark, [(1, 3, 1, 100)] + [(0, 0, 0, 0)] * 7)
    profile = segments.profile_clusters(features.selectExpr("*", "0 AS cluster"))
    assert rows(profile) == [(0, 8, 0.12, 0.38, 0.12, 0.12)]


def test_cluster_names_use_first_matching_rule(spark):
    cases = [
        (20.0, 3.0, 90.0, "power_users"),
        (10.0, 2.0, 90.0, "power_users"),
        (2.0, 1.0, 30.0, "engaged_buyers"),
        (5.0, 0.99, 29.0, "active_browsers"),
        (4.99, 0.0, 0.0, "casual_visitors"),
    ]
    schema = "cluster int, active_days_28d double, purchase_count double, revenue_dollars double"
    profile = create_literal_df(
        spark, [(n, *case[:3]) for n, case in enumerate(cases)], schema
    )
    assert [row[1] for row in rows(segments.cluster_names(profile))] == [
        c[3] for c in cases
    ]


def test_segmentation_profiles_match_stored_clusters(spark, datasets, tmp_path):
    data_dir = datasets["sf0.01"]
    profiles = queries.engagement_segmentation(spark, data_dir, str(tmp_path))
    members = (
        read_table(spark, f"{tmp_path}/user_clusters").toPandas().groupby("cluster")
    )
    means = (
        members[list(FEATURES)]
        .mean()
        .round(2)
        .sort_values("revenue_cents", ascending=False)
    )
    means["revenue_cents"] = (means.revenue_cents / 100).round(2)
    means.insert(0, "n_users", members.size())

    assert rows(profiles.drop("segment")) == list(means.itertuples(name=None))
    assert rows(queries.cluster_profile(spark, data_dir)) == rows(
        profiles.drop("segment")
    )
    assert rows(queries.cluster_names(spark, data_dir)) == rows(profiles)


def test_overlap_counts_every_purchaser_with_a_recent_view(spark, datasets, tmp_path):
    data_dir = datasets["sf0.01"]
    overlap = queries.rfm_cluster_overlap(spark, data_dir, str(tmp_path))
    clusters = queries.kmeans_segments(spark, data_dir).toPandas()
    joined = sql(data_dir, RFM_NAMED_SEGMENTS_SQL).df().merge(clusters, on="user_id")
    sizes = joined.groupby("rfm_name").size()
    counts = joined.groupby(["rfm_name", "cluster"]).size().items()
    expected = [
        (name, int(cluster), n, 100 * n / sizes[name]) for (name, cluster), n in counts
    ]
    assert_same_rows(overlap.collect(), expected)
    assert read_table(spark, f"{tmp_path}/memberships").count() == len(joined)


def run_em_step(z, responsibilities):
    """Run one EM iteration and return the mean log-likelihood and updated responsibilities."""
    densities = []
    for weights in responsibilities.T[responsibilities.sum(axis=0) > 0]:
        diffs = z - np.average(z, axis=0, weights=weights)
        covariance = (diffs.T * weights) @ diffs / weights.sum() + 0.01 * np.eye(4)
        scale = weights.mean() / np.sqrt(np.linalg.det(2 * np.pi * covariance))
        densities.append(
            scale * np.exp(-(diffs @ np.linalg.inv(covariance) * diffs).sum(1) / 2)
        )
    totals = np.sum(densities, axis=0)
    return np.log(totals).mean(), np.transpose(densities / totals)


@pytest.mark.parametrize("dataset", DATASETS)
def test_mixture_likelihood_is_close_to_reference_fit(
    spark, datasets, dataset, tmp_path
):
    result = queries.gaussian_mixture_segments(spark, datasets[dataset], str(tmp_path))
    assignments = result.orderBy("user_id").collect()
    responsibilities = np.array([row.probabilities for row in assignments])
    z = z_scores(np.log1p(load_feature_matrix(datasets[dataset]).clip(0)))
    ref_responsibilities = np.eye(4)[reference_kmeans(z, 4, starts=5)]
    for _ in range(100):
        ref_likelihood, ref_responsibilities = run_em_step(z, ref_responsibilities)
    baseline, _ = run_em_step(z, np.ones((len(z), 1)))

    assert np.allclose(responsibilities.sum(axis=1), 1) and responsibilities.min() >= 0
    assert [row.component for row in assignments] == responsibilities.argmax(
        axis=1
    ).tolist()
    assert run_em_step(z, responsibilities)[0] - baseline >= 0.9 * (
        ref_likelihood - baseline
    )
    components = read_table(spark, f"{tmp_path}/mixture").orderBy("component").collect()
    assert np.allclose(
        [row.weight for row in components], responsibilities.mean(axis=0), atol=0.02
    )


def test_mixture_of_identical_users_still_has_four_components(spark):
    assignments, _ = gaussian_mixture_segments(
        make_features_df(spark, [(1, 1, 0, -5)] * 3)
    )
    assert (
        rows(assignments.select("component", "probabilities"))
        == [(0, [1, 0, 0, 0])] * 3
    )

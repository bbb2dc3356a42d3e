"""Engagement segments from k-means: fitting, naming and validating them."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, when

from eventlens.functions.ratios import cents_to_dollars, percent, round_half_even
from eventlens.models.kmeans import (
    KMeansModel,
    select_best_model,
    fit_best_models,
    fit_from_centres,
    init_centres,
    squared_distances,
)
from eventlens.models.scaling import Scaling
from eventlens.models.vectors import distinct_vectors
from eventlens.operators.engagement import FEATURES
from eventlens.session import materialize
from eventlens.sources.tables import create_literal_df

SEGMENT_NAMES = ("power_users", "engaged_buyers", "active_browsers", "casual_visitors")


def kmeans_segments(
    features: DataFrame,
    k: int = 4,
    seed: int = 0,
    restarts: int = 10,
    columns: Sequence[str] = FEATURES,
) -> tuple[DataFrame, KMeansModel]:
    """Cluster the standardized features, keeping the best of ``restarts`` runs.

    Returns the rows with ``cluster`` and ``squared_distance``, and the model with its scaling.
    There are fewer than ``k`` clusters only if there are fewer distinct vectors.
    """
    if k < 1 or restarts < 1:
        raise ValueError("k and restarts must be at least 1")
    features = materialize(features)
    scaling = Scaling.fit(features, columns)
    with distinct_vectors(features, columns) as vectors:
        if k := min(k, vectors.frame.count()):
            (model,) = fit_best_models(vectors, scaling, [k], restarts, seed)
        else:
            model = KMeansModel.without_clusters(scaling)
    return model.assign(features), model


def profile_clusters(clustered_users: DataFrame) -> DataFrame:
    """Return each cluster's size and feature means to two decimals, highest revenue first."""
    *mean_counts, mean_cents = (
        round_half_even(avg(name)).alias(name) for name in FEATURES
    )
    return (
        clustered_users.groupBy("cluster")
        .agg(count("*").alias("n_users"), *mean_counts, mean_cents)
        .orderBy(desc("revenue_cents"), "cluster")
        .withColumn(
            "revenue_dollars", round_half_even(cents_to_dollars("revenue_cents"))
        )
        .drop("revenue_cents")
    )


def cluster_names(profile: DataFrame) -> DataFrame:
    """Label each row of :func:`profile_clusters` with the first segment whose rule it matches."""
    max_revenue = F.max("revenue_dollars").over(Window.partitionBy())
    power_users, engaged_buyers, active_browsers, casual_visitors = SEGMENT_NAMES
    segment = (
        when(col("revenue_dollars") == max_revenue, power_users)
        .when(col("purchase_count") >= 1, engaged_buyers)
        .when(col("active_days_28d") >= 5, active_browsers)
        .otherwise(casual_visitors)
    )
    named_clusters = profile.select(
        "cluster", segment.alias("segment"), *profile.drop("cluster").columns
    )
    return named_clusters.orderBy(desc("revenue_dollars"), "cluster")


def join_segment_memberships(
    rfm_segments: DataFrame, clustered_users: DataFrame
) -> DataFrame:
    """Return the RFM segment name and the cluster of each user present in both inputs."""
    clusters = clustered_users.select("user_id", "cluster")
    return rfm_segments.select("user_id", "rfm_name").join(clusters, "user_id")


def rfm_cluster_overlap(memberships: DataFrame) -> DataFrame:
    """Break down each RFM segment of :func:`join_segment_memberships` by cluster."""
    segment_size = F.sum("n_users").over(Window.partitionBy("rfm_name"))
    counts = memberships.groupBy("rfm_name", "cluster").agg(count("*").alias("n_users"))
    return counts.withColumn("pct_of_segment", percent("n_users", segment_size))


def kmeans_choose_k(
    features: DataFrame,
    ks: Sequence[int] = range(2, 9),
    seed: int = 0,
    restarts: int = 30,
    columns: Sequence[str] = FEATURES,
) -> tuple[DataFrame, dict[int, KMeansModel]]:
    """Return the inertia and silhouette for each number of clusters, and the fitted models.

    The silhouette uses squared distances and covers all users. The highest is marked ``chosen``.
    Large ``k`` has many local optima, so each initialization strategy gets ten restarts by default.
    """
    features = materialize(features)
    scaling = Scaling.fit(features, columns)
    with distinct_vectors(features, columns) as vectors:
        n_distinct = vectors.frame.count()
        ks = sorted(k for k in ks if 2 <= k <= n_distinct)
        models = dict(zip(ks, fit_best_models(vectors, scaling, ks, restarts, seed)))
        silhouettes = vectors.total(
            partial(_partial_silhouette_scores, list(models.values()))
        )
    rows = (
        (k, models[k].inertia, silhouettes[index], index == silhouettes.argmax())
        for index, k in enumerate(ks)
    )
    schema = "k int, inertia double, silhouette double, chosen boolean"
    return create_literal_df(features.sparkSession, rows, schema), models


def _partial_silhouette_scores(
    models: Sequence[KMeansModel], points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return this batch's contribution to each model's mean silhouette.

    The mean squared distance to a cluster's members is the squared distance to its mean plus its
    variance, so no pairwise distances are needed.
    """
    partial_scores = []
    for model in models:
        labels = model.labels(points)
        is_own_cluster = labels[:, None] == np.arange(len(model.sizes))
        mean_distances = (
            squared_distances(points, model.means, model.scaling)
            + model.scatter / model.sizes
        )
        cluster_sizes = model.sizes[labels]
        intra_dist = (
            mean_distances[is_own_cluster]
            * cluster_sizes
            / np.maximum(cluster_sizes - 1, 1)
        )
        inter_dist = np.where(is_own_cluster, np.inf, mean_distances).min(axis=1)
        silhouettes = (
            (cluster_sizes > 1)
            * (inter_dist - intra_dist)
            / np.maximum(inter_dist, intra_dist)
        )
        partial_scores.append((weights * silhouettes).sum() / model.sizes.sum())
    return np.array(partial_scores)


def kmeans_stability(
    features: DataFrame,
    k: int = 4,
    seed: int = 0,
    restarts: int = 10,
    columns: Sequence[str] = FEATURES,
) -> tuple[DataFrame, dict[int, KMeansModel]]:
    """Compare each plain k-means++ run with the best one, using the adjusted Rand index.

    Also returns each run's model. With ``k`` or fewer distinct vectors the clustering cannot vary,
    so the results are empty.
    """
    features = materialize(features)
    scaling = Scaling.fit(features, columns)
    runs, rows = [], []
    with distinct_vectors(features, columns) as vectors:
        if vectors.frame.count() > k:
            runs = fit_from_centres(
                vectors, scaling, init_centres(vectors, scaling, k, restarts, seed)
            )
            best = select_best_model(runs)
            contingency_tables = vectors.total(
                partial(_build_contingency_tables, best, runs)
            )
            rows = [
                (
                    run_no,
                    run.inertia,
                    run is best,
                    _adjusted_rand_index(contingency_tables[run_no]),
                )
                for run_no, run in enumerate(runs)
            ]
    schema = "run_no int, inertia double, is_best boolean, adjusted_rand double"
    return create_literal_df(features.sparkSession, rows, schema), dict(enumerate(runs))


def _build_contingency_tables(
    best: KMeansModel,
    runs: Sequence[KMeansModel],
    points: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Cross-tabulate users by their cluster in the best run and their cluster in each run."""
    k = len(best.centres)
    row_offsets = best.labels(points) * k
    counts = [
        np.bincount(row_offsets + run.labels(points), weights, k * k) for run in runs
    ]
    return np.reshape(counts, (-1, k, k))


def _adjusted_rand_index(table: np.ndarray) -> float:
    """Compute the adjusted Rand index (Hubert and Arabie, 1985) from a contingency table.

    Uses exact integer arithmetic up to the final division.
    """

    def count_pairs(sizes: np.ndarray) -> int:
        return sum(int(size) * (int(size) - 1) // 2 for size in np.ravel(sizes))

    cell_pairs = count_pairs(table)
    row_pairs = count_pairs(table.sum(axis=1))
    col_pairs = count_pairs(table.sum(axis=0))
    n_pairs = count_pairs(table.sum())
    return (
        2
        * (cell_pairs * n_pairs - row_pairs * col_pairs)
        / ((row_pairs + col_pairs) * n_pairs - 2 * row_pairs * col_pairs)
    )

"""Density-based engagement segments: HDBSCAN (Campello, Moulavi and Sander, 2013).

The HDBSCAN hierarchy is DBSCAN* at every radius. Here the radii follow a fixed geometric schedule,
and Spark groups all users at each level. Only groups that reach the minimum cluster size enter the
hierarchy, so its size depends on the schedule and not on the number of users.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    inline,
    isnull,
    sort_array,
    struct,
)

from eventlens.models.dbscan import cluster_core_points
from eventlens.models.scaling import Scaling
from eventlens.operators.engagement import FEATURES
from eventlens.session import materialize
from eventlens.sources.tables import create_literal_df

# Minimum cluster size, regardless of the total number of users.
_MIN_USERS = 5

# A node in the cluster hierarchy: (radius level, group id).
Node = tuple[int, int]


def density_segments(
    features: DataFrame,
    min_cluster_share: float = 0.02,
    neighbours: int = 20,
    resolution: float = 0.25,
    levels_per_doubling: int = 3,
    columns: Sequence[str] = FEATURES,
) -> DataFrame:
    """Add ``cluster``, numbered by descending size, and ``is_noise`` for unclustered users.

    A cluster contains at least ``min_cluster_share`` of the users. Density is measured by the
    radius that contains ``neighbours`` users. Distances are rounded up to a radius schedule that
    starts at ``resolution`` standard deviations, so identical users do not have infinite density
    and one extra active day does not create a separate cluster. If the hierarchy never splits, its
    densest group is the only cluster.
    """
    features = materialize(features)
    z_scores = Scaling.fit(features, columns).z_scores()
    with_coords = features.withColumn("at", array(*z_scores.values()))
    n_users = features.count()
    points = materialize(with_coords.groupBy("at").agg(count("*").alias("weight")))
    radii = build_radius_schedule(
        resolution, levels_per_doubling, len(columns), min_cluster_share
    )
    core_points = materialize(
        cluster_core_points(points, len(columns), radii, min(neighbours, n_users))
    )

    group_sizes = core_points.groupBy("group").agg(F.sum("weight").alias("users"))
    large_groups = group_sizes.filter(
        col("users") >= max(_MIN_USERS, min_cluster_share * n_users)
    )
    path = sort_array(collect_list(struct("level", "group"))).alias("path")
    paths = materialize(
        core_points.join(broadcast(large_groups), "group")
        .groupBy("at", "weight")
        .agg(path)
    )
    selected_groups = select_clusters(
        paths.groupBy("path").sum("weight").collect(), radii
    )

    cluster_ids = create_literal_df(
        features.sparkSession, enumerate(selected_groups), "cluster int, group bigint"
    )
    labels = paths.select("at", inline("path")).join(broadcast(cluster_ids), "group")
    labelled = with_coords.join(labels.select("at", "cluster"), "at", "left")
    return labelled.select(
        *features.columns, "cluster", isnull("cluster").alias("is_noise")
    )


def build_radius_schedule(
    resolution: float, levels_per_doubling: int, dimensions: int, share: float
) -> list[float]:
    """Return geometrically increasing radii, starting at ``resolution``.

    By Chebyshev's inequality, the largest connects all but ``share`` of the standardized points.
    """
    doublings = math.log2(2 * math.sqrt(dimensions / share) / resolution)
    levels = range(max(math.ceil(doublings * levels_per_doubling), 0) + 2)
    return [resolution * 2 ** (level / levels_per_doubling) for level in levels]


def select_clusters(
    paths: Iterable[tuple[Sequence[Node], int]], radii: Sequence[float]
) -> list[int]:
    """Return the group ids of the most stable clusters, largest first.

    Each item in ``paths`` pairs a list of nodes, ordered by increasing radius, with the number of
    users who belong to them.
    """
    user_counts = Counter()
    children = defaultdict(set)
    roots = set()
    for path, weight in paths:
        user_counts.update(dict.fromkeys(path, weight))
        roots.add(path[-1])
        for child, parent in pairwise(path):
            children[parent].add(child)

    def trace_branch(node: Node) -> list[Node]:
        """Follow a cluster through decreasing radii until it splits or reaches a leaf."""
        branch = [node]
        while len(children[branch[-1]]) == 1:
            branch += children[branch[-1]]
        return branch

    def select_most_stable(nodes: Iterable[Node]) -> tuple[list[Node], float]:
        selected, total_stability = [], 0.0
        for branch in map(trace_branch, nodes):
            stability = sum(
                user_counts[n] * (1 / radii[n[0]] - 1 / radii[n[0] + 1]) for n in branch
            )
            subclusters, subtree_stability = select_most_stable(children[branch[-1]])
            selected += branch[:1] if stability > subtree_stability else subclusters
            total_stability += max(stability, subtree_stability)
        return selected, total_stability

    branch_ends = [trace_branch(root)[-1] for root in roots]
    clusters = [
        node
        for end in branch_ends
        for node in select_most_stable(children[end])[0] or [end]
    ]
    return [
        group
        for _, group in sorted(clusters, key=lambda node: (-user_counts[node], node))
    ]

"""Compare density segmentation with a top-down HDBSCAN over the full distance matrix."""

import numpy as np
import pytest

from eventlens.models.density import density_segments
from eventlens.sources.tables import create_literal_df


def connected_components(adjacency, nodes):
    unvisited, components = set(nodes), []
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = (
                set(np.flatnonzero(adjacency[list(frontier)].any(axis=0)).tolist())
                & unvisited
            )
            unvisited -= frontier
        components.append(frozenset(component))
    return components


def reference_hdbscan(points, neighbours, least, resolution):
    """Return HDBSCAN clusters with at least ``least`` points each.

    Distances are rounded up to ``resolution`` times a power of the cube root of 2.
    """
    z = (points - points.mean(axis=0)) / points.std(axis=0)
    distances = (
        np.maximum(np.linalg.norm(z - point, axis=1) / resolution, 1) for point in z
    )
    levels = np.array([np.ceil(3 * np.log2(row)).astype(np.int8) for row in distances])
    core_levels = np.sort(levels, axis=1, kind="stable")[:, neighbours - 1]
    reachability = np.maximum(levels, np.maximum.outer(core_levels, core_levels))

    def select_clusters(cluster, lambda_birth):
        members, stability = cluster, 0.0
        for level in range(reachability[np.ix_([*cluster], [*cluster])].max(), -1, -1):
            epsilon = resolution * 2 ** (level / 3)
            children = [
                c
                for c in connected_components(reachability < level, members)
                if len(c) >= least
            ]
            num_retained = len(children[0]) if len(children) == 1 else 0
            stability += (len(members) - num_retained) * (1 / epsilon - lambda_birth)
            if not num_retained:
                break
            members = children[0]
        child_results = [select_clusters(child, 1 / epsilon) for child in children]
        child_stability = sum(value for _, value in child_results)
        if lambda_birth and stability > child_stability:
            return {cluster}, stability
        return (
            set().union(*(selected for selected, _ in child_results)),
            child_stability,
        )

    return select_clusters(frozenset(range(len(z))), 0.0)[0]


def collect_clusters(spark, points, **options):
    records = [(n, *point) for n, point in enumerate(points.tolist())]
    df = create_literal_df(spark, records, "user_id bigint, x double, y double")
    result = density_segments(
        df, columns=["x", "y"], resolution=0.05, **options
    ).toPandas()
    assert len(result) == len(points)
    assert result.is_noise.equals(result.cluster.isna())
    return [frozenset(group.user_id) for _, group in result.groupby("cluster")]


@pytest.mark.parametrize(
    "seed, decimals", [(0, 6), (1, 6), (2, 1), (3, 0), (4, 0), (5, 0)]
)
def test_clusters_match_reference_hdbscan_with_tied_distances(spark, seed, decimals):
    rng = np.random.default_rng(seed)
    blobs = [
        rng.normal(centre, std, (30, 2)) for centre, std in [(0, 1), (3, 0.6), (9, 1.5)]
    ]
    points = np.vstack([*blobs, rng.uniform(-10, 20, (10, 2))]).round(decimals)
    actual = collect_clusters(spark, points, min_cluster_share=0.08, neighbours=5)
    assert set(actual) == reference_hdbscan(
        points, neighbours=5, least=8, resolution=0.05
    )
    assert [len(cluster) for cluster in actual] == sorted(
        map(len, actual), reverse=True
    )


def test_clusters_match_reference_hdbscan_on_large_input(spark):
    rng = np.random.default_rng(0)
    angles = rng.uniform(0, 2 * np.pi, 8000)
    radii = np.repeat([1, 3], 4000) + rng.normal(0, 0.05, 8000)
    rings = np.column_stack([np.cos(angles), np.sin(angles)]) * radii[:, None]
    points = np.vstack([rings, rng.uniform(-9, 9, (300, 2)), [(30, 30), (-25, 4)]])
    actual = collect_clusters(spark, points, min_cluster_share=0.2, neighbours=30)
    assert set(actual) == reference_hdbscan(
        points, 30, 0.2 * len(points), resolution=0.05
    )
    ring_clusters = {
        frozenset(user for user in cluster if user < 8000) for cluster in actual
    }
    assert ring_clusters == {frozenset(range(4000)), frozenset(range(4000, 8000))}
    assert not {8300, 8301} & set().union(*actual)


def test_hierarchy_without_splits_yields_single_cluster(spark):
    points = np.array([(1.0, 1.0)] * 20 + [(1.0, 1.1), (90.0, 50.0)])
    assert collect_clusters(spark, points) == [frozenset(range(21))]
    assert collect_clusters(spark, points[:20]) == [frozenset(range(20))]
    assert collect_clusters(spark, points[-3:]) == []

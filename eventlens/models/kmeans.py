"""K-means with multiple restarts that share each pass over the data.

MLlib fits one initialization at a time, and its result depends on how the rows are partitioned.
Here each distributed pass either samples a centre for every restart or advances all unfinished
runs. Ten restarts take as many passes as the slowest one, and a seed makes the result reproducible.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, array_position, col, get, lit

from eventlens.models.scaling import Scaling
from eventlens.models.vectors import ConvergenceError, WeightedVectors
from eventlens.sources.stored import StoredTable
from eventlens.sources.tables import read_table, create_literal_df

# A run stops once at most this fraction of users is closer to another cluster's mean.
TOLERANCE = 0.001
MAX_PASSES = 1000
# Candidates sampled per centre. Greedy k-means++ finds outliers and standard k-means++ explores
# more, so restarts cycle through these values.
MIXED_TRIES = (8, 2, 1)


@dataclass(frozen=True, eq=False)
class KMeansModel:
    """A k-means model with centres in the original feature units and distances in z-scores.

    Users are assigned to the nearest of ``centres``. ``means``, ``sizes`` and ``inertia`` describe
    the resulting clusters on the training data; at full convergence the means equal the centres.
    """

    scaling: Scaling
    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    scatter: np.ndarray

    @property
    def inertia(self) -> float:
        """The within-cluster sum of squares, rounded to remove summation-order noise."""
        return float(f"{self.scatter.sum():.12g}")

    @property
    def is_converged(self) -> bool:
        return self.sizes.all() and np.allclose(
            self.centres, self.means, rtol=1e-14, atol=0
        )

    def reordered(self, order: np.ndarray) -> "KMeansModel":
        """Return a copy in which cluster ``order[n]`` is relabelled as cluster n."""
        arrays = (self.centres, self.means, self.sizes, self.scatter)
        return KMeansModel(self.scaling, *(array[order] for array in arrays))

    def labels(self, points: np.ndarray) -> np.ndarray:
        return squared_distances(points, self.centres, self.scaling).argmin(axis=1)

    def assign(self, features: DataFrame) -> DataFrame:
        """Add the nearest ``cluster`` (lowest id on a tie) and ``squared_distance`` to its mean."""

        def distances_to(targets: np.ndarray) -> Column:
            return F.array(*map(self._distance_to, targets)).cast("array<double>")

        centre_distances = distances_to(self.centres)
        nearest = (
            array_position(centre_distances, array_min(centre_distances)) - 1
        ).cast("int")
        clustered = features.withColumn("cluster", nearest)
        return clustered.withColumn(
            "squared_distance", get(distances_to(self.means), "cluster")
        )

    def centre_of(self, cluster: str = "cluster") -> Column:
        centres = F.array(*(lit(centre) for centre in self.centres.tolist()))
        return get(centres.cast("array<array<double>>"), cluster)

    def _distance_to(self, target: np.ndarray) -> Column:
        axes = zip(self.scaling.columns, target.tolist(), self.scaling.factors.tolist())
        deltas = [(col(name) - value) * factor for name, value, factor in axes]
        return sum(delta * delta for delta in deltas)

    def rows(self) -> list[tuple]:
        """Return one row per cluster, matching :data:`MODEL_SCHEMA`."""
        scaling = self.scaling
        scaling_fields = (
            list(scaling.columns),
            list(scaling.means),
            list(scaling.deviations),
        )
        arrays = (self.sizes.astype(int), self.scatter, self.centres, self.means)
        clusters = zip(*(array.tolist() for array in arrays))
        return [
            (cluster_id, *cluster, *scaling_fields)
            for cluster_id, cluster in enumerate(clusters)
        ]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the centres and scaling in one table so that they are replaced atomically."""
        StoredTable(spark, path).replace(
            create_literal_df(spark, self.rows(), MODEL_SCHEMA)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KMeansModel":
        rows = sorted(read_table(spark, path).collect())
        if not rows:
            return cls.without_clusters(Scaling((), (), ()))
        scaling = Scaling(*map(tuple, rows[0][-3:]))
        fields = ("centre", "mean", "n_users", "scatter")
        return cls(
            scaling, *(np.array([row[field] for row in rows]) for field in fields)
        )

    @classmethod
    def without_clusters(cls, scaling: Scaling) -> "KMeansModel":
        """Return an empty model, which assigns a null cluster to every row."""
        empty_centres = np.empty((0, len(scaling.columns)))
        return cls(scaling, empty_centres, empty_centres, np.empty(0), np.empty(0))


MODEL_SCHEMA = (
    "cluster int, n_users bigint, scatter double, centre array<double>, mean array<double>, "
    "features array<string>, feature_means array<double>, feature_deviations array<double>"
)


def squared_distances(
    points: np.ndarray, targets: np.ndarray, scaling: Scaling
) -> np.ndarray:
    """Return squared distances with shape (points, targets).

    Terms are summed in the same order as in :meth:`KMeansModel.assign`.
    """
    axes = zip(np.ascontiguousarray(points.T), targets.T, scaling.factors)
    return sum(
        ((values - target[:, None]) * factor) ** 2 for values, target, factor in axes
    ).T


def select_best_model(models: Iterable[KMeansModel]) -> KMeansModel:
    """Return the model with the lowest inertia, taking the first on a tie."""
    return min(models, key=lambda model: model.inertia)


def fit_best_models(
    vectors: WeightedVectors,
    scaling: Scaling,
    ks: Sequence[int],
    restarts: int,
    seed: int,
) -> list[KMeansModel]:
    """For each of ``ks``, fit ``restarts`` runs to convergence on all vectors and keep the best."""
    initial_centres = init_centres(
        vectors, scaling, max(ks, default=0), restarts, seed, MIXED_TRIES
    )
    models = fit_from_centres(
        vectors, scaling, [centres[:k] for k in ks for centres in initial_centres]
    )
    return [
        select_best_model(model for model in models if len(model.centres) == k)
        for k in ks
    ]


def init_centres(
    vectors: WeightedVectors,
    scaling: Scaling,
    k: int,
    starts: int,
    seed: int,
    n_candidates: Sequence[int] = (1,),
) -> np.ndarray:
    """Initialize centres with k-means++ (Arthur and Vassilvitskii, 2007).

    Returns an array of shape (starts, k, features). Runs cycle through ``n_candidates``, which sets
    how many candidates they sample for each centre before keeping the best. Requires at least ``k``
    distinct vectors.
    """
    centres = np.empty((starts, 0, vectors.width))
    rng = np.random.default_rng(seed)
    for step in range(k):
        run_ids = np.repeat(
            np.arange(starts), np.resize(n_candidates, starts) if step else 1
        )
        salts = rng.integers(2**64, size=len(run_ids), dtype=np.uint64)
        candidates = vectors.lowest(
            partial(_compute_sampling_keys, scaling, centres, run_ids, salts),
            len(run_ids),
        )
        if len(run_ids) > starts:
            costs = vectors.total(
                partial(_compute_candidate_costs, scaling, centres, run_ids, candidates)
            )
            candidates = candidates[
                np.lexsort((costs, run_ids))[np.searchsorted(run_ids, range(starts))]
            ]
        centres = np.concatenate([centres, candidates[:, None]], axis=1)
    return centres


def _nearest_centre_distances(
    scaling: Scaling, chosen: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Return squared distances to the nearest centre in ``chosen``, with shape (runs, points).

    All distances are 1 if no centres have been chosen yet.
    """
    if not chosen.shape[1]:
        return np.ones((len(chosen), len(points)))
    return np.array(
        [squared_distances(points, centres, scaling).min(axis=1) for centres in chosen]
    )


def _compute_sampling_keys(
    scaling: Scaling,
    chosen: np.ndarray,
    owners: np.ndarray,
    tickets: np.ndarray,
    points: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return exponentially distributed keys for weighted sampling.

    A vector has the lowest key with probability proportional to its weight times its squared
    distance. ``owners`` holds the run id of each draw, and ``tickets`` holds its hash salt.
    """
    point_hashes = pd.util.hash_pandas_object(
        pd.DataFrame(points), index=False
    ).to_numpy()
    uniform = (
        np.array([pd.util.hash_array(point_hashes ^ salt) for salt in tickets])
        / 2.0**64
    )
    with np.errstate(divide="ignore"):
        return -np.log(uniform) / (
            weights * _nearest_centre_distances(scaling, chosen, points)[owners]
        )


def _compute_candidate_costs(
    scaling: Scaling,
    chosen: np.ndarray,
    owners: np.ndarray,
    drawn: np.ndarray,
    points: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """For each candidate in ``drawn``, return its run's cost if it became the next centre."""
    candidate_distances = squared_distances(points, drawn, scaling).T
    return (
        np.minimum(
            candidate_distances,
            _nearest_centre_distances(scaling, chosen, points)[owners],
        )
        @ weights
    )


def fit_from_centres(
    vectors: WeightedVectors, scaling: Scaling, starts: Sequence[np.ndarray]
) -> list[KMeansModel]:
    """Run Lloyd's algorithm from each set of initial centres until all runs converge.

    Clusters are numbered in descending order of their last feature, so that cluster ids keep their
    meaning across fits.
    """
    models: dict[int, KMeansModel] = {}
    active_runs = {run_id: (centres, None) for run_id, centres in enumerate(starts)}
    for _ in range(MAX_PASSES):
        if not active_runs:
            return [
                model.reordered(np.lexsort(-model.means.T)) for model in models.values()
            ]
        run_stats = vectors.total(
            partial(_compute_cluster_stats, scaling, list(active_runs.values()))
        )
        for run_id, stats in zip(list(active_runs), run_stats):
            centres, prev_model = active_runs.pop(run_id)
            reassigned, sizes, cost, *sums = stats[:, : len(centres)]
            if (
                prev_model
                and prev_model.sizes.all()
                and 0 < reassigned.sum() <= TOLERANCE * sizes.sum()
            ):
                continue
            means = np.transpose(sums / np.maximum(sizes, 1))
            squared_shift = np.diagonal(squared_distances(means, centres, scaling))
            scatter = np.maximum(cost - sizes * squared_shift, 0)
            models[run_id] = model = KMeansModel(
                scaling, centres, means, sizes, scatter
            )
            if not model.is_converged:
                active_runs[run_id] = (_update_centres(model, vectors), model)
    raise ConvergenceError(f"k-means was still moving after {MAX_PASSES} passes")


def _compute_cluster_stats(
    scaling: Scaling,
    trials: Sequence[tuple[np.ndarray, KMeansModel | None]],
    points: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return newly assigned users, total users, cost and feature sums per run and cluster."""
    max_k = max(len(centres) for centres, _ in trials)
    run_stats = []
    for centres, prev_model in trials:
        distances = squared_distances(points, centres, scaling)
        labels = distances.argmin(axis=1)
        is_reassigned = labels != (prev_model.labels(points) if prev_model else labels)
        metrics = (is_reassigned, 1, distances.min(axis=1), *points.T)
        run_stats.append(
            [np.bincount(labels, weights * metric, max_k) for metric in metrics]
        )
    return np.array(run_stats, dtype=float)


def _update_centres(model: KMeansModel, vectors: WeightedVectors) -> np.ndarray:
    """Return the cluster means, reseeding empty clusters at the vector farthest from any centre."""
    centres = model.means.copy()
    has_centre = model.sizes > 0
    for empty_cluster in np.flatnonzero(~has_centre):
        (centres[empty_cluster],) = vectors.lowest(
            lambda points, _: -_nearest_centre_distances(
                model.scaling, centres[None, has_centre], points
            ),
            1,
        )
        has_centre[empty_cluster] = True
    return centres

"""Soft engagement segments from a Gaussian mixture over log-transformed features.

Many users share an exact value, such as zero purchases, so a component's covariance can be
singular. MLlib's mixture does not regularize covariances; this fit adds a ridge to each one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    exp,
    greatest,
    lit,
    log1p,
)

from eventlens.models.kmeans import MIXED_TRIES, fit_from_centres, init_centres
from eventlens.models.scaling import Scaling
from eventlens.models.vectors import ConvergenceError, WeightedVectors, distinct_vectors
from eventlens.operators.engagement import FEATURES
from eventlens.session import materialize
from eventlens.sources.tables import create_literal_df

RIDGE = 0.01
# A fit has converged once an iteration changes the mean log-likelihood by less than this.
TOLERANCE = 0.001
MAX_PASSES = 1000


@dataclass(frozen=True, eq=False)
class Mixture:
    """Weights, means and full covariances of the components, in the z-scores of ``scaling``."""

    scaling: Scaling
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def from_moments(cls, scaling: Scaling, moments: np.ndarray) -> "Mixture":
        """Run the M-step, given each component's weighted sum of ``(1, z)(1, z)'``."""
        sizes = moments[:, 0, 0]
        mean_moments = moments / np.maximum(sizes, np.finfo(float).tiny)[:, None, None]
        means = mean_moments[:, 0, 1:]
        covariances = mean_moments[:, 1:, 1:] - means[:, :, None] * means[:, None, :]
        ridge = RIDGE * np.eye(means.shape[1])
        return cls(scaling, sizes / max(sizes.sum(), 1), means, covariances + ridge)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        params = (self.weights.tolist(), self.means.tolist(), self.covariances.tolist())
        schema = "component int, weight double, mean array<double>, covariance array<array<double>>"
        return create_literal_df(spark, zip(range(len(self.weights)), *params), schema)

    def log_densities(self, z: np.ndarray) -> np.ndarray:
        """Return ``log(weight * density)`` with shape ``(n_points, n_components)``."""
        whitening_matrices, log_constants = self._factorize()
        whitened = np.einsum(
            "kij,nkj->nki", whitening_matrices, z[:, None, :] - self.means
        )
        return log_constants - (whitened**2).sum(axis=2) / 2

    def assign(self, log_features: DataFrame) -> DataFrame:
        """Add each row's ``probabilities`` and its most likely ``component``."""
        z_scores = self.scaling.z_scores()

        def log_density(
            mean: np.ndarray, whitening_matrix: np.ndarray, log_constant: float
        ) -> Column:
            centred = [
                col(name) - value for name, value in zip(z_scores, mean.tolist())
            ]
            whitened = [
                sum(x * w for x, w in zip(centred, row) if w)
                for row in whitening_matrix.tolist()
            ]
            return float(log_constant) - sum(value * value for value in whitened) / 2

        scores = col("scores")
        odds = col("odds")
        probabilities = col("probabilities")
        components = range(len(self.weights))
        max_score = array_max(scores)
        total_odds = sum(odds[k] for k in components)
        return (
            log_features.withColumns(z_scores)
            .withColumn(
                "scores", array(*map(log_density, self.means, *self._factorize()))
            )
            .withColumn("odds", array([exp(scores[k] - max_score) for k in components]))
            .withColumn(
                "probabilities", array([odds[k] / total_odds for k in components])
            )
            .withColumn(
                "component",
                array_position(probabilities, array_max(probabilities)).cast("int") - 1,
            )
            .select(*log_features.columns, "component", "probabilities")
        )

    def _factorize(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each component's whitening matrix and its weighted log density at the mean."""
        whitening_matrices = np.tril(
            np.linalg.inv(np.linalg.cholesky(self.covariances))
        )
        log_normalizers = np.log(
            np.diagonal(whitening_matrices, axis1=1, axis2=2) / np.sqrt(2 * np.pi)
        ).sum(axis=1)
        with np.errstate(divide="ignore"):
            return whitening_matrices, np.log(self.weights) + log_normalizers


def gaussian_mixture_segments(
    features: DataFrame,
    components: int = 4,
    seed: int = 0,
    restarts: int = 10,
    columns: Sequence[str] = FEATURES,
) -> tuple[DataFrame, Mixture]:
    """Fit a mixture to the standardized ``ln(1 + x)`` of the features, clipping negatives to 0.

    Returns the rows with ``component`` and ``probabilities``, and the mixture. Every restart is
    fitted to all users, and the one with the highest likelihood is kept.
    """
    log_columns = {
        f"log_{name}": log1p(greatest(col(name), lit(0))) for name in columns
    }
    log_features = materialize(features).withColumns(log_columns)
    scaling = Scaling.fit(log_features, list(log_columns))
    with distinct_vectors(log_features, scaling.columns) as vectors:
        mixture = _fit_best_mixture(
            vectors, _initialize_mixtures(vectors, scaling, components, restarts, seed)
        )
    return mixture.assign(log_features).drop(*log_columns), mixture


def _initialize_mixtures(
    vectors: WeightedVectors,
    scaling: Scaling,
    components: int,
    restarts: int,
    seed: int,
) -> list[Mixture]:
    """Initialize one mixture per k-means run.

    Components in excess of the number of distinct vectors get zero weight.
    """
    k = min(components, vectors.frame.count())
    moment_dim = vectors.width + 1
    if not k:
        return [
            Mixture.from_moments(
                scaling, np.zeros((components, moment_dim, moment_dim))
            )
        ]
    initial_centres = init_centres(vectors, scaling, k, restarts, seed, MIXED_TRIES)
    runs = fit_from_centres(vectors, scaling, initial_centres)

    def compute_cluster_moments(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
        z = _z_scores(scaling, points)
        one_hot = np.eye(components)
        return np.array(
            [_weighted_moments(z, one_hot[run.labels(points)], weights) for run in runs]
        )

    return [
        Mixture.from_moments(scaling, moments)
        for moments in vectors.total(compute_cluster_moments)
    ]


def _fit_best_mixture(vectors: WeightedVectors, starts: Sequence[Mixture]) -> Mixture:
    """Run expectation-maximisation from all starts in shared passes, and return the best fit."""
    mixtures = list(starts)
    moment_dim = vectors.width + 1
    log_likelihoods, active_runs = np.full(len(starts), -np.inf), list(
        range(len(starts))
    )
    for _ in range(MAX_PASSES):
        sums = vectors.total(
            partial(_e_step_all, [mixtures[run] for run in active_runs])
        )
        previous = log_likelihoods.copy()
        for run, (total_log_likelihood, *moments) in zip(active_runs, sums):
            moments = np.reshape(moments, (-1, moment_dim, moment_dim))
            mixtures[run] = Mixture.from_moments(mixtures[run].scaling, moments)
            log_likelihoods[run] = total_log_likelihood / max(moments[:, 0, 0].sum(), 1)
        active_runs = [
            run
            for run in active_runs
            if abs(log_likelihoods[run] - previous[run]) >= TOLERANCE
        ]
        if not active_runs:
            return mixtures[log_likelihoods.round(9).argmax()]
    raise ConvergenceError(f"the mixture was still improving after {MAX_PASSES} passes")


def _e_step_all(
    mixtures: list[Mixture], points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return np.array([_e_step(mixture, points, weights) for mixture in mixtures])


def _e_step(mixture: Mixture, points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the total log-likelihood of the points, followed by their flattened moments."""
    z = _z_scores(mixture.scaling, points)
    log_densities = mixture.log_densities(z)
    log_likelihoods = np.logaddexp.reduce(log_densities, axis=1)
    responsibilities = np.exp(log_densities - log_likelihoods[:, None])
    return np.append(
        (weights * log_likelihoods).sum(),
        _weighted_moments(z, responsibilities, weights),
    )


def _z_scores(scaling: Scaling, points: np.ndarray) -> np.ndarray:
    return (points - scaling.means) * scaling.factors


def _weighted_moments(
    z: np.ndarray, responsibilities: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    augmented = np.column_stack([np.ones(len(z)), z])
    return np.array(
        [
            (augmented.T * point_weights) @ augmented
            for point_weights in responsibilities.T * weights
        ]
    )

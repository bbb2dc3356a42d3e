"""Distributed aggregations over weighted feature vectors, used by the iterative fits.

Behavioural features are small integers, so many users share a vector. Fits run on deduplicated
vectors weighted by user count, which gives the same result from far fewer rows.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from eventlens.session import cached, materialize

# Computes a statistic from a matrix of vectors and their weights.
StatisticFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


class ConvergenceError(ArithmeticError):
    """Raised when a fit does not converge within its iteration limit."""


@dataclass(frozen=True)
class WeightedVectors:
    """A DataFrame of double feature columns followed by ``weight``."""

    frame: DataFrame

    @property
    def width(self) -> int:
        return len(self.frame.columns) - 1

    def total(self, statistic: StatisticFn) -> np.ndarray:
        """Sum ``statistic`` over all vectors in one pass. It must be additive across batches."""
        return self._fold(
            statistic, np.add, statistic(np.empty((0, self.width)), np.empty(0))
        )

    def lowest(self, score_fn: StatisticFn, n_objectives: int) -> np.ndarray:
        """Find the lowest-scoring vector for each objective in one pass.

        ``score_fn`` must return an array of shape ``(n_objectives, n_vectors)``.
        """

        def find_batch_minima(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
            scores = score_fn(points, weights)
            return np.column_stack([scores.min(axis=1), points[scores.argmin(axis=1)]])

        def merge_minima(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return np.where(left[:, :1] <= right[:, :1], left, right)

        return self._fold(
            find_batch_minima,
            merge_minima,
            np.full((n_objectives, 1 + self.width), np.inf),
        )[:, 1:]

    def _fold(
        self, statistic: StatisticFn, merge: Callable, zero_value: np.ndarray
    ) -> np.ndarray:
        """Aggregate a fixed-shape statistic within each partition, then merge on the driver."""

        def aggregate_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            acc = zero_value
            for batch in batches:
                *features, weights = (column.to_numpy() for column in batch.columns)
                acc = merge(acc, statistic(np.column_stack(features), weights))
            yield pa.record_batch({"merged": [acc.astype(float).tobytes()]})

        rows = self.frame.mapInArrow(aggregate_partition, "merged binary").collect()
        partition_results = (
            np.frombuffer(row.merged).reshape(zero_value.shape) for row in rows
        )
        return reduce(merge, partition_results, zero_value)


@contextmanager
def distinct_vectors(
    frame: DataFrame, columns: Sequence[str]
) -> Iterator[WeightedVectors]:
    """Cache the distinct vectors of the non-null ``columns`` on the executors during a fit."""
    features = (col(name).cast("double").alias(name) for name in columns)
    vector_counts = frame.groupBy(*features).agg(
        count("*").cast("double").alias("weight")
    )
    # Sort so that the summation order does not depend on the order of the input rows.
    with cached(materialize(vector_counts.sortWithinPartitions(*columns))) as cached_df:
        yield WeightedVectors(cached_df)

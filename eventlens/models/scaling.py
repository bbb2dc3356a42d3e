"""Z-score standardization, which puts features with different units on a common scale."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_pop, when

from eventlens.functions.columns import named_struct
from eventlens.session import materialize
from eventlens.sources.tables import create_literal_df


@dataclass(frozen=True)
class Scaling:
    """Each feature's mean and population standard deviation. A constant feature scales to 0."""

    columns: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaling":
        def summarize(name: str) -> Column:
            stddev = when(F.min(name) < F.max(name), stddev_pop(name))
            return named_struct(mean=avg(name), deviation=stddev)

        row = df.agg(*map(summarize, columns)).first()
        means = tuple(stats.mean or 0.0 for stats in row)
        return cls(
            tuple(columns), means, tuple(stats.deviation or 0.0 for stats in row)
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Scaling":
        rows = sorted(df.select("position", "feature", "mean", "deviation").collect())
        return cls(*list(zip(*rows))[1:])

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = zip(range(len(self.columns)), self.columns, self.means, self.deviations)
        return create_literal_df(
            spark, rows, "position int, feature string, mean double, deviation double"
        )

    @property
    def factors(self) -> np.ndarray:
        """Each feature's scale factor: the inverse standard deviation, or 0 if it is constant."""
        return np.array([1 / stddev if stddev else 0.0 for stddev in self.deviations])

    def z_scores(self) -> dict[str, Column]:
        return {
            f"z_{name}": (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, mean, stddev in zip(self.columns, self.means, self.deviations)
        }


def standardize_features(
    features: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, Scaling]:
    """Add ``z_<column>`` for each of ``columns``, and return the scaling that was used."""
    features = materialize(features)
    scaling = Scaling.fit(features, columns)
    return features.withColumns(scaling.z_scores()), scaling

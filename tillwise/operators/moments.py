"""Means and covariances from one aggregation: the sufficient statistics for scaling, PCA and least squares."""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# A standard deviation this small relative to the mean is floating-point noise, so the column counts as constant.
CONSTANT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """The row count, means and population covariance matrix of a set of non-null columns."""

    columns: tuple[str, ...]
    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @property
    def deviation(self) -> np.ndarray:
        """The population standard deviations, exactly 0 for constant columns."""
        return np.sqrt(np.diag(self.covariance))

    @property
    def inverse_deviation(self) -> np.ndarray:
        """The reciprocals of the standard deviations, or 0 for constant columns."""
        return np.divide(
            1, self.deviation, out=np.zeros(len(self.columns)), where=self.deviation > 0
        )

    @property
    def correlation(self) -> np.ndarray:
        """The covariance matrix of the z-scores."""
        return self.covariance * np.outer(
            self.inverse_deviation, self.inverse_deviation
        )

    @property
    def z_columns(self) -> list[str]:
        """The names of the columns that :meth:`standardize` adds."""
        return [f"z_{column}" for column in self.columns]

    def standardize(self, df: DataFrame) -> DataFrame:
        """Add each column's z-score. Constant columns get 0, and outliers are not clipped."""
        z_scores = [
            (F.col(column) - mean) / stddev if stddev else F.lit(0.0)
            for column, mean, stddev in zip(
                self.columns, self.mean.tolist(), self.deviation.tolist()
            )
        ]
        return df.withColumns(dict(zip(self.z_columns, z_scores)))


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of ``columns`` over all rows."""
    return _moments_from_row(df.agg(*_moment_aggregates(columns)).first(), columns)


def compute_moments_by_group(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> dict[Hashable, Moments]:
    """Compute per-group moments in one pass. ``group_col`` should be low-cardinality, e.g. cluster or cutoff date."""
    return {
        row[group_col]: _moments_from_row(row, columns)
        for row in df.groupBy(group_col).agg(*_moment_aggregates(columns)).collect()
    }


def _moment_aggregates(columns: Sequence[str]) -> list[Column]:
    # covar_pop updates centred sums, which avoids the catastrophic cancellation of raw sums of products.
    covariances = [
        F.covar_pop(a, b) for a, b in combinations_with_replacement(columns, 2)
    ]
    return [
        F.count("*").alias("n"),
        F.array(*map(F.avg, columns)).alias("mean"),
        F.array(*covariances).alias("upper"),
    ]


def _moments_from_row(row: Row, columns: Sequence[str]) -> Moments:
    n_features = len(columns)
    mean = np.zeros(n_features)
    covariance = np.zeros((n_features, n_features))
    if row.n:
        mean[:] = row.mean
        upper_indices = np.triu_indices(n_features)
        covariance[upper_indices] = covariance.T[upper_indices] = row.upper
        if not np.isfinite(covariance).all():
            raise ValueError(
                f"Cannot measure {', '.join(columns)}: some values are missing or not finite."
            )
        has_variance = np.sqrt(
            np.abs(np.diag(covariance))
        ) > CONSTANT_TOLERANCE * np.abs(mean)
        covariance *= np.outer(has_variance, has_variance)
    return Moments(tuple(columns), row.n, mean, covariance)

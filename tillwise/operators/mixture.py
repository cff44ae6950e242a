"""Gaussian mixtures with full covariances, fitted by expectation-maximization.

MLlib's implementation neither regularizes covariances nor works in log space. Customer data needs both: one-time
buyers have identical values for several features, and a house account can be hundreds of standard deviations out.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.defaults import SEED
from tillwise.operators.kernels import (
    as_matrix,
    compute_mixture_posterior,
    sum_weighted_outer_products,
)
from tillwise.operators.kmeans import fit_kmeans
from tillwise.operators.moments import Moments, compute_moments_by_group

# Fitting raises an error if it has not converged after this many iterations.
MAX_STEPS = 500

# Convergence tolerance: stop when an iteration improves the mean log-likelihood by less than this.
SETTLED_GAIN = 1e-3

# Added to the covariance diagonals to keep them invertible; reduced if the data has very low-variance directions.
RIDGE = 1e-6
_RIDGE_FLOOR = 1e-13


@dataclass(frozen=True)
class Mixture:
    """Weights, means and covariance matrices of a Gaussian mixture over ``columns``."""

    columns: Sequence[str]
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def score(self, df: DataFrame) -> DataFrame:
        """Add the most likely ``component``, the posterior ``probabilities`` and the ``log_density``."""
        terms = self.density_terms()
        n_features = len(self.columns)

        def score_batch(batch: pa.Array) -> pa.Array:
            posteriors, log_density = compute_mixture_posterior(
                as_matrix(batch, n_features), *terms
            )
            offsets = np.arange(
                0, posteriors.size + 1, posteriors.shape[1], dtype=np.int32
            )
            probabilities = pa.ListArray.from_arrays(offsets, posteriors.ravel())
            return pa.StructArray.from_arrays(
                [probabilities, pa.array(log_density)], ["probabilities", "log_density"]
            )

        scores = F.arrow_udf(
            score_batch, "probabilities array<double>, log_density double"
        )(F.array(*self.columns))
        component = (
            F.array_position("probabilities", F.array_max("probabilities")).cast("int")
            - 1
        )
        return (
            df.withColumn("_scored", scores)
            .select(*df.columns, "_scored.*")
            .withColumn("component", component)
        )

    def density_terms(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each component's log weighted density at its mean, its mean and its whitening matrix."""
        cholesky_factors = np.linalg.cholesky(self.covariances)
        log_weights = np.log(
            self.weights,
            out=np.full(len(self.weights), -np.inf),
            where=self.weights > 0,
        )
        log_normalizers = np.log(
            np.diagonal(cholesky_factors, axis1=1, axis2=2) * np.sqrt(2 * np.pi)
        ).sum(axis=1)
        return (
            log_weights - log_normalizers,
            self.means,
            np.linalg.inv(cholesky_factors),
        )


def fit_mixture(
    standardized: DataFrame, scaling: Moments, k: int, seed: int = SEED
) -> Mixture:
    """Fit a mixture of ``k`` Gaussians to materialized z-scores, initialized from k-means clusters.

    With fewer than ``k`` distinct points, the unused components get zero weight.
    """
    columns = scaling.z_columns
    n_features = len(scaling.columns)
    scaled_eigenvalues = np.linalg.eigvalsh(scaling.correlation) / 100
    ridge = np.eye(n_features) * min(
        [RIDGE, *scaled_eigenvalues[scaled_eigenvalues > _RIDGE_FLOOR]]
    )

    initial_centroids = fit_kmeans(standardized, columns, k, seed, starts=1).centroids
    mixture = Mixture(
        columns, np.zeros(k), np.zeros((k, n_features)), np.tile(ridge, (k, 1, 1))
    )
    for component, moments in compute_moments_by_group(
        initial_centroids.assign(standardized), "cluster", columns
    ).items():
        mixture.weights[component], mixture.means[component] = (
            moments.count / scaling.count,
            moments.mean,
        )
        mixture.covariances[component] += moments.covariance

    if not scaling.count:
        return mixture
    prev_mean_log_likelihood = -np.inf
    for _ in range(MAX_STEPS):
        log_likelihood, moment_sums = _expectation_step(standardized, mixture)
        mixture = _maximization_step(mixture, moment_sums, ridge)
        if log_likelihood / scaling.count - prev_mean_log_likelihood < SETTLED_GAIN:
            return mixture
        prev_mean_log_likelihood = log_likelihood / scaling.count
    raise RuntimeError(
        f"The mixture of {k} Gaussians has not settled after {MAX_STEPS} steps."
    )


def _expectation_step(points: DataFrame, mixture: Mixture) -> tuple[float, np.ndarray]:
    """Compute the log-likelihood and each component's weighted moment sums. Tasks emit only partial sums."""
    terms = mixture.density_terms()
    means = mixture.means
    n_features = len(mixture.columns)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + len(means) * (n_features + 1) ** 2)
        for batch in batches:
            matrix = np.column_stack(batch.columns)
            posteriors, log_density = compute_mixture_posterior(matrix, *terms)
            products = [
                sum_weighted_outer_products(matrix, weights, mean)
                for weights, mean in zip(posteriors.T, means)
            ]
            sums += np.append(log_density.sum(), products)
        yield pa.record_batch({"slot": np.arange(len(sums)), "amount": sums})

    partials = points.select(*mixture.columns).mapInArrow(
        compute_partial_sums, "slot bigint, amount double"
    )
    log_likelihood, *moment_sums = (
        total for _, total in sorted(partials.groupBy("slot").sum("amount").collect())
    )
    return log_likelihood, np.reshape(
        moment_sums, (len(means), n_features + 1, n_features + 1)
    )


def _maximization_step(
    mixture: Mixture, moment_sums: np.ndarray, ridge: np.ndarray
) -> Mixture:
    soft_counts = moment_sums[:, 0, 0]
    moments = moment_sums / np.maximum(soft_counts, np.finfo(float).tiny)[:, None, None]
    shift = moments[:, 0, 1:]
    covariances = moments[:, 1:, 1:] - shift[:, :, None] * shift[:, None, :] + ridge
    return Mixture(
        mixture.columns,
        soft_counts / soft_counts.sum(),
        mixture.means + shift,
        covariances,
    )

"""Principal components of standardized features, used as plot coordinates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.vectors import dot
from tillwise.operators.moments import Moments
from tillwise.runtime import create_local_df

PLOT_AXES = ("pca_x", "pca_y")

# Loadings whose magnitudes match to this many decimals are treated as tied when choosing a component's sign.
_TIE_DECIMALS = 12


@dataclass(frozen=True)
class Projection:
    """Unit-length principal components by descending variance, one per row of ``loadings`` and name in ``axes``."""

    scaling: Moments
    axes: Sequence[str]
    loadings: np.ndarray
    variances: np.ndarray

    def project(self, standardized: DataFrame) -> DataFrame:
        """Project the z-score columns onto the components, adding one column per axis."""
        columns = self.scaling.z_columns
        return standardized.withColumns(
            {axis: dot(columns, row) for axis, row in zip(self.axes, self.loadings)}
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return each feature's loading on each component, with the component's explained variance ratio."""
        total_variance = float(np.trace(self.scaling.correlation))
        rows = [
            (
                component,
                feature,
                loading,
                variance / total_variance if total_variance else None,
            )
            for component, (row, variance) in enumerate(
                zip(self.loadings.tolist(), self.variances.tolist()), start=1
            )
            for feature, loading in zip(self.scaling.columns, row)
        ]
        return create_local_df(
            spark,
            rows,
            "component int, feature string, loading double, explained_variance_ratio double",
        )


def fit_pca(scaling: Moments, axes: Sequence[str] = PLOT_AXES) -> Projection:
    """Compute the leading principal components, each signed so that its largest-magnitude loading is positive.

    The moments used for standardization already include the covariance matrix, so the data is not scanned again.
    """
    variances, eigenvectors = np.linalg.eigh(scaling.correlation)
    loadings = eigenvectors.T[::-1][: len(axes)]
    max_abs_indices = (
        np.abs(loadings).round(_TIE_DECIMALS).argmax(axis=1, keepdims=True)
    )
    signs = np.sign(np.take_along_axis(loadings, max_abs_indices, axis=1))
    return Projection(
        scaling, axes, loadings * signs, variances[::-1][: len(axes)].clip(min=0)
    )

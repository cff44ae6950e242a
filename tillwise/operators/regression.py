"""Ordinary least squares fitted from moments, globally or per group, and regression metrics."""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.literals import map_value
from tillwise.functions.vectors import dot
from tillwise.operators.moments import (
    CONSTANT_TOLERANCE,
    Moments,
    compute_moments,
    compute_moments_by_group,
)
from tillwise.runtime import collect_at_most, create_local_df

MAX_TERMS = 1_000

# Eigenvalues below this fraction of the largest are treated as exact collinearity.
_COLLINEARITY_THRESHOLD = 1e-13

# One very large account makes frequency and spend nearly collinear, losing about -log10(eigenvalue ratio)
# digits of precision. Below this ratio, a second pass fits the residuals to recover them (iterative refinement).
_ILL_CONDITIONED_THRESHOLD = 1e-4


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per feature. ``effects`` are the coefficients per standard deviation."""

    features: Sequence[str]
    intercept: float
    coefficients: Sequence[float]
    effects: Sequence[float]

    @classmethod
    def from_moments(cls, measured: Moments) -> LinearModel:
        """Regress the last column of ``measured`` on the others.

        The normal equations are solved with the pseudo-inverse of the correlation matrix, so the fit is scale
        invariant, constant features get 0, and collinear features still give the unique least-squares predictions.
        """
        inv_corr = np.linalg.pinv(
            measured.correlation[:-1, :-1], _COLLINEARITY_THRESHOLD, hermitian=True
        )
        inv_std = measured.inverse_deviation[:-1]
        coefficients = inv_std * (inv_corr @ (inv_std * measured.covariance[:-1, -1]))
        intercept = float(measured.mean[-1] - coefficients @ measured.mean[:-1])
        effects = coefficients * measured.deviation[:-1]
        return cls(
            measured.columns[:-1],
            intercept,
            tuple(coefficients.tolist()),
            tuple(effects.tolist()),
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> LinearModel:
        """Load a model saved by :meth:`to_table`."""
        terms = {
            row.term: row
            for row in collect_at_most(table, MAX_TERMS, "the linear model")
        }
        intercept = terms.pop("intercept").coefficient
        features, coefficients, effects = zip(*terms.values())
        return cls(features, intercept, coefficients, effects)

    def refined(self, residual_moments: Moments) -> LinearModel:
        """Return a new model that adds a fit of the residuals to this one (iterative refinement)."""
        delta = LinearModel.from_moments(residual_moments)
        coefficients, effects = np.add(
            [self.coefficients, self.effects], [delta.coefficients, delta.effects]
        ).tolist()
        return LinearModel(
            self.features, self.intercept + delta.intercept, coefficients, effects
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with one row per term."""
        rows = [
            ("intercept", self.intercept, None),
            *zip(self.features, self.coefficients, self.effects),
        ]
        return create_local_df(
            spark, rows, "term string, coefficient double, effect_per_deviation double"
        )

    def prediction(self) -> Column:
        """Return the prediction as a column expression."""
        return dot(self.features, self.coefficients, self.intercept)

    def score(self, df: DataFrame, output_col: str = "predicted_ltv") -> DataFrame:
        """Add a column with the unclipped prediction."""
        return df.withColumn(output_col, self.prediction())


def fit_linear(df: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Fit an unregularized linear regression of ``label`` with an intercept, normally in one pass."""
    moments = compute_moments(df, [*features, label])
    model = LinearModel.from_moments(moments)
    if not _is_ill_conditioned(moments):
        return model
    return model.refined(
        compute_moments(
            df.withColumn(label, F.col(label) - model.prediction()), moments.columns
        )
    )


def fit_linear_by_group(
    df: DataFrame, group: str, features: Sequence[str], label: str
) -> dict[Hashable, LinearModel]:
    """Fit one model per group in a shared pass, without shuffling a group's rows to a single task."""
    columns = [*features, label]
    moments_by_group = compute_moments_by_group(df, group, columns)
    models = {
        key: LinearModel.from_moments(moments)
        for key, moments in moments_by_group.items()
    }
    if not any(map(_is_ill_conditioned, moments_by_group.values())):
        return models
    residual_moments = compute_moments_by_group(
        df.withColumn(label, F.col(label) - predict_by_group(group, models)),
        group,
        columns,
    )
    return {key: model.refined(residual_moments[key]) for key, model in models.items()}


def predict_by_group(group: str, models: Mapping[Hashable, LinearModel]) -> Column:
    """Return each row's prediction from its group's model, or null if the group has no model."""
    return map_value(
        F.col(group), {key: model.prediction() for key, model in models.items()}
    ).cast("double")


def rmse(label: str, prediction: str) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return F.sqrt(_mean_squared_error(label, prediction)).alias("rmse")


def r_squared(label: str, prediction: str) -> Column:
    """Return an aggregate expression for 1 - MSE / label variance. May be negative; null for a constant label."""
    has_variance = F.sqrt(F.var_pop(label)) > CONSTANT_TOLERANCE * F.abs(F.avg(label))
    return (
        1
        - _mean_squared_error(label, prediction)
        / F.when(has_variance, F.var_pop(label))
    ).alias("r2")


def _is_ill_conditioned(measured: Moments) -> bool:
    eigenvalues = np.linalg.eigvalsh(measured.correlation[:-1, :-1])
    return any(
        _COLLINEARITY_THRESHOLD * eigenvalues[-1]
        < value
        < _ILL_CONDITIONED_THRESHOLD * eigenvalues[-1]
        for value in eigenvalues
    )


def _mean_squared_error(label: str, prediction: str) -> Column:
    return F.avg(F.pow(F.col(label) - F.col(prediction), 2))

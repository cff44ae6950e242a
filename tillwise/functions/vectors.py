"""Vector arithmetic on a small number of feature columns and fitted parameters.

Sums are unrolled because higher-order array functions do not support whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(
    columns: Sequence[str], weights: Iterable[float], intercept: float = 0.0
) -> Column:
    """Return the dot product of ``columns`` and ``weights``, plus ``intercept``."""
    terms = [
        f"`{column}` * {_double_literal(weight)}"
        for column, weight in zip(columns, weights, strict=True)
    ]
    return F.expr(" + ".join([_double_literal(intercept), *terms]))


def squared_distance(
    columns: Sequence[str], centroid: Iterable[float], scales: Iterable[float]
) -> Column:
    """Return the squared Euclidean distance to ``centroid``, with each difference divided by its scale."""
    terms = [
        f"pow((`{column}` - {_double_literal(value)}) / {_double_literal(scale)}, 2)"
        for column, value, scale in zip(columns, centroid, scales, strict=True)
    ]
    return F.expr(" + ".join(terms))


def to_vector(columns: Iterable[Column | str]) -> Column:
    """Assemble double columns into an MLlib vector."""
    return array_to_vector(F.array(*columns))


def is_finite_vector(vector_col: str, size: int) -> Column:
    """Check whether an array has exactly ``size`` elements, none of them null, NaN or infinite."""
    # NaN sorts above infinity, and array_contains returns null if there is no match and the array contains a null.
    is_finite = (F.array_min(vector_col) > float("-inf")) & (
        F.array_max(vector_col) < float("inf")
    )
    has_no_nulls = F.array_contains(vector_col, float("inf")).isNotNull()
    return F.coalesce(
        (F.array_size(vector_col) == size) & is_finite & has_no_nulls, F.lit(False)
    )


def _double_literal(value: float) -> str:
    return f"double('{float(value)!r}')"

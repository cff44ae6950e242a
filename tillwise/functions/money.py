"""Column expressions for summing, rounding, comparing and formatting monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ABSOLUTE_TOLERANCE = 1e-6
RELATIVE_TOLERANCE = 1e-5


def price_or_null(price_col: str = "price") -> Column:
    """Replace NaN prices with null so that NaN does not propagate into sums."""
    return F.when(~F.isnan(price_col), F.col(price_col))


def total(amount: Column | str) -> Column:
    """Sum amounts, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0.0))


def round_to_cents(amount: Column | str) -> Column:
    """Round half-even to cents. Used in rankings so that floating-point error cannot break ties."""
    return F.bround(amount, 2)


def format_dollars(amount: Column | str) -> Column:
    """Format an amount as dollars, e.g. ``$12.50`` or ``$-3.20``."""
    return F.format_string("$%.2f", amount)


def nearly_equal(value: Column, expected: Column) -> Column:
    """Check whether two amounts are equal within floating-point tolerance. Null equals only null."""
    tolerance = ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * F.abs(expected)
    is_close = (F.abs(value - expected) <= tolerance) & (tolerance < float("inf"))
    return value.eqNullSafe(expected) | F.coalesce(is_close, F.lit(False))

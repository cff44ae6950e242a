"""Unpartitioned window functions for small summary tables, such as one row per segment or decile.

Spark evaluates these in a single task, so never apply them to customer-level or line-level data. Use
:mod:`tillwise.operators.ranking` instead.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def summary_total(value: Column | str) -> Column:
    """Sum ``value`` over all rows of the summary table."""
    return F.sum(value).over(Window.partitionBy())


def summary_running_total(value: Column | str, order_col: str) -> Column:
    """Return the running total of ``value``, ordered by ``order_col``."""
    return F.sum(value).over(Window.orderBy(order_col))


def summary_row_number(*order_cols: Column | str) -> Column:
    """Return the 1-based row number, ordered by ``order_cols``."""
    return F.row_number().over(Window.orderBy(*order_cols))

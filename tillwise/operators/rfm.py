"""Recency, frequency and monetary value (RFM) per customer.

Lines with a null customer ID are ignored. Frequency counts lines, including duplicates (additional units),
refunds and unpriced lines. The as-of date is not a filter, so a later purchase gives a negative recency.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import days_between, purchase_day
from tillwise.functions.money import price_or_null, total

RFM_INPUT_COLUMNS = ("customer_id", "purchase_date", "price")
RFM_FEATURES = ("recency", "frequency", "monetary")

# A purchase on the day after the as-of date also has recency -1, so use frequency to identify non-buyers.
NO_PURCHASE_DEFAULTS = {"recency": -1, "frequency": 0, "monetary": 0.0}


def drop_anonymous_lines(lines: DataFrame) -> DataFrame:
    """Drop lines with a null ``customer_id``."""
    return lines.filter("customer_id IS NOT NULL")


def line_aggregates() -> list[Column]:
    """Return expressions that aggregate lines into ``last_date``, ``frequency`` and ``monetary``."""
    return [
        F.max(purchase_day()).alias("last_date"),
        F.count("*").alias("frequency"),
        total(price_or_null()).alias("monetary"),
    ]


def merge_aggregates() -> list[Column]:
    """Return expressions that merge partial aggregates produced by :func:`line_aggregates`."""
    return [
        F.max("last_date").alias("last_date"),
        F.sum("frequency").alias("frequency"),
        total("monetary").alias("monetary"),
    ]


def aggregate_by_customer(lines: DataFrame) -> DataFrame:
    """Aggregate lines per customer. With map-side aggregation, even a skewed key shuffles one row per task."""
    return drop_anonymous_lines(lines).groupBy("customer_id").agg(*line_aggregates())


def with_recency(totals: DataFrame, as_of: date) -> DataFrame:
    """Add recency to customer totals. Recency changes daily, so stored tables keep ``last_date`` instead."""
    recency = days_between(as_of, "last_date").alias("recency")
    return totals.select("customer_id", "last_date", recency, "frequency", "monetary")


def rfm(lines: DataFrame, as_of: date, customers: DataFrame | None = None) -> DataFrame:
    """Compute RFM for every buyer, or for exactly the given ``customers``, including those with no purchases."""
    buyers = with_recency(aggregate_by_customer(lines), as_of).drop("last_date")
    if customers is None:
        return buyers
    return (
        customers.select("customer_id")
        .distinct()
        .join(buyers, "customer_id", "left")
        .fillna(NO_PURCHASE_DEFAULTS)
    )


def get_last_purchase_date(lines: DataFrame) -> date:
    """Return the latest purchase date, a suitable default for the as-of date."""
    last_date = lines.agg(F.max("purchase_date")).first()[0]
    if last_date is None:
        raise ValueError("There is no latest date: the purchase table is empty.")
    return last_date

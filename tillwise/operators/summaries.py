"""Mergeable per-customer summaries for updating features incrementally, without rescanning purchase lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import days_between
from tillwise.functions.money import price_or_null
from tillwise.operators.features import aggregate_by_category
from tillwise.operators.joins import filter_by_keys
from tillwise.operators.rfm import (
    drop_anonymous_lines,
    line_aggregates,
    merge_aggregates,
)


def summarize(lines: DataFrame) -> DataFrame:
    """Aggregate batch lines into per-customer totals and ``categories``, an array bounded by the catalogue size."""
    return (
        aggregate_by_category(lines)
        .groupBy("customer_id")
        .agg(
            *merge_aggregates(),
            F.sum("n_priced").alias("n_priced"),
            F.collect_list("category").alias("categories"),
        )
    )


def summarize_stream(lines: DataFrame) -> DataFrame:
    """Compute the same summaries as :func:`summarize` on a stream, which allows only one stateful aggregation."""
    return (
        drop_anonymous_lines(lines)
        .groupBy("customer_id")
        .agg(
            *line_aggregates(),
            F.count(price_or_null()).alias("n_priced"),
            F.collect_set("category").alias("categories"),
        )
    )


def merge_with_history(updates: DataFrame, history: DataFrame) -> DataFrame:
    """Merge each summary in ``updates`` with the same customer's summary in ``history``, if there is one."""
    return merge_summaries(updates, filter_by_keys(history, updates, "customer_id"))


def merge_summaries(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Like :func:`merge_with_history`, but ``existing`` is already filtered to the customers in ``updates``."""
    previous = existing.select("customer_id", F.struct("*").alias("earlier"))
    sums = {
        name: F.col(name) + F.zeroifnull(f"earlier.{name}")
        for name in ("frequency", "monetary", "n_priced")
    }
    merged = updates.join(previous, "customer_id", "left").withColumns(
        {
            **sums,
            "last_date": F.greatest("last_date", "earlier.last_date"),
            "categories": F.coalesce(
                F.array_union("categories", "earlier.categories"), "categories"
            ),
        }
    )
    return merged.drop("earlier")


def to_features(summaries: DataFrame, as_of: date) -> DataFrame:
    """Derive the model features that are not stored in the summaries."""
    return summaries.withColumns(
        {
            "recency": days_between(as_of, "last_date"),
            "category_diversity": F.array_size("categories").cast("bigint"),
            "avg_transaction_value": F.col("monetary")
            / F.greatest("n_priced", F.lit(1)),
        }
    )

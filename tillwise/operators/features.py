"""Customer features: RFM, category diversity, average line item value and top category.

Categories are matched exactly, so spelling variants are distinct. Null does not count as a category.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import days_between, purchase_day
from tillwise.functions.money import price_or_null, total
from tillwise.operators.rfm import (
    RFM_FEATURES,
    RFM_INPUT_COLUMNS,
    drop_anonymous_lines,
    line_aggregates,
    merge_aggregates,
)
from tillwise.runtime import materialize

FEATURE_INPUT_COLUMNS = (*RFM_INPUT_COLUMNS, "category")
SPEND_FEATURES = (*RFM_FEATURES, "category_diversity")
SEGMENT_FEATURES = (*SPEND_FEATURES, "avg_transaction_value")


@dataclass(frozen=True)
class Period:
    """A date range and the features to compute over it.

    ``after`` is exclusive and ``through`` is inclusive. Both bounds are optional.
    """

    as_of: date
    after: date | None = None
    through: date | None = None
    features: Sequence[str] = SEGMENT_FEATURES

    def holds_line(self) -> Column:
        """Return a predicate that matches line items purchased within the period."""
        in_period = F.lit(True)
        if self.after:
            in_period &= F.col("purchase_date") > self.after
        if self.through:
            in_period &= F.col("purchase_date") <= self.through
        return in_period


def compute_period_features(lines: DataFrame, **periods: Period) -> DataFrame:
    """Compute features for multiple periods in a single scan, as one struct column per period.

    Line items are aggregated by customer and category, then by customer, regardless of category cardinality.
    Returns one row per customer with a line item in any period. Empty sums, counts and means default to 0.
    """
    in_any_period = F.lit(False)
    for period in periods.values():
        in_any_period |= period.holds_line()
    aggregates = [
        column
        for name, period in periods.items()
        for column in _period_aggregates(name, period)
    ]
    category_totals_df = (
        drop_anonymous_lines(lines)
        .filter(in_any_period)
        .groupBy("customer_id", "category")
        .agg(*aggregates)
    )
    return category_totals_df.groupBy("customer_id").agg(
        *[_period_struct(name, period) for name, period in periods.items()]
    )


def select_period(customers_df: DataFrame, period_name: str) -> DataFrame:
    """Flatten one period struct from :func:`compute_period_features` and keep the customers active in that period."""
    features = {
        name: F.col(period_name)[name]
        for name in customers_df.schema[period_name].dataType.names
    }
    return customers_df.withColumns(features).filter("frequency > 0")


def compute_model_features(lines: DataFrame, as_of: date) -> DataFrame:
    """Return the five numeric features over each customer's full history, with no nulls."""
    return compute_period_features(lines, lifetime=Period(as_of)).select(
        "customer_id", "lifetime.*"
    )


def aggregate_by_category(lines: DataFrame) -> DataFrame:
    """Aggregate line items by customer and category, including those with a null category."""
    priced_count = F.count(price_or_null()).alias("n_priced")
    return (
        drop_anonymous_lines(lines)
        .groupBy("customer_id", "category")
        .agg(*line_aggregates(), priced_count)
    )


def roll_up_to_customer(
    category_totals_df: DataFrame, as_of: date | None, **extra_aggregates: Column
) -> DataFrame:
    """Roll up :func:`aggregate_by_category` output to one feature row per customer, adding ``extra_aggregates``.

    ``avg_transaction_value`` is null for customers with no priced line items. If ``as_of`` is None, the latest
    purchase date across all customers is used.
    """
    customers_df = category_totals_df.groupBy("customer_id").agg(
        *merge_aggregates(),
        F.count("category").alias("category_diversity"),
        F.try_divide(F.sum("monetary"), F.sum("n_priced")).alias(
            "avg_transaction_value"
        ),
        *[aggregate.alias(name) for name, aggregate in extra_aggregates.items()],
    )
    if as_of is None:
        customers_df = materialize(customers_df)
        as_of = customers_df.agg(F.max("last_date")).first()[0]
    features_df = customers_df.withColumn("recency", days_between(as_of, "last_date"))
    return features_df.select("customer_id", *SEGMENT_FEATURES, *extra_aggregates)


def compute_full_features(lines: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the five numeric features and the most purchased category, breaking ties by ascending category."""
    sort_key = F.when(
        F.col("category").isNotNull(), F.struct(-F.col("frequency"), "category")
    )
    return roll_up_to_customer(
        aggregate_by_category(lines), as_of, top_category=F.min(sort_key)["category"]
    )


def fill_missing_features(features_df: DataFrame) -> DataFrame:
    """Fill null ``avg_transaction_value`` with 0, the convention used by all models."""
    return features_df.fillna({"avg_transaction_value": 0.0})


def count_lines_by_category(lines: DataFrame) -> DataFrame:
    """Count line items by customer and category, with each category's share and rank for that customer."""
    grouped_lines = lines.dropna(subset=["customer_id", "category"]).groupBy(
        "customer_id", "category"
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("n_lines"), "category"
    )
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return grouped_lines.agg(F.count("*").alias("n_lines")).withColumns(
        {
            "share": F.col("n_lines") / F.sum("n_lines").over(total_window),
            "category_rank": F.row_number().over(rank_window),
        }
    )


def _period_aggregates(name: str, period: Period) -> list[Column]:
    in_period = period.holds_line()
    price = F.when(in_period, price_or_null())
    return [
        F.max(F.when(in_period, purchase_day())).alias(f"{name}_last_date"),
        F.count_if(in_period).alias(f"{name}_lines"),
        F.sum(price).alias(f"{name}_spend"),
        F.count(price).alias(f"{name}_priced"),
    ]


def _period_struct(name: str, period: Period) -> Column:
    line_count = F.col(f"{name}_lines")
    spend = total(f"{name}_spend")
    aggregates = {
        "recency": days_between(period.as_of, F.max(f"{name}_last_date")),
        "frequency": F.sum(line_count),
        "monetary": spend,
        "category_diversity": F.count(F.when(line_count > 0, F.col("category"))),
        "avg_transaction_value": spend / F.greatest(F.sum(f"{name}_priced"), F.lit(1)),
    }
    return F.struct(
        *[aggregates[feature].alias(feature) for feature in period.features]
    ).alias(name)

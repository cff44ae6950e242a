"""Dashboard datasets, aggregated in Spark to a size suitable for charting."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.money import format_dollars
from tillwise.functions.windows import summary_total
from tillwise.operators.features import SEGMENT_FEATURES, SPEND_FEATURES
from tillwise.operators.joins import lookup_join
from tillwise.operators.regression import rmse
from tillwise.operators.segments import NO_SEGMENT

HISTOGRAM_BINS = 40

_PROFILE_COLUMNS = (
    "customer_id",
    "segment_name",
    "recency",
    "frequency",
    "predicted_ltv",
)


def count_segments(segments: DataFrame) -> DataFrame:
    """Count the customers in each segment, largest first."""
    counts = segments.groupBy("segment_name").agg(F.count("*").alias("customers"))
    return counts.orderBy(F.desc("customers"), "segment_name")


def histogram(df: DataFrame, column: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count values in equal-width bins between the column's minimum and maximum, including empty bins.

    Bins include their lower edge, and the last also includes the maximum. A constant column gives a single bin.
    """
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        min_value, max_value, bins = 0.0, 0.0, 0
    elif min_value == max_value:
        bins = 1
    bin_width = (max_value - min_value) / max(bins, 1)

    def bin_edge(index: Column) -> Column:
        return F.when(index == bins, float(max_value)).otherwise(
            min_value + index * bin_width
        )

    value = F.col(column)
    approx_bin = F.floor((value - min_value) / (bin_width or 1.0))
    # Floating-point division can be off by one bin, so correct it against the reported edges.
    bin_id = (
        approx_bin
        + (value >= bin_edge(approx_bin)).cast("int")
        + (value >= bin_edge(approx_bin + 1)).cast("int")
    )
    counts = (
        df.filter(value.isNotNull())
        .groupBy(F.least(bin_id, F.lit(bins)).alias("id"))
        .count()
    )
    return (
        df.sparkSession.range(1, bins + 1, numPartitions=1)
        .join(counts, "id", "left")
        .select(
            F.col("id").cast("int").alias("bin"),
            bin_edge(F.col("id") - 1).alias("lower_edge"),
            bin_edge(F.col("id")).alias("upper_edge"),
            F.coalesce("count", F.lit(0)).alias("n_customers"),
        )
    )


def build_scatter_grid(segments: DataFrame, cells_per_unit: int) -> DataFrame:
    """Bin customers' PCA coordinates into a grid, with counts and feature means per cell and segment."""
    cells = segments.groupBy(
        F.floor(F.col("pca_x") * cells_per_unit).alias("cell_x"),
        F.floor(F.col("pca_y") * cells_per_unit).alias("cell_y"),
        "segment_name",
    )
    return cells.agg(
        F.count("*").alias("n_customers"),
        *[F.avg(name).alias(name) for name in SPEND_FEATURES],
    )


def with_segments(df: DataFrame, segments: DataFrame) -> DataFrame:
    """Join the stored ``segment_name`` to a table with few rows per customer, defaulting to ``N/A``."""
    segment_names = segments.select("customer_id", "segment_name")
    return df.join(segment_names, "customer_id", "left").fillna(
        {"segment_name": NO_SEGMENT}
    )


def select_customer_profiles(predictions: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the staff-facing profile columns and ``extra_cols`` from predictions that have a segment name."""
    return predictions.select(
        *_PROFILE_COLUMNS,
        format_dollars("predicted_ltv").alias("predicted_text"),
        *extra_cols,
    )


def look_up_customer_profiles(
    requests: DataFrame, predictions: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the customer profile for each request. Requests for unknown customers are dropped."""
    matched = lookup_join(
        requests,
        predictions.select(*_PROFILE_COLUMNS, *extra_cols),
        "customer_id",
        "inner",
    )
    profiles = select_customer_profiles(matched, *extra_cols, "request_id")
    return profiles.select("request_id", *profiles.columns[:-1])


def summarize_segment_spend(predictions: DataFrame) -> DataFrame:
    """Compare predicted and actual spend for each segment."""
    totals = predictions.groupBy("segment_name").agg(
        F.count("*").alias("n_customers"),
        F.sum("predicted_ltv").alias("predicted_total"),
        F.sum("future_spend").alias("actual_total"),
        rmse("future_spend", "predicted_ltv"),
    )
    return totals.withColumn(
        "predicted_share",
        F.try_divide("predicted_total", summary_total("predicted_total")),
    )


def build_dashboard_panels(
    segments: DataFrame, predictions: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Return all dashboard values as (``panel``, ``item``, ``measure``, ``figure``) rows, rounded for display."""
    profiles = segments.groupBy("segment_name").agg(
        *[F.avg(name).alias(name) for name in SEGMENT_FEATURES]
    )
    bins = histogram(predictions, "predicted_ltv").withColumnRenamed(
        "n_customers", "customers"
    )
    panels = [
        _build_panel(
            "sizes", count_segments(segments), "segment_name", ["customers"], decimals=0
        ),
        _build_panel(
            "profiles", profiles, "segment_name", SEGMENT_FEATURES, decimals=1
        ),
        _build_panel("models", metrics, "model", ["rmse", "r2"], decimals=3),
        _build_panel("histogram", bins, "bin", ["customers"], decimals=0),
    ]
    return reduce(DataFrame.unionByName, panels)


def _build_panel(
    name: str, df: DataFrame, item_col: str, measures: Sequence[str], decimals: int
) -> DataFrame:
    rounded = [
        F.bround(F.col(measure).cast("double"), decimals).alias(measure)
        for measure in measures
    ]
    items = df.select(
        F.lit(name).alias("panel"),
        F.col(item_col).cast("string").alias("item"),
        *rounded,
    )
    return items.unpivot(["panel", "item"], list(measures), "measure", "figure")

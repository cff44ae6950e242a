"""Approximate aggregations using mergeable sketches. Rows are scanned once and only the sketches are shuffled."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import month_start
from tillwise.functions.literals import array_literal
from tillwise.runtime import get_shuffle_partitions, create_local_df

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2_000

# 2**14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
DISTINCT_REGISTER_BITS = 14

# This many counters per reportable key keep the count error under a quarter of the reporting threshold.
COUNTERS_PER_KEY = 12

_KEY_ESTIMATE_SCHEMA = "key_text string, estimated_lines bigint"


def estimate_group_quantiles(
    df: DataFrame, group: str, features: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of each feature within each group. Every estimate is an observed value."""
    quantiles = [percentile / 100 for percentile in percentiles]
    sketches = [
        F.struct(
            F.lit(feature).alias("feature"),
            F.percentile_approx(
                F.col(feature).cast("double"), quantiles, QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        for feature in features
    ]
    return (
        df.groupBy(group)
        .agg(F.count("*").alias("n_customers"), F.array(*sketches).alias("features"))
        .select(group, "n_customers", F.inline("features"))
        .select("*", F.posexplode("estimates").alias("index", "estimate"))
        .withColumn("pct", F.get(array_literal(percentiles, "int"), "index"))
        .select(group, "feature", "pct", "n_customers", "estimate")
    )


def estimate_active_buyers(lines: DataFrame) -> DataFrame:
    """Estimate each category's distinct buyers per month and over a trailing three-month window."""
    monthly = (
        lines.dropna(subset=["customer_id", "category"])
        .groupBy(month_start("purchase_date").alias("month_start"), "category")
        .agg(
            F.count("*").alias("n_lines"),
            F.hll_sketch_agg("customer_id", DISTINCT_REGISTER_BITS).alias("seen"),
        )
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    trailing_window = (
        Window.partitionBy("category").orderBy(month_index).rangeBetween(-2, 0)
    )
    return monthly.select(
        "month_start",
        "category",
        "n_lines",
        F.hll_sketch_estimate("seen").alias("buyers"),
        F.hll_sketch_estimate(F.hll_union_agg("seen").over(trailing_window)).alias(
            "buyers_3_months"
        ),
    )


def find_heavy_hitters(
    df: DataFrame, key_cols: Mapping[str, str], min_share: float
) -> DataFrame:
    """Find the values estimated to occur in at least ``min_share`` of all rows, for each column in ``key_cols``.

    Sketches are merged in two stages so that no single task receives one from every input partition.
    """
    if df.isEmpty():
        return create_local_df(
            df.sparkSession,
            [],
            f"kind string, {_KEY_ESTIMATE_SCHEMA}, total_lines bigint",
        )
    max_heavy_hitters = math.ceil(1 / min_share)
    n_counters = max_heavy_hitters * COUNTERS_PER_KEY
    bucket = (F.spark_partition_id() % get_shuffle_partitions(df.sparkSession)).alias(
        "lane"
    )
    partial_sketches = (
        df.select(bucket, *key_cols.values())
        .groupBy("lane")
        .agg(
            F.count("*").alias("total_lines"),
            *[
                F.expr(f"approx_top_k_accumulate(`{column}`, {n_counters})").alias(
                    column
                )
                for column in key_cols.values()
            ],
        )
    )
    merged_sketches = partial_sketches.agg(
        F.sum("total_lines").alias("total_lines"),
        *[
            F.expr(f"approx_top_k_combine(`{column}`, {n_counters})").alias(column)
            for column in key_cols.values()
        ],
    )
    estimates = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.expr(f"approx_top_k_estimate(`{column}`, {2 * max_heavy_hitters})")
            .cast(f"array<struct<{_KEY_ESTIMATE_SCHEMA}>>")
            .alias("top"),
        )
        for kind, column in key_cols.items()
    ]
    return (
        merged_sketches.select("total_lines", F.inline(F.array(*estimates)))
        .select("kind", F.inline("top"), "total_lines")
        .filter(
            F.col("key_text").isNotNull()
            & (F.col("estimated_lines") >= min_share * F.col("total_lines"))
        )
    )

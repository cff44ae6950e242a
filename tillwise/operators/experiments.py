"""Randomised experiments (A/B tests) stratified by segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.defaults import SEED
from tillwise.functions.draws import digest
from tillwise.operators.joins import lookup_join
from tillwise.operators.ranking import with_row_index

# A difference of more than this many standard errors is significant at the 5% level.
CRITICAL_VALUE = 1.96


def assign_treatment_arms(customers_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Flag half of each ``cluster``, rounded up, as ``treated``, using a seeded hash for reproducibility.

    Customers are ranked globally with range partitioning, so a large cluster is never sorted in a single task.
    """
    hashed_df = customers_df.withColumn("ticket", digest(seed, "arm", "customer_id"))
    ranked_df, _ = with_row_index(hashed_df, ["cluster", "ticket", "customer_id"])
    midpoints_df = ranked_df.groupBy("cluster").agg(
        F.expr("(min(position) + max(position)) div 2").alias("middle")
    )
    is_treated = (F.col("position") <= F.col("middle")).alias("treated")
    return lookup_join(ranked_df, midpoints_df, "cluster").select(
        *customers_df.columns, is_treated
    )


def compare_arms(assignments_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Run a two-sample z-test on the mean ``outcome`` in each segment. Missing outcomes are treated as 0."""
    joined_df = assignments_df.join(outcomes_df, "customer_id", "left").fillna(
        {"outcome": 0.0}
    )
    treated, control = (
        F.when(F.col("treated") == is_treated, F.col("outcome"))
        for is_treated in (True, False)
    )
    variance = sum(
        F.try_divide(F.var_samp(arm), F.count(arm)) for arm in (treated, control)
    )
    segment_stats_df = joined_df.groupBy("cluster", "segment_name").agg(
        F.count(treated).alias("n_treated"),
        F.count(control).alias("n_control"),
        F.avg(treated).alias("mean_treated"),
        F.avg(control).alias("mean_control"),
        (F.avg(treated) - F.avg(control)).alias("difference"),
        F.sqrt(variance).alias("standard_error"),
    )
    return segment_stats_df.withColumn(
        "significant", F.abs("difference") > CRITICAL_VALUE * F.col("standard_error")
    )

"""Customer spend concentration, lapsed high-value customers and feature drift metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.money import round_to_cents, total
from tillwise.operators.ranking import rank_bands, with_row_index


def compute_spend_concentration(
    customers: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Compute the spend of the top N% of customers for each N in ``percents``, rounding customer counts up."""
    customer_spend = customers.select(
        "customer_id", "monetary", round_to_cents("monetary").alias("cents")
    )
    ranked, customer_count = with_row_index(
        customer_spend, [F.desc("cents"), "customer_id"]
    )

    def aggregate_top_percent(percent: int) -> Column:
        spend = F.when(
            F.col("position") * 100 < percent * customer_count, F.col("monetary")
        )
        return F.struct(
            F.lit(percent).alias("top_percent"),
            F.count(spend).alias("n_customers"),
            F.min(spend).alias("lowest_monetary"),
            total(spend).alias("spend"),
            F.try_divide(F.sum(spend), F.sum("monetary")).alias("spend_share"),
        )

    return ranked.agg(
        F.array(*map(aggregate_top_percent, percents)).alias("tops")
    ).select(F.inline("tops"))


def find_lapsed_top_spenders(features: DataFrame, lapse_days: int) -> DataFrame:
    """Return customers in the top spend quintile who have been inactive for at least ``lapse_days`` days.

    ``features`` should already be materialized.
    """
    spend_quintile = rank_bands(
        features, {"spend": round_to_cents("monetary")}, bands=5
    )["spend"]
    return features.filter((F.col("recency") >= lapse_days) & (spend_quintile == 5))


def compute_population_stability(
    baseline: DataFrame, current: DataFrame, features: Sequence[str], bands: int = 10
) -> DataFrame:
    """Compute the population stability index (PSI) of each feature to measure drift.

    Both inputs should already be materialized, and are binned by the exact rank bands of ``baseline``. Counts are
    smoothed by adding 0.5 to keep the PSI finite for empty bins. A PSI above about 0.25 calls for retraining.
    """
    band_exprs = rank_bands(
        baseline,
        {name: round_to_cents(F.col(name).cast("double")) for name in features},
        bands,
    )
    feature_structs = [
        F.struct(
            F.lit(name).alias("feature"),
            band_exprs[name].alias("band"),
            F.col(name).cast("double").alias("value"),
        )
        for name in features
    ]
    combined = baseline.select(*features, F.lit("before").alias("side")).union(
        current.select(*features, F.lit("after"))
    )
    counts = (
        combined.select("side", F.inline(F.array(*feature_structs)))
        .groupBy("feature", "band")
        .pivot("side", ["before", "after"])
        .agg(F.count("value").alias("n"), F.sum("value").alias("sum"))
        .fillna(0)
    )
    smoothed = (F.col(f"{side}_n") + 0.5 for side in ("before", "after"))
    baseline_share, current_share = (
        count / F.sum(count).over(Window.partitionBy("feature")) for count in smoothed
    )
    return (
        counts.withColumn(
            "shift",
            (current_share - baseline_share) * F.log(current_share / baseline_share),
        )
        .groupBy("feature")
        .agg(
            F.try_divide(F.sum("before_sum"), F.sum("before_n")).alias("mean_before"),
            F.try_divide(F.sum("after_sum"), F.sum("after_n")).alias("mean_after"),
            F.sum("shift").alias("stability_index"),
        )
    )

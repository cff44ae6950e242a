"""Jobs that apply the stored segment model without refitting it and profile the resulting segments."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.defaults import AS_OF, FIRST_TRADING_DAY, HORIZON_DAYS, SEED
from tillwise.functions.dates import month_ends, quarter_ends
from tillwise.functions.money import price_or_null, total
from tillwise.operators.affinity import category_affinity, category_recommendations
from tillwise.operators.experiments import compare_arms, assign_treatment_arms
from tillwise.operators.features import SEGMENT_FEATURES, compute_model_features
from tillwise.operators.pca import fit_pca
from tillwise.operators.reports import build_scatter_grid
from tillwise.operators.rfm import RFM_INPUT_COLUMNS
from tillwise.operators.segments import (
    compute_archetype_agreement,
    profile_clusters,
    summarize_demographics,
    build_membership_periods,
    match_nearest_archetypes,
    count_transitions,
    with_segment_name,
)
from tillwise.operators.sketches import estimate_group_quantiles
from tillwise.operators.timeline import build_snapshots
from tillwise.plans.inputs import (
    feature_lines,
    feed_lines,
    load_standardized_customers,
    load_centroids,
)
from tillwise.runtime import materialize, resolve_output_dir
from tillwise.sources.tables import ARCHETYPES, EXPERIMENT_ARMS, CUSTOMERS

PROFILE_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def assign_segments(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Assign each customer to the stored model's nearest centroid and name the clusters by spend rank."""
    segments = with_segment_name(
        materialize(_load_clustered_customers(spark, data_dir, as_of))
    )
    return segments.select(
        "customer_id", *SEGMENT_FEATURES, "cluster", "squared_distance", "segment_name"
    )


def segment_profile(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the size, spend rank and feature means of each named segment."""
    return profile_clusters(_load_clustered_customers(spark, data_dir, as_of))


def segment_sizes(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Count the customers in each named segment, largest first."""
    profiles = profile_clusters(
        _load_clustered_customers(spark, data_dir, as_of), ["monetary"]
    )
    return profiles.select("segment_name", "n_customers", "share").orderBy(
        F.desc("n_customers"), "segment_name"
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute approximate feature percentiles per segment. Unlike means, these are robust to outlier accounts."""
    return estimate_group_quantiles(
        _load_clustered_customers(spark, data_dir, as_of),
        "cluster",
        SEGMENT_FEATURES,
        PROFILE_PERCENTILES,
    )


def segment_scatter_grid(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, cells_per_unit: int = 10
) -> DataFrame:
    """Bin the customers' PCA projections into grid cells per segment, so they can be plotted at any data volume."""
    standardized, moments = load_standardized_customers(spark, data_dir, as_of)
    segments = with_segment_name(load_centroids(spark, data_dir).assign(standardized))
    return build_scatter_grid(fit_pca(moments).project(segments), cells_per_unit)


def segment_transitions(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = FIRST_TRADING_DAY,
    as_of: date = AS_OF,
) -> DataFrame:
    """Count customers' segment transitions between consecutive quarter ends."""
    snapshots = build_snapshots(
        feature_lines(spark, data_dir, as_of),
        quarter_ends(since, as_of),
        one_shuffle=True,
    )
    return count_transitions(load_centroids(spark, data_dir).assign(snapshots))


def segment_history(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = FIRST_TRADING_DAY,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build an SCD Type 2 history of each customer's segment from month-end snapshots."""
    snapshots = build_snapshots(
        feature_lines(spark, data_dir, as_of), month_ends(since, as_of)
    )
    periods = build_membership_periods(
        load_centroids(spark, data_dir).assign(snapshots)
    )
    return periods.withColumnRenamed("n_snapshots", "n_months")


def segment_category_affinity(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute each segment's category lift relative to the overall customer base."""
    return category_affinity(
        feature_lines(spark, data_dir), load_centroids(spark, data_dir), as_of
    )


def segment_category_recommendations(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, count: int = 3
) -> DataFrame:
    """Recommend categories that are popular in each customer's segment and that they have not yet purchased."""
    return category_recommendations(
        feature_lines(spark, data_dir), load_centroids(spark, data_dir), as_of, count
    )


def segment_demographics(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Break each segment down by age band and club status, for targeting."""
    return summarize_demographics(
        _load_clustered_customers(spark, data_dir, as_of),
        CUSTOMERS.read(spark, data_dir),
    )


def segment_archetype_agreement(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Validate the segments against the customers' known archetypes."""
    return compute_archetype_agreement(
        _load_clustered_customers(spark, data_dir, as_of),
        ARCHETYPES.read(spark, data_dir),
    )


def profile_based_names(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Name each cluster after the archetype with the nearest feature means, rather than by spend rank."""
    features = materialize(
        compute_model_features(feature_lines(spark, data_dir), as_of)
    )
    return match_nearest_archetypes(
        features, load_centroids(spark, data_dir), ARCHETYPES.read(spark, data_dir)
    )


def segment_ab_test(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    horizon_days: int = HORIZON_DAYS,
    seed: int = SEED,
) -> DataFrame:
    """Randomize each segment into two arms, write the assignments, and compare their feed spend after ``as_of``.

    When run before any treatment, this is an A/A test that measures the difference due to chance alone.
    """
    customers = assign_segments(spark, data_dir, as_of=as_of).select(
        "customer_id", "cluster", "segment_name"
    )
    arms = EXPERIMENT_ARMS.write(
        assign_treatment_arms(customers, seed), resolve_output_dir(spark, out_dir)
    )
    in_test_window = F.col("purchase_date").between(
        as_of + timedelta(days=1), as_of + timedelta(days=horizon_days)
    )
    by_customer = (
        feed_lines(spark, data_dir, *RFM_INPUT_COLUMNS)
        .filter(in_test_window)
        .groupBy("customer_id")
    )
    return compare_arms(arms, by_customer.agg(total(price_or_null()).alias("outcome")))


def _load_clustered_customers(
    spark: SparkSession, data_dir: str, as_of: date
) -> DataFrame:
    return load_centroids(spark, data_dir).assign(
        compute_model_features(feature_lines(spark, data_dir), as_of)
    )

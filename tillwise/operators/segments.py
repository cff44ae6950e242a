"""Naming and profiling of customer clusters. Inputs contain the five features and a ``cluster`` column."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.literals import array_literal
from tillwise.functions.parsing import empty_as_null
from tillwise.functions.windows import summary_row_number, summary_total
from tillwise.operators.centroids import MAX_CLUSTERS, Centroids
from tillwise.operators.features import SEGMENT_FEATURES
from tillwise.operators.kmeans import compute_cluster_stats
from tillwise.runtime import collect_at_most

# Segment names in descending order of mean spend. They reflect spend rank, not actual behaviour.
SEGMENT_NAMES = (
    "Loyal High-Spenders",
    "Category Loyalists",
    "Seasonal Bargain Hunters",
    "One-Time Buyers",
)
NO_SEGMENT = "N/A"

VALID_AGE_RANGE = (0, 119)


def profile_clusters(
    customers: DataFrame, features: Sequence[str] = SEGMENT_FEATURES
) -> DataFrame:
    """Return each cluster's segment name, spend rank, size and feature means.

    Clusters are ranked by mean spend, with ties going to the lower ID. Those beyond ``SEGMENT_NAMES`` are named by ID.
    """
    means = [F.avg(feature).alias(feature) for feature in features]
    clusters = customers.groupBy("cluster").agg(
        F.count("*").alias("n_customers"), *means
    )
    ranked = clusters.withColumns(
        {
            "spend_rank": summary_row_number(F.desc("monetary"), "cluster"),
            "share": F.col("n_customers") / summary_total("n_customers"),
        }
    )
    segment_name = _segment_name(F.col("spend_rank")).alias("segment_name")
    return ranked.select(
        "cluster", segment_name, "spend_rank", "n_customers", "share", *features
    )


def with_segment_name(customers: DataFrame) -> DataFrame:
    """Add ``segment_name`` as assigned by :func:`profile_clusters`. The input is read twice, so materialize it."""
    means = customers.groupBy("cluster").agg(F.avg("monetary").alias("monetary"))
    ranked_rows = collect_at_most(
        means.orderBy(F.desc("monetary"), "cluster"),
        MAX_CLUSTERS,
        "the list of clusters",
    )
    spend_rank = F.array_position(
        array_literal([row.cluster for row in ranked_rows], "bigint"), F.col("cluster")
    )
    return customers.withColumn("segment_name", _segment_name(spend_rank.cast("int")))


def summarize_demographics(customers: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Summarize each cluster by age band and club status, deduplicating ``customer_dim`` to avoid join fan-out."""
    age = F.when(F.col("age").between(*VALID_AGE_RANGE), F.col("age"))
    status = empty_as_null(
        F.translate(F.trim("club_member_status"), ascii_lowercase, ascii_uppercase)
    )
    demographics = customer_dim.groupBy("customer_id").agg(
        F.max(age).alias("age"), F.min(status).alias("status")
    )
    decade = F.col("age") - F.col("age") % 10
    age_band = F.concat(decade.cast("string"), F.lit("-"), (decade + 9).cast("string"))
    return (
        customers.join(demographics, "customer_id", "left")
        .withColumn("age_band", age_band)
        .fillna({"age_band": "unknown", "status": "UNKNOWN"})
        .groupBy("cluster", "age_band", "status")
        .agg(F.count("*").alias("n_customers"), F.avg("monetary").alias("avg_monetary"))
    )


def compute_archetype_agreement(
    customers: DataFrame, archetypes: DataFrame
) -> DataFrame:
    """Compare clusters with known archetypes by purity and the adjusted Rand index."""
    return compute_label_agreement(
        customers.join(archetypes, "customer_id"), "cluster", "archetype"
    )


def compute_label_agreement(
    customers: DataFrame, pred_col: str, true_col: str
) -> DataFrame:
    """Compute purity and the adjusted Rand index for two label columns, treating null as its own label.

    Pair counts are derived from the contingency table's cells and marginals, without enumerating pairs.
    """
    cells = (
        customers.select(pred_col, true_col)
        .toDF("cluster", "archetype")
        .groupBy("cluster", "archetype")
        .count()
    )
    cube_counts = cells.cube("cluster", "archetype").agg(
        F.grouping_id().alias("level"),
        F.sum("count").alias("n"),
        F.max("count").alias("largest"),
    )
    is_cell, is_cluster, is_archetype, is_total = (
        F.col("level") == level for level in range(4)
    )
    n_pairs = F.col("n").cast("double") * (F.col("n") - 1) / 2
    joint_pairs, a, b, all_pairs = (
        F.sum(F.when(level, n_pairs))
        for level in (is_cell, is_cluster, is_archetype, is_total)
    )
    n_customers = F.coalesce(F.sum(F.when(is_total, F.col("n"))), F.lit(0))
    return cube_counts.agg(
        n_customers.alias("n_customers"),
        F.try_divide(F.sum(F.when(is_cluster, F.col("largest"))), n_customers).alias(
            "purity"
        ),
        F.try_divide(
            2 * (joint_pairs * all_pairs - a * b),
            a * (all_pairs - b) + b * (all_pairs - a),
        ).alias("adjusted_rand"),
    )


def match_nearest_archetypes(
    features: DataFrame, model: Centroids, archetypes: DataFrame
) -> DataFrame:
    """Match each cluster's mean to the nearest archetype mean, using the cluster's own feature scales."""
    stats = compute_cluster_stats(features, model)
    archetype_means = features.join(archetypes, "customer_id").groupBy("archetype")
    archetype_means = archetype_means.agg(
        *[F.avg(feature).alias(feature) for feature in model.features]
    )
    matches = [
        F.struct(
            F.lit(cluster).cast("bigint").alias("cluster"),
            F.lit(size).cast("bigint").alias("n_customers"),
            F.min(F.struct(distance.alias("squared_distance"), "archetype")).alias(
                "nearest"
            ),
        )
        for cluster, size, distance in zip(
            model.ids, stats.sizes.tolist(), stats.recentred().distances()
        )
    ]
    clusters = archetype_means.agg(F.array(*matches).alias("matches")).select(
        F.inline("matches")
    )
    return clusters.filter("n_customers > 0").select(
        "cluster", "nearest.archetype", "nearest.squared_distance"
    )


def count_transitions(assigned_snapshots: DataFrame) -> DataFrame:
    """Count cluster transitions between consecutive snapshot dates, including self-transitions."""
    customer_window = Window.partitionBy("customer_id").orderBy("snapshot_date")
    transitions = assigned_snapshots.select(
        F.col("snapshot_date").alias("from_date"),
        F.col("cluster").alias("from_cluster"),
        F.lead("cluster").over(customer_window).alias("to_cluster"),
    )
    counts = (
        transitions.dropna(subset=["to_cluster"])
        .groupBy(*transitions.columns)
        .agg(F.count("*").alias("n_customers"))
    )
    from_cluster_total = F.sum("n_customers").over(
        Window.partitionBy("from_date", "from_cluster")
    )
    return counts.withColumn("share", F.col("n_customers") / from_cluster_total)


def build_membership_periods(assigned_snapshots: DataFrame) -> DataFrame:
    """Collapse each customer's snapshots into cluster membership periods (SCD Type 2); the last is open-ended."""
    customer_window = Window.partitionBy("customer_id").orderBy("snapshot_date")
    unbounded_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    period_starts = assigned_snapshots.withColumns(
        {
            "moved": ~F.col("cluster").eqNullSafe(
                F.lag("cluster").over(customer_window)
            ),
            "remaining": (
                F.count("*").over(unbounded_window)
                - F.row_number().over(customer_window)
                + 1
            ).cast("int"),
        }
    ).filter("moved")
    return period_starts.select(
        "customer_id",
        F.col("snapshot_date").alias("valid_from"),
        F.lead("snapshot_date").over(customer_window).alias("valid_to"),
        "cluster",
        (
            F.col("remaining") - F.lead("remaining", default=0).over(customer_window)
        ).alias("n_snapshots"),
    )


def _segment_name(spend_rank: Column) -> Column:
    predefined_name = F.try_element_at(
        array_literal(SEGMENT_NAMES, "string"), spend_rank
    )
    return F.coalesce(
        predefined_name, F.concat(F.lit("Segment "), F.col("cluster").cast("string"))
    )

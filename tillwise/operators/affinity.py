"""Category affinity per customer segment, and recommendations of categories a customer has not yet purchased."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.literals import map_value
from tillwise.operators.centroids import Centroids
from tillwise.operators.features import (
    aggregate_by_category,
    roll_up_to_customer,
    fill_missing_features,
)
from tillwise.operators.joins import lookup_join
from tillwise.operators.ranking import top_n_per_group
from tillwise.operators.summaries import summarize, to_features
from tillwise.runtime import materialize


def category_affinity(lines: DataFrame, model: Centroids, as_of: date) -> DataFrame:
    """Compute each category's share of a cluster's line items, and its lift over the overall share.

    Per-category counts stay on each customer's row through cluster assignment, which avoids a join back to the
    line items.
    """
    category_count = F.when(
        F.col("category").isNotNull(),
        F.struct("category", F.col("frequency").alias("n_lines")),
    )
    customers = fill_missing_features(
        roll_up_to_customer(
            aggregate_by_category(lines), as_of, bought=F.collect_list(category_count)
        )
    )
    pairs = (
        model.assign(customers)
        .select("cluster", F.inline("bought"))
        .groupBy("cluster", "category")
    )
    pairs = materialize(
        pairs.agg(F.sum("n_lines").alias("n_lines"), F.count("*").alias("n_buyers"))
    )
    cluster_totals = dict(pairs.groupBy("cluster").sum("n_lines").collect())
    share = F.col("n_lines") / map_value(F.col("cluster"), cluster_totals).cast(
        "bigint"
    )
    overall_share = F.sum("n_lines").over(Window.partitionBy("category")) / sum(
        cluster_totals.values()
    )
    return pairs.withColumns({"share": share, "lift": share / overall_share})


def category_recommendations(
    lines: DataFrame, model: Centroids, as_of: date, top_n: int
) -> DataFrame:
    """Recommend to each customer the ``top_n`` unpurchased categories with the most buyers in their cluster."""
    customers = model.assign(to_features(summarize(lines), as_of))
    customers = materialize(customers.select("customer_id", "cluster", "categories"))
    recommendations = F.slice(F.array_except("shortlist", "categories"), 1, top_n)
    candidate_rank = F.array_position("shortlist", F.col("category")).cast("int")
    return (
        lookup_join(
            customers,
            materialize(_rank_candidate_categories(customers, top_n)),
            "cluster",
            "inner",
        )
        .select("*", F.posexplode(recommendations).alias("pick", "category"))
        .withColumns(
            {
                "pick_rank": F.col("pick") + 1,
                "buyer_share": F.element_at("buyer_shares", candidate_rank),
            }
        )
        .select("customer_id", "pick_rank", "cluster", "category", "buyer_share")
    )


def _rank_candidate_categories(customers: DataFrame, top_n: int) -> DataFrame:
    """Rank each cluster's categories by buyer share, truncated to the ranks that could be recommended.

    Recommendations for a customer with m categories fall within the first m + ``top_n``, so truncation is lossless.
    """
    cluster_stats = (
        customers.groupBy("cluster")
        .agg(F.count("*"), F.max(F.array_size("categories")))
        .collect()
    )
    cluster_size = map_value(
        F.col("cluster"), {cluster: size for cluster, size, _ in cluster_stats}
    ).cast("bigint")
    max_candidates = top_n + max(
        (max_categories for _, _, max_categories in cluster_stats), default=0
    )

    buyers = customers.select(
        "cluster", F.explode("categories").alias("category")
    ).groupBy("cluster", "category")
    top_categories = top_n_per_group(
        buyers.count(),
        "cluster",
        [F.desc("count"), "category"],
        max_candidates,
        "place",
    )
    entries = F.sort_array(
        F.collect_list(
            F.struct(
                "place", "category", (F.col("count") / cluster_size).alias("share")
            )
        )
    )
    candidates = top_categories.groupBy("cluster").agg(
        entries["category"], entries["share"]
    )
    return candidates.toDF("cluster", "shortlist", "buyer_shares")

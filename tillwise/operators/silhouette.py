"""Silhouette scores: how much closer points are to their own cluster than to the nearest other cluster.

A point's score is (b - a) / max(a, b), where ``a`` is its mean distance to the rest of its cluster and ``b``
is its smallest mean distance to another cluster. Points in singleton clusters score 0.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.defaults import SEED
from tillwise.functions.draws import digest
from tillwise.functions.literals import map_value
from tillwise.functions.vectors import squared_distance
from tillwise.functions.windows import summary_total
from tillwise.operators.kernels import as_matrix, sum_distances_by_cluster

SAMPLE_SIZE = 10_000

# Cap the sample size because the sample is broadcast and the cost is quadratic.
MAX_SAMPLE_SIZE = 200_000


def compute_sampled_silhouettes(
    points: DataFrame,
    features: Sequence[str],
    label_cols: Sequence[str] = ("cluster",),
    size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Compute the Euclidean silhouette of each label column on one deterministic sample of customers.

    Each task computes distances from its partition to the full sample and keeps only per-cluster sums, so
    no pairwise table is materialized and all label columns reuse the distances. A sampled point with a null
    label is excluded from that column's score.
    """
    if size > MAX_SAMPLE_SIZE:
        raise ValueError(
            f"Sample at most {MAX_SAMPLE_SIZE} customers, or score all by squared_silhouettes."
        )
    spark = points.sparkSession
    n_features = len(features)
    sample = _collect_sample(
        points.select("customer_id", F.array(*features).alias("point"), *label_cols),
        size,
        seed,
    )
    cluster_masks = {
        (label_col, cluster): pc.equal(sample[label_col], cluster)
        .fill_null(False)
        .to_numpy()
        for label_col in label_cols
        for cluster in sample[label_col].drop_null().unique().to_pylist()
    }
    membership = np.array(list(cluster_masks.values()), dtype=float).T
    sample_bc = spark.sparkContext.broadcast(
        (as_matrix(sample["point"].combine_chunks(), n_features), membership)
    )

    def sum_distances(batch: pa.Array) -> pa.Array:
        return pa.array(
            list(
                sum_distances_by_cluster(as_matrix(batch, n_features), *sample_bc.value)
            )
        )

    dist_sums = spark.createDataFrame(sample).withColumn(
        "sums", F.arrow_udf(sum_distances, "array<double>")("point")
    )
    results = []
    for label_col in label_cols:
        clusters = {
            cluster: (int(mask.sum()), F.col("sums")[index])
            for index, ((name, cluster), mask) in enumerate(cluster_masks.items())
            if name == label_col
        }
        results.append(
            F.struct(
                F.lit(label_col).alias("labelling"),
                F.count(label_col).alias("n_sampled"),
                F.lit(len(clusters)).cast("bigint").alias("n_clusters"),
                F.avg(
                    F.when(F.isnotnull(label_col), _score(F.col(label_col), clusters))
                ).alias("silhouette"),
            )
        )
    return dist_sums.agg(F.array(*results).alias("results")).select(F.inline("results"))


def squared_silhouettes(points: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the squared Euclidean silhouette of each ``cluster`` over all rows, in two linear passes.

    A point's mean squared distance to a cluster is its squared distance to the cluster's mean plus the
    cluster's variance, so no pairwise distances are needed.
    """
    total_variance = sum(map(F.var_pop, features), F.lit(0.0))
    stats = (
        points.groupBy("cluster")
        .agg(F.count("*"), F.array(*map(F.avg, features)), total_variance)
        .collect()
    )
    clusters = {
        cluster: (
            size,
            size
            * (squared_distance(features, mean, np.ones(len(features))) + variance),
        )
        for cluster, size, mean, variance in stats
    }
    scores = points.groupBy("cluster").agg(
        F.count("*").alias("n_customers"),
        F.avg(_score(F.col("cluster"), clusters)).alias("cluster_silhouette"),
    )
    weighted_sum = summary_total(F.col("n_customers") * F.col("cluster_silhouette"))
    return scores.withColumn(
        "overall_silhouette", weighted_sum / summary_total("n_customers")
    )


def _score(label: Column, clusters: Mapping[int, tuple[int, Column]]) -> Column:
    """Compute a point's silhouette from per-cluster sizes and distance sums; null for fewer than two clusters."""
    if len(clusters) < 2:
        return F.lit(None).cast("double")
    intra_dist = map_value(
        label,
        {
            cluster: dist_sum / (size - 1)
            for cluster, (size, dist_sum) in clusters.items()
            if size > 1
        },
    )
    nearest_dist = F.least(
        *[
            F.when(label != cluster, dist_sum / size)
            for cluster, (size, dist_sum) in clusters.items()
        ]
    )
    return F.coalesce(
        F.try_divide(nearest_dist - intra_dist, F.greatest(intra_dist, nearest_dist)),
        F.lit(0.0),
    )


def _collect_sample(points: DataFrame, size: int, seed: int) -> pa.Table:
    """Collect the ``size`` customers with the lowest seeded hash."""
    sample_hash = digest(seed, "sample", "customer_id")

    def collect_bottom_k(candidates: DataFrame) -> pa.Table:
        ordered = candidates.withColumn("_ticket", sample_hash).orderBy(
            "_ticket", "customer_id"
        )
        return ordered.limit(size).drop("_ticket").toArrow()

    # Hashes are uniform, so pre-filter with a loose threshold to avoid every task sending its own top rows.
    fraction = (2 * size + 100) / max(points.count(), 1)
    if fraction < 0.5:
        sample = collect_bottom_k(
            points.filter(sample_hash < f"{int(fraction * 2**64):016x}")
        )
        if sample.num_rows == size:
            return sample
    return collect_bottom_k(points)

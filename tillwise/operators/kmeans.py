"""K-means fitting, warm-start refreshes and mini-batch updates. Each iteration is one aggregation by cluster."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.defaults import SEED
from tillwise.functions.literals import map_value
from tillwise.functions.vectors import to_vector
from tillwise.operators.centroids import Centroids
from tillwise.operators.learning import repartition_for_training
from tillwise.runtime import run_concurrently

# Fitting raises an error if it has not converged after this many iterations.
MAX_STEPS = 300

# K-means can converge to a poor local optimum, so it is initialized this many times with consecutive seeds.
NUM_STARTS = 4

# Grid cell width, in standard deviations, used to pre-aggregate rows for the initial approximate fit.
GRID_STEP = 0.1

# Convergence tolerance: stop when updating the centres would reduce inertia by no more than this fraction.
SETTLED_GAIN = 1e-3

# Squared distances below this are floating-point noise: the point coincides with its centre.
_INERTIA_EPSILON = 1e-18


@dataclass(frozen=True)
class ClusterStats:
    """Centroids with each cluster's size, mean and inertia (sum of squared distances)."""

    centroids: Centroids
    sizes: np.ndarray
    means: np.ndarray
    inertias: np.ndarray

    def recentred(self) -> Centroids:
        """Return the centroids moved to their cluster means. Empty clusters keep their centre."""
        return replace(self.centroids, centres=self.means)


@dataclass(frozen=True)
class WeightedCentroids:
    """Centroids with the number of customers in each cluster."""

    centroids: Centroids
    sizes: np.ndarray

    @classmethod
    def from_table(cls, table: DataFrame) -> WeightedCentroids:
        """Load a model saved by :meth:`to_table`."""
        centroids = Centroids.from_table(table)
        sizes = dict(table.select("cluster_id", "n_customers").collect())
        return cls(centroids, np.array([sizes[cluster] for cluster in centroids.ids]))

    def shifted(self, offsets: np.ndarray) -> WeightedCentroids:
        """Return a copy with each centre shifted by its row of ``offsets``."""
        return WeightedCentroids(
            replace(self.centroids, centres=self.centroids.centres + offsets),
            self.sizes,
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the centroids in the segment model table schema, plus ``n_customers``."""
        size = map_value(
            F.col("cluster_id"), dict(zip(self.centroids.ids, self.sizes.tolist()))
        )
        return self.centroids.to_table(spark).withColumn(
            "n_customers", size.cast("bigint")
        )


def compute_cluster_stats(points: DataFrame, centroids: Centroids) -> ClusterStats:
    """Assign each row to its nearest centroid and compute the size, mean and inertia of each cluster."""
    means = F.array(*map(F.avg, centroids.features))
    stats_df = (
        centroids.assign(points)
        .groupBy("cluster")
        .agg(F.count("*"), means, F.sum("squared_distance"))
    )
    k = len(centroids.ids)
    stats = ClusterStats(
        centroids, np.zeros(k, dtype=np.int64), centroids.centres.copy(), np.zeros(k)
    )
    for cluster, size, mean, inertia in stats_df.collect():
        index = centroids.ids.index(cluster)
        stats.sizes[index], stats.means[index], stats.inertias[index] = (
            size,
            mean,
            inertia,
        )
    return stats


def aggregate_to_grid(points: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Bin z-scores into a fine grid and return each cell's mean (``features``) and row count (``weight``)."""
    grid = {
        f"cell_{axis}": F.rint(F.col(column) / GRID_STEP)
        for axis, column in enumerate(columns)
    }
    aggregates = [
        F.count("*").alias("weight"),
        to_vector(map(F.avg, columns)).alias("features"),
    ]
    return repartition_for_training(
        points.withColumns(grid).groupBy(*grid).agg(*aggregates), *grid
    )


def fit_kmeans(
    points: DataFrame,
    columns: Sequence[str],
    k: int,
    seed: int = SEED,
    starts: int = NUM_STARTS,
    condensed: DataFrame | None = None,
) -> ClusterStats:
    """Fit ``k`` non-empty clusters to materialized z-scores; fewer only if there are fewer distinct points.

    MLlib trains on the :func:`aggregate_to_grid` output, which can be passed as ``condensed`` to reuse it across
    values of ``k``. The best of ``starts`` runs is then refined on the full data until convergence, which
    usually takes one pass. An empty or missing cluster is reseeded with the point farthest from its centre.
    """
    condensed = aggregate_to_grid(points, columns) if condensed is None else condensed
    centroids = Centroids.unscaled(
        columns, _fit_initial_centres(condensed, k, range(seed, seed + starts))
    )
    for _ in range(MAX_STEPS):
        stats = compute_cluster_stats(points, centroids)
        non_empty_centres = centroids.centres[stats.sizes > 0]
        if len(non_empty_centres) < k and (
            farthest_point := _find_farthest_point(points, centroids)
        ):
            centroids = Centroids.unscaled(
                columns, [*non_empty_centres, farthest_point]
            )
        elif len(non_empty_centres) < len(centroids.ids):
            centroids = Centroids.unscaled(columns, non_empty_centres)
        elif _has_converged(stats):
            return stats
        else:
            centroids = stats.recentred()
    raise RuntimeError(
        f"K-means with {k} clusters has not settled after {MAX_STEPS} steps."
    )


def refresh_centroids(
    points: DataFrame, initial_centroids: Centroids, steps: int
) -> WeightedCentroids:
    """Run up to ``steps`` Lloyd iterations from a stored model, preserving its cluster ids and scaling."""
    stats = compute_cluster_stats(points, initial_centroids)
    for _ in range(steps - 1):
        if np.array_equal(stats.means, stats.centroids.centres):
            break
        stats = compute_cluster_stats(points, stats.recentred())
    return WeightedCentroids(stats.recentred(), stats.sizes)


def mini_batch_step(
    model: WeightedCentroids, added_df: DataFrame, removed_df: DataFrame
) -> WeightedCentroids:
    """Update the means for rows added to or removed from their ``cluster``, without reading the other members."""
    centroids = model.centroids
    sizes = model.sizes.copy()
    deltas = added_df.withColumn("sign", F.lit(1)).unionByName(
        removed_df.withColumn("sign", F.lit(-1))
    )
    net_sums = F.array(
        *[F.sum(F.col(feature) * F.col("sign")) for feature in centroids.features]
    )
    sums = centroids.centres * sizes[:, None]
    for cluster, net_size, net_sum in (
        deltas.groupBy("cluster").agg(F.sum("sign"), net_sums).collect()
    ):
        index = centroids.ids.index(cluster)
        sizes[index] += net_size
        sums[index] += net_sum
    centres = np.divide(
        sums, sizes[:, None], out=centroids.centres.copy(), where=sizes[:, None] > 0
    )
    return WeightedCentroids(replace(centroids, centres=centres), sizes)


def _fit_initial_centres(
    condensed: DataFrame, k: int, seeds: Sequence[int]
) -> list[np.ndarray]:
    first_cells = condensed.take(k + 1)
    if len(first_cells) <= k:
        return [cell.features.toArray() for cell in first_cells]
    estimators = [
        KMeans(k=k, seed=seed, weightCol="weight", tol=GRID_STEP / 10) for seed in seeds
    ]
    models = run_concurrently(
        condensed.sparkSession,
        *[partial(estimator.fit, condensed) for estimator in estimators],
    )
    return min(models, key=lambda model: model.summary.trainingCost).clusterCenters()


def _has_converged(stats: ClusterStats) -> bool:
    inertia_reduction = stats.sizes @ np.square(
        stats.means - stats.centroids.centres
    ).sum(axis=1)
    return (
        inertia_reduction
        <= SETTLED_GAIN * stats.inertias.sum() + _INERTIA_EPSILON * stats.sizes.sum()
    )


def _find_farthest_point(
    points: DataFrame, centroids: Centroids
) -> Sequence[float] | None:
    candidates = centroids.assign(points).filter(
        F.col("squared_distance") > _INERTIA_EPSILON
    )
    return (
        candidates.orderBy(F.desc("squared_distance"), *centroids.features)
        .select(*centroids.features)
        .first()
    )

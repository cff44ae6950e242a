"""Customer segmentation jobs: feature scaling, k-means and alternative clustering, PCA and silhouette scores."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.defaults import AS_OF, SEED
from tillwise.functions.vectors import is_finite_vector
from tillwise.operators.centroids import Centroids
from tillwise.operators.comparison import compare_clusterings
from tillwise.operators.density import density_groups
from tillwise.operators.embeddings import assign_nearest, compute_mean_vectors
from tillwise.operators.features import (
    SEGMENT_FEATURES,
    compute_full_features,
    compute_model_features,
    fill_missing_features,
)
from tillwise.operators.kmeans import aggregate_to_grid, fit_kmeans, refresh_centroids
from tillwise.operators.mixture import fit_mixture
from tillwise.operators.moments import Moments, compute_moments
from tillwise.operators.pca import PLOT_AXES, fit_pca
from tillwise.operators.segments import profile_clusters, with_segment_name
from tillwise.operators.silhouette import (
    SAMPLE_SIZE,
    compute_sampled_silhouettes,
    squared_silhouettes,
)
from tillwise.plans.inputs import (
    feature_lines,
    load_standardized_customers,
    load_centroids,
)
from tillwise.runtime import (
    materialize,
    resolve_output_dir,
    run_concurrently,
    create_local_df,
)
from tillwise.sources.tables import (
    CENTROIDS,
    EMBEDDINGS,
    METHOD_COMPARISON,
    SEGMENT_PROFILES,
    SEGMENT_QUALITY,
    SEGMENTS,
)

SEGMENT_COUNT = 4

# Density threshold: at least MIN_NEIGHBOURS points, including the point itself, within RADIUS standard deviations.
MIN_NEIGHBOURS = 10
RADIUS = 0.3

# Write new models to this output subdirectory to avoid accidentally overwriting the production model.
CANDIDATE_FOLDER = "candidate_model"


def segment_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    k: int = SEGMENT_COUNT,
    seed: int = SEED,
) -> DataFrame:
    """Cluster all customers with k-means and write their features, PCA coordinates and segment names.

    Also writes the model, segment profiles and a sampled silhouette score. Outliers are not removed,
    so a house account may form a singleton cluster.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    features = materialize(compute_full_features(feature_lines(spark, data_dir), as_of))
    features = fill_missing_features(
        features.withColumn("known_average", F.col("avg_transaction_value"))
    )
    scaling = compute_moments(features, SEGMENT_FEATURES)
    points = fit_pca(scaling).project(scaling.standardize(features))
    model = fit_kmeans(points, scaling.z_columns, k, seed).centroids
    clustered = model.assign(points)

    def write_segments() -> DataFrame:
        segments = with_segment_name(clustered).withColumns(
            {
                "avg_transaction_value": F.col("known_average"),
                "cluster": F.col("cluster").cast("int"),
            }
        )
        columns = [
            "customer_id",
            *SEGMENT_FEATURES,
            "top_category",
            "cluster",
            *PLOT_AXES,
            "segment_name",
        ]
        return SEGMENTS.write(segments.select(*columns), out_dir)

    def write_quality_metrics() -> DataFrame:
        metrics = compute_sampled_silhouettes(clustered, scaling.z_columns, seed=seed)
        return SEGMENT_QUALITY.write(metrics.drop("labelling"), out_dir)

    stored_segments, *_ = run_concurrently(
        spark,
        write_segments,
        write_quality_metrics,
        partial(SEGMENT_PROFILES.write, profile_clusters(clustered), out_dir),
        partial(_save_centroids, spark, model, scaling, out_dir),
    )
    return stored_segments


def standardized_features(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Standardize the five customer features to z-scores."""
    points, scaling = load_standardized_customers(spark, data_dir, as_of)
    return points.select("customer_id", *scaling.z_columns)


def pca_projection(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Project each customer's z-scores onto the first two principal components for plotting."""
    points, scaling = load_standardized_customers(spark, data_dir, as_of)
    return fit_pca(scaling).project(points).select("customer_id", *PLOT_AXES)


def pca_loadings(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the feature loadings and explained variance of the first two principal components."""
    features = compute_model_features(feature_lines(spark, data_dir), as_of)
    return fit_pca(compute_moments(features, SEGMENT_FEATURES)).to_table(spark)


def kmeans_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    k: int = SEGMENT_COUNT,
    seed: int = SEED,
) -> DataFrame:
    """Fit the k-means segmentation model and save it for later cluster assignment.

    Returns each cluster's centroid in z-scores, its size and its inertia.
    """
    points, scaling = load_standardized_customers(spark, data_dir, as_of)
    fit = fit_kmeans(points, scaling.z_columns, k, seed)
    _save_centroids(spark, fit.centroids, scaling, resolve_output_dir(spark, out_dir))
    rows = zip(
        fit.centroids.ids,
        fit.centroids.centres.tolist(),
        fit.sizes.tolist(),
        fit.inertias.tolist(),
    )
    return create_local_df(
        spark,
        rows,
        "cluster int, centroid array<double>, n_customers bigint, inertia double",
    )


def kmeans_warm_start(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    steps: int = 10,
) -> DataFrame:
    """Refit k-means on current data, warm-starting from the stored centroids to preserve cluster ids."""
    features = compute_model_features(feature_lines(spark, data_dir), as_of).drop(
        "customer_id"
    )
    model = refresh_centroids(
        materialize(features), load_centroids(spark, data_dir), steps
    )
    stored_centroids = CENTROIDS.write(
        model.to_table(spark),
        f"{resolve_output_dir(spark, out_dir)}/{CANDIDATE_FOLDER}",
    )
    return stored_centroids.select(
        F.col("cluster_id").alias("cluster"), *SEGMENT_FEATURES, "n_customers"
    )


def choose_k(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    max_k: int = 8,
    seed: int = SEED,
    starts: int = 1,
) -> DataFrame:
    """Fit k-means for k from 2 to ``max_k`` and select by sampled silhouette score, breaking ties by smaller k."""
    points, scaling = load_standardized_customers(spark, data_dir, as_of)
    k_values = range(2, max_k + 1)
    grid = aggregate_to_grid(points, scaling.z_columns)
    fit_tasks = [
        partial(fit_kmeans, points, scaling.z_columns, k, seed, starts, grid)
        for k in k_values
    ]
    fit_results = run_concurrently(spark, *fit_tasks)
    fits = {
        f"cluster_of_{k}": fit
        for k, fit in zip(k_values, fit_results)
        if len(fit.sizes) == k
    }
    scores = {}
    if fits:
        for label_column, fit in fits.items():
            points = fit.centroids.assign(points, label_column)
        silhouettes = compute_sampled_silhouettes(
            points, scaling.z_columns, list(fits), seed=seed
        )
        scores = dict(silhouettes.select("labelling", "silhouette").collect())
    best_name = max(
        fits,
        key=lambda name: float("-inf") if scores[name] is None else scores[name],
        default=None,
    )
    rows = [
        (
            len(fit.sizes),
            fit.centroids.centres.tolist(),
            float(fit.inertias.sum()),
            scores[name],
            name == best_name,
        )
        for name, fit in fits.items()
    ]
    schema = "k int, centroids array<array<double>>, inertia double, silhouette double, is_chosen boolean"
    return create_local_df(spark, rows, schema)


def gaussian_mixture_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    k: int = SEGMENT_COUNT,
    seed: int = SEED,
) -> DataFrame:
    """Fit a Gaussian mixture model and return each customer's segment membership probabilities."""
    points, scaling = load_standardized_customers(spark, data_dir, as_of)
    scored = fit_mixture(points, scaling, k, seed).score(points)
    return scored.select("customer_id", "component", "probabilities", "log_density")


def density_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    radius: float = RADIUS,
    min_neighbours: int = MIN_NEIGHBOURS,
) -> DataFrame:
    """Run density-based clustering with no preset cluster count, labelling unclustered customers as noise."""
    points, scaling = load_standardized_customers(spark, data_dir, as_of)
    return density_groups(points, scaling.z_columns, radius, min_neighbours)


def compare_segmentations(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    k: int = SEGMENT_COUNT,
    seed: int = SEED,
) -> DataFrame:
    """Compare k-means, Gaussian mixture and density-based clustering on cluster separation and agreement.

    Returns one row per method and customer, with the method's metrics. The metrics are also saved as a report.
    """
    points, scaling = load_standardized_customers(spark, data_dir, as_of)
    kmeans_model, mixture_model, density_labels = run_concurrently(
        spark,
        partial(fit_kmeans, points, scaling.z_columns, k, seed),
        partial(fit_mixture, points, scaling, k, seed),
        partial(density_groups, points, scaling.z_columns, RADIUS, MIN_NEIGHBOURS),
    )
    methods = {"kmeans": "cluster", "mixture": "component", "density": "group_id"}
    labels = [
        F.col(label).cast(density_labels.schema["group_id"].dataType).alias(name)
        for name, label in methods.items()
    ]
    labelled = mixture_model.score(kmeans_model.centroids.assign(points)).join(
        density_labels, "customer_id"
    )
    labelled = materialize(labelled.select("customer_id", *scaling.z_columns, *labels))
    metrics = compare_clusterings(labelled, scaling.z_columns, list(methods), seed)
    report = METHOD_COMPARISON.write(
        create_local_df(spark, metrics, METHOD_COMPARISON.schema),
        resolve_output_dir(spark, out_dir),
    )
    return labelled.unpivot("customer_id", list(methods), "method", "label").join(
        F.broadcast(report), "method"
    )


def silhouette_sampled(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Compute the stored model's Euclidean silhouette score on a deterministic sample."""
    points, scaling = load_standardized_customers(spark, data_dir, as_of)
    clustered = load_centroids(spark, data_dir).assign(points)
    return compute_sampled_silhouettes(
        clustered, scaling.z_columns, size=size, seed=seed
    ).drop("labelling")


def silhouette_squared(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute the stored model's squared Euclidean silhouette score per cluster, using all customers."""
    points, scaling = load_standardized_customers(spark, data_dir, as_of)
    return squared_silhouettes(
        load_centroids(spark, data_dir).assign(points), scaling.z_columns
    )


def nearest_centroid_vectors(
    spark: SparkSession, data_dir: str, *, width: int = 64
) -> DataFrame:
    """Assign each embedding to the nearest label centroid. Incomplete or non-finite vectors are dropped."""
    vectors = EMBEDDINGS.read(spark, data_dir).filter(
        is_finite_vector("embedding", width)
    )
    assigned = assign_nearest(
        vectors,
        "embedding",
        compute_mean_vectors(vectors, "label", "embedding", width),
        width,
    )
    return assigned.select("vec_id", "nearest_label", "squared_distance")


def _save_centroids(
    spark: SparkSession, fitted: Centroids, scaling: Moments, out_dir: str
) -> DataFrame:
    """Save centroids in the production model's format, with standard deviations as scales, plus feature means."""
    means = {
        f"{name}_mean": F.lit(mean)
        for name, mean in zip(scaling.columns, scaling.mean.tolist())
    }
    table = fitted.in_feature_units(scaling).to_table(spark).withColumns(means)
    return CENTROIDS.write(table, f"{out_dir}/{CANDIDATE_FOLDER}")

"""Test clustering, PCA and silhouette scores against brute-force NumPy implementations."""

import hashlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import shop
from tests.support import (
    assert_rows_equal,
    index_by_customer,
    query,
    squared_distances,
    compute_reference_z_scores,
)
from tillwise.operators.centroids import Centroids
from tillwise.operators.embeddings import assign_nearest
from tillwise.operators.features import SEGMENT_FEATURES, SPEND_FEATURES
from tillwise.operators.kmeans import fit_kmeans
from tillwise.operators.mixture import fit_mixture
from tillwise.operators.moments import compute_moments
from tillwise.operators.segments import SEGMENT_NAMES, profile_clusters
from tillwise.operators.silhouette import (
    compute_sampled_silhouettes,
    squared_silhouettes,
)
from tillwise.plans import clustering
from tillwise.plans.customers_sql import CUSTOMER_FEATURES
from tillwise.plans.segments import segment_scatter_grid
from tillwise.plans.segments_sql import ASSIGN_SEGMENTS
from tillwise.runtime import create_local_df
from tillwise.sources.tables import (
    CENTROIDS,
    PURCHASES,
    SEGMENT_PROFILES,
    SEGMENT_QUALITY,
)


def compute_principal_axes(points):
    _, singular_values, axes = np.linalg.svd(points, full_matrices=False)
    signs = np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])
    return (axes * signs[:, None])[:2], (
        singular_values**2 / np.sum(singular_values**2)
    )[:2]


def silhouette(points, labels):
    distances = np.sqrt(squared_distances(points, points))
    scores = []
    for label, row in zip(labels, distances):
        n_peers = np.sum(labels == label) - 1
        a = row[labels == label].sum() / max(n_peers, 1)
        b = min(
            row[labels == other_label].mean() for other_label in set(labels) - {label}
        )
        scores.append((b - a) / max(a, b) if n_peers else 0.0)
    return float(np.mean(scores))


def assert_converged(points, centroids):
    """Assert that no cluster is empty and that another centroid update would barely reduce inertia."""
    distances = squared_distances(points, centroids)
    labels = distances.argmin(axis=1)
    assert set(labels) == set(range(len(centroids)))
    means = pd.DataFrame(points).groupby(labels).transform("mean").to_numpy()
    assert np.sum((points - means) ** 2) >= 0.998 * distances.min(axis=1).sum()
    return labels, distances.min(axis=1)


def test_z_scores_use_population_stddev_and_are_zero_for_constant_columns(spark):
    df = create_local_df(spark, [(1, 0.1), (2, 0.1), (3, 0.1)], "a int, b double")
    max_z = 1.5**0.5
    scaled_df = compute_moments(df, ["a", "b"]).standardize(df)
    assert_rows_equal(
        scaled_df.select("z_a", "z_b"), [(-max_z, 0.0), (0.0, 0.0), (max_z, 0.0)]
    )


def test_compute_moments_rejects_infinite_values(spark):
    with pytest.raises(ValueError, match="not finite"):
        compute_moments(
            create_local_df(spark, [(1.0,), (float("inf"),)], "a double"), ["a"]
        )


def test_pca_loadings_and_projection_match_svd(spark, odd_dir):
    points = compute_reference_z_scores(odd_dir).to_numpy()
    axes, variance_ratios = compute_principal_axes(points)
    expected = [
        (
            component + 1,
            feature,
            float(axes[component, index]),
            float(variance_ratios[component]),
        )
        for component in range(2)
        for index, feature in enumerate(SEGMENT_FEATURES)
    ]
    assert_rows_equal(clustering.pca_loadings(spark, odd_dir), expected)
    np.testing.assert_allclose(
        index_by_customer(clustering.pca_projection(spark, odd_dir)),
        points @ axes.T,
        atol=1e-9,
    )


def test_scatter_grid_includes_every_customer(spark, odd_dir):
    points = compute_reference_z_scores(odd_dir).to_numpy()
    segments = index_by_customer(query(ASSIGN_SEGMENTS, odd_dir))
    segments[["x", "y"]] = np.floor(
        10 * points @ compute_principal_axes(points)[0].T
    ).astype(int)
    cells = segments.groupby(["x", "y", "segment_name"])
    expected = pd.concat(
        [cells.size(), cells[list(SPEND_FEATURES)].mean()], axis=1
    ).reset_index()
    assert_rows_equal(
        segment_scatter_grid(spark, odd_dir), expected.to_numpy().tolist()
    )


def test_segmentation_job_writes_features_clusters_names_reports_and_model(
    spark, odd_dir, tmp_path
):
    result_df = clustering.segment_customers(spark, odd_dir, out_dir=str(tmp_path))
    segments = index_by_customer(result_df)
    points = compute_reference_z_scores(odd_dir)
    features = index_by_customer(query(CUSTOMER_FEATURES, odd_dir))
    pd.testing.assert_frame_equal(segments[features.columns], features)
    np.testing.assert_allclose(
        segments[["pca_x", "pca_y"]],
        points @ compute_principal_axes(points)[0].T,
        atol=1e-9,
    )

    nearest = squared_distances(points, points.groupby(segments.cluster).mean()).argmin(
        axis=1
    )
    assert np.mean(nearest == segments.cluster) >= 0.98
    by_spend = (
        segments.groupby(["cluster", "segment_name"])
        .monetary.mean()
        .sort_values(ascending=False)
    )
    assert tuple(name for _, name in by_spend.index) == SEGMENT_NAMES

    score = silhouette(points, segments.cluster.to_numpy())
    assert_rows_equal(
        SEGMENT_QUALITY.read(spark, str(tmp_path)), [(len(segments), 4, score)]
    )
    sizes_df = SEGMENT_PROFILES.read(spark, str(tmp_path)).select(
        "segment_name", "n_customers"
    )
    assert_rows_equal(sizes_df, segments.segment_name.value_counts().items())

    saved_model = Centroids.from_table(
        CENTROIDS.read(spark, f"{tmp_path}/{clustering.CANDIDATE_FOLDER}")
    )
    assert (
        saved_model.assign(result_df.fillna(0.0), "again")
        .where("again <> cluster")
        .count()
        == 0
    )


def test_kmeans_converges_and_reports_cluster_sizes_and_inertia(spark, data_dir):
    fit = clustering.kmeans_fit(spark, data_dir).toPandas()
    labels, distances = assert_converged(
        compute_reference_z_scores(data_dir).to_numpy(), np.stack(fit.centroid)
    )
    assert fit.cluster.tolist() == [0, 1, 2, 3]
    assert fit.n_customers.tolist() == np.bincount(labels).tolist()
    np.testing.assert_allclose(fit.inertia, np.bincount(labels, distances), atol=1e-9)


def test_kmeans_is_deterministic_regardless_of_partitioning(spark):
    points_df = create_local_df(
        spark,
        np.random.default_rng(5).normal(size=(600, 2)).tolist(),
        "x double, y double",
    )
    partitioned_dfs = points_df.coalesce(1), points_df.repartition(5, "y")
    first, second = (
        fit_kmeans(df, ["x", "y"], 6, starts=1).centroids.centres
        for df in partitioned_dfs
    )
    np.testing.assert_allclose(first, second)


@pytest.mark.parametrize(
    ("values", "sizes"),
    [
        ([0.0] * 50 + [1.0], [1, 50]),
        ([0.0] * 50 + [0.001, 0.002, 0.003], [1, 1, 1, 50]),
    ],
    ids=["fewer points than clusters", "all in one grid cell"],
)
def test_each_distinct_point_can_form_its_own_cluster(spark, values, sizes):
    points_df = create_local_df(
        spark, [(value,) for value in values], "z double"
    ).coalesce(1)
    assert sorted(fit_kmeans(points_df, ["z"], 4).sizes) == sizes


def test_choose_k_selects_highest_silhouette(spark, odd_dir):
    trials = clustering.choose_k(spark, odd_dir).collect()
    points = compute_reference_z_scores(odd_dir).to_numpy()
    assert [(trial.k, len(trial.centroids)) for trial in trials] == [
        (k, k) for k in range(2, 9)
    ]
    for trial in trials:
        labels, distances = assert_converged(points, np.array(trial.centroids))
        assert (trial.inertia, trial.silhouette) == pytest.approx(
            (distances.sum(), silhouette(points, labels))
        )
    assert [trial for trial in trials if trial.is_chosen] == [
        max(trials, key=lambda trial: trial.silhouette)
    ]


def test_clusters_are_named_by_spend_with_ties_broken_by_lowest_id(spark):
    df = create_local_df(
        spark,
        enumerate([5.0, 50.0, 1.0, 20.0, 20.0]),
        "cluster bigint, monetary double",
    )
    names_df = profile_clusters(df, ["monetary"]).select("cluster", "segment_name")
    assert_rows_equal(names_df, [*zip([1, 3, 4, 0], SEGMENT_NAMES), (2, "Segment 2")])


def test_silhouette_samples_customers_with_lowest_hashes(spark):
    points = np.random.default_rng(1).normal(size=(2_000, 2))
    labels = (points[:, 0] > 0) + 2 * (points[:, 1] > 1)
    schema = "customer_id bigint, x double, y double, cluster int"
    df = create_local_df(
        spark, zip(range(2_000), *points.T.tolist(), labels.tolist()), schema
    )
    sample = sorted(
        range(2_000),
        key=lambda key: hashlib.md5(f"42:sample:{key}".encode()).hexdigest(),
    )[:150]
    expected = ("cluster", 150, 4, silhouette(points[sample], labels[sample]))
    assert_rows_equal(compute_sampled_silhouettes(df, ["x", "y"], size=150), [expected])


def test_silhouette_is_null_for_single_cluster(spark):
    df = create_local_df(
        spark,
        [(1, 0.0, 5), (2, 1.0, 5)],
        "customer_id bigint, x double, cluster bigint",
    )
    assert_rows_equal(compute_sampled_silhouettes(df, ["x"]), [("cluster", 2, 1, None)])
    assert_rows_equal(squared_silhouettes(df, ["x"]), [(5, 2, None, None)])


def test_assign_nearest_batches_centroids_above_broadcast_limit(spark):
    df = create_local_df(
        spark, [([1.0, 0.0],), ([1.5, 0.0],), ([9.0, 9.0],)], "vector array<double>"
    ).coalesce(1)
    centroid_rows = [(5, [2.0, 0.0]), (8, [9.0, 8.0]), (3, [0.0, 0.0])]
    centroids_df = create_local_df(
        spark, centroid_rows, "label int, centre array<double>"
    )
    assigned_df = assign_nearest(df, "vector", centroids_df, width=2, max_values=4)
    assert_rows_equal(assigned_df.drop("vector"), [(3, 1.0), (5, 0.25), (8, 1.0)])
    assert_rows_equal(
        assign_nearest(df, "vector", centroids_df.limit(0), width=2).drop("vector"),
        [(None, None)] * 3,
    )
    with pytest.raises(ValueError, match="must have 3 elements"):
        assign_nearest(df, "vector", centroids_df, width=3)


def test_mixture_recovers_overlapping_gaussians_and_scores_by_density(spark):
    sample = np.random.default_rng(2).multivariate_normal
    points = np.vstack(
        [
            sample([0, 0], [[1, 0.8], [0.8, 1]], 2_100),
            sample([2.5, 0], [[0.3, 0], [0, 0.3]], 900),
        ]
    )
    df = create_local_df(spark, points.tolist(), "x double, y double").coalesce(2)
    moments = compute_moments(df, ["x", "y"])
    mixture = fit_mixture(moments.standardize(df), moments, k=2)
    order = np.argsort(-mixture.weights)
    np.testing.assert_allclose(mixture.weights[order], [0.7, 0.3], atol=0.02)
    np.testing.assert_allclose(
        moments.mean + mixture.means[order] * moments.deviation,
        [[0, 0], [2.5, 0]],
        atol=0.1,
    )

    scored = mixture.score(moments.standardize(df)).toPandas()
    offsets = scored[moments.z_columns].to_numpy()[:, None, :] - mixture.means
    exponents = np.einsum(
        "pkd,kde,pke->pk", offsets, np.linalg.inv(mixture.covariances), offsets
    )
    densities = (
        mixture.weights
        * np.exp(-exponents / 2)
        / np.sqrt(np.linalg.det(2 * np.pi * mixture.covariances))
    )
    np.testing.assert_allclose(scored.log_density, np.log(densities.sum(axis=1)))
    np.testing.assert_allclose(
        np.stack(scored.probabilities), densities / densities.sum(axis=1, keepdims=True)
    )
    assert (scored.component == densities.argmax(axis=1)).all()


def test_mixture_outperforms_single_gaussian_despite_outlier_account(spark, odd_dir):
    scored = index_by_customer(clustering.gaussian_mixture_segments(spark, odd_dir))
    points = compute_reference_z_scores(odd_dir)
    baseline_log_density = (
        -np.linalg.slogdet(2 * np.pi * np.e * points.cov(ddof=0))[1] / 2
    )
    assert scored.index.equals(points.index)
    assert np.isfinite(scored.log_density).all()
    assert scored.log_density.mean() > baseline_log_density
    assert scored.component.nunique() > 1
    np.testing.assert_allclose(np.stack(scored.probabilities).sum(axis=1), 1)


def test_identical_customers_share_one_component(spark, tmp_path):
    data_dir = shop.write(
        tmp_path,
        {PURCHASES: [shop.line(customer, "2020-01-01") for customer in range(5)]},
    )
    scored_df = clustering.gaussian_mixture_segments(spark, data_dir)
    assert_rows_equal(
        scored_df.select("component", "probabilities", F.isnan("log_density")),
        [(0, [1.0, 0, 0, 0], False)] * 5,
    )


@pytest.mark.parametrize(
    ("module", "job"),
    [("kmeans", "kmeans_fit"), ("mixture", "gaussian_mixture_segments")],
)
def test_fit_raises_when_not_converged(spark, odd_dir, monkeypatch, module, job):
    monkeypatch.setattr(f"tillwise.operators.{module}.MAX_STEPS", 2)
    monkeypatch.setattr(f"tillwise.operators.{module}.SETTLED_GAIN", -1.0)
    with pytest.raises(RuntimeError, match="not settled after 2 steps"):
        getattr(clustering, job)(spark, odd_dir)

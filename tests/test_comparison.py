"""Test the segmentation comparison against brute-force pairwise metrics."""

import numpy as np
import pandas as pd

from tests.support import (
    assert_rows_equal,
    index_by_customer,
    squared_distances,
    compute_reference_z_scores,
)
from tests.test_density import brute_force_dbscan
from tillwise.plans.clustering import (
    compare_segmentations,
    gaussian_mixture_segments,
    segment_customers,
)
from tillwise.sources.tables import METHOD_COMPARISON


def silhouette(points, labels):
    points = points[labels.notna()]
    labels = labels.dropna().to_numpy()
    membership = labels[:, None] == np.unique(labels)
    n_peers = membership.sum(axis=0) - membership
    mean_distances = (
        np.sqrt(squared_distances(points, points)) @ membership / np.maximum(n_peers, 1)
    )
    intra_dist = mean_distances[membership]
    nearest_dist = np.where(membership, np.inf, mean_distances).min(axis=1)
    return float(
        np.mean(
            (n_peers[membership] > 0)
            * (nearest_dist - intra_dist)
            / np.maximum(intra_dist, nearest_dist)
        )
    )


def adjusted_rand(labels, other_labels):
    pairs = np.triu_indices(len(labels), 1)
    a, b = (
        np.equal.outer(*[pd.factorize(column)[0]] * 2)[pairs]
        for column in (labels, other_labels)
    )
    expected_index = a.sum() * b.mean()
    return float(
        ((a & b).sum() - expected_index) / ((a.sum() + b.sum()) / 2 - expected_index)
    )


def test_comparison_preserves_and_scores_labels_of_each_method(
    spark, medium_dir, tmp_path
):
    result_df = compare_segmentations(spark, medium_dir, out_dir=str(tmp_path))
    points = compute_reference_z_scores(medium_dir)
    labels = result_df.toPandas().pivot(
        index="customer_id", columns="method", values="label"
    )
    assert (
        labels.kmeans.tolist()
        == index_by_customer(segment_customers(spark, medium_dir)).cluster.tolist()
    )
    assert (
        labels.mixture.tolist()
        == index_by_customer(
            gaussian_mixture_segments(spark, medium_dir)
        ).component.tolist()
    )
    dbscan_labels = [
        label for _, _, label in brute_force_dbscan(points.index, points, 0.3, 10)
    ]
    np.testing.assert_array_equal(labels.density, np.array(dbscan_labels, float))

    expected = [
        (
            method,
            column.nunique(),
            float(column.isna().mean()),
            silhouette(points, column),
            adjusted_rand(column, labels.kmeans),
        )
        for method, column in labels.items()
    ]
    assert_rows_equal(result_df.drop("customer_id", "label").distinct(), expected)
    assert_rows_equal(METHOD_COMPARISON.read(spark, str(tmp_path)), expected)

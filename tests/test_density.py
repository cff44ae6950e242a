"""Test DBSCAN clustering and connected components against brute-force results."""

import random

import numpy as np
import pytest

from tests.support import (
    assert_rows_equal,
    squared_distances,
    compute_reference_z_scores,
)
from tillwise.operators.components import connected_components, relabel_by_min_node
from tillwise.operators.density import density_groups
from tillwise.plans.clustering import density_segments
from tillwise.runtime import create_local_df


def brute_force_dbscan(ids, points, radius, min_neighbours):
    ids = np.asarray(ids)
    adjacency = np.sqrt(squared_distances(points, points)) <= radius
    core_mask = adjacency.sum(axis=1) >= min_neighbours
    labels = [None] * len(ids)
    for start in np.argsort(ids):
        if core_mask[start] and labels[start] is None:
            members = np.arange(len(ids)) == start
            while (
                expanded := adjacency[members & core_mask].any(axis=0)
            ).sum() > members.sum():
                members = expanded
            for index in np.flatnonzero(members):
                labels[index] = (
                    int(ids[start]) if labels[index] is None else labels[index]
                )
    roles = [
        "core" if is_core else "noise" if label is None else "border"
        for is_core, label in zip(core_mask, labels)
    ]
    return list(zip(ids.tolist(), roles, labels))


def check_against_brute_force(spark, points, radius, min_neighbours):
    ids = random.Random(1).sample(range(-100, 10 * len(points)), len(points))
    df = create_local_df(
        spark, zip(ids, *points.T.tolist()), "customer_id bigint, x double, y double"
    ).coalesce(2)
    expected = brute_force_dbscan(ids, points, radius, min_neighbours)
    assert_rows_equal(density_groups(df, ["x", "y"], radius, min_neighbours), expected)
    return expected


@pytest.mark.parametrize(
    ("folder", "min_neighbours"), [("medium_dir", 10), ("odd_dir", 4)]
)
def test_density_segments_match_brute_force_dbscan(
    spark, request, folder, min_neighbours
):
    data_dir = request.getfixturevalue(folder)
    points = compute_reference_z_scores(data_dir)
    expected = brute_force_dbscan(points.index, points, 0.3, min_neighbours)
    assert {role for _, role, _ in expected} == {"core", "border", "noise"}
    assert_rows_equal(
        density_segments(spark, data_dir, min_neighbours=min_neighbours), expected
    )


def test_handles_duplicates_exact_radius_and_shared_border_point(spark, no_broadcast):
    chain = [[0.0, 0.0]] * 300 + [[1.0, 0.0], [2.0, 0.0], [3.0, 0.0]] + [[4.0, 0.0]] * 3
    random_points = np.random.default_rng(3).uniform(-25, -3, size=(500, 2))
    expected = check_against_brute_force(
        spark, np.vstack([chain, random_points]), radius=1.0, min_neighbours=4
    )
    assert [role for _, role, _ in expected[300:303]] == ["core", "border", "core"]
    assert expected[300][2] != expected[302][2]


def test_dense_cells_merge_only_when_within_radius(spark):
    line = np.linspace(0, 1.5, 300)[:, None] * [1, 1]
    normal = np.array([1, -1]) / 2**0.5
    # Three parallel lines just over one radius apart. A bridge point links the first to one point on the second.
    bridge = line[137] + 0.020001 * normal
    points = np.vstack([line, line + 1.02 * normal, line + 2.04 * normal, bridge])
    expected = check_against_brute_force(spark, points, radius=1.0, min_neighbours=5)
    assert len({label for _, _, label in expected}) == 2


def collect_components(spark, edges):
    labels = relabel_by_min_node(
        connected_components(
            create_local_df(spark, edges, "a bigint, b bigint").coalesce(2)
        )
    )
    return labels.table.toPandas().groupby("component").node.apply(sorted).to_dict()


def test_connected_components_of_paths_stars_and_pairs(spark, no_broadcast):
    path = [(node, node + 1) for node in range(8)]
    star = [(200, node) for node in range(100, 140)]
    components = collect_components(
        spark, [*path, *star, (300, 301), (301, 300), (400, 400)]
    )
    assert components == {
        0: list(range(9)),
        100: [*range(100, 140), 200],
        300: [300, 301],
    }


def test_long_path_of_sequential_ids_is_one_component(spark):
    assert collect_components(spark, [(node, node + 1) for node in range(20_000)]) == {
        0: list(range(20_001))
    }


def test_graph_without_edges_has_no_components(spark):
    assert collect_components(spark, []) == {}

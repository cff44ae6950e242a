"""Test M-tree search against a brute-force reference."""

import math

import numpy as np
import pytest

from tests.llm.corpus import write_test_tables, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows_equal
from tillwise.llm.mtree import MTree, inner_products
from tillwise.llm.queries import nearest_embeddings
from tillwise.llm.queries_sql import NEAREST_EMBEDDINGS
from tillwise.llm.search import top_inner_products
from tillwise.runtime import create_local_df


def check_tree_search(vectors, k, page_entries):
    tree = MTree(vectors, page_entries)
    query_ids = np.arange(0, len(vectors), 23)
    neighbour_ids, scores = tree.search(
        vectors[query_ids], k, np.column_stack([query_ids, query_ids + 1])
    )
    for query_id, actual_ids, actual_scores in zip(query_ids, neighbour_ids, scores):
        products = vectors @ vectors[query_id]
        expected_ids = [
            row_id
            for row_id in np.argsort(-products, kind="stable")[: k + 1]
            if row_id != query_id
        ][:k]
        assert actual_ids.tolist() == expected_ids and np.allclose(
            actual_scores, products[expected_ids], rtol=1e-12
        )
    return tree.distances_computed / (len(query_ids) * len(vectors))


@pytest.mark.parametrize("page_entries", [2, 7, 64])
def test_tree_search_is_exact_with_ties_duplicates_and_varying_norms(page_entries):
    rng = np.random.default_rng(page_entries)
    check_tree_search(rng.integers(-2, 3, (900, 3)), 5, page_entries)
    check_tree_search(np.zeros((200, 2), int), 3, page_entries)
    check_tree_search(
        rng.normal(size=(900, 6)) * rng.lognormal(sigma=2, size=(900, 1)),
        4,
        page_entries,
    )


def test_pruning_skips_most_distance_computations_on_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 16))
    vectors = np.repeat(
        centroids / np.linalg.norm(centroids, axis=1, keepdims=True), 250, axis=0
    )
    assert (
        check_tree_search(vectors + rng.normal(scale=0.005, size=vectors.shape), 5, 16)
        < 0.25
    )


def test_large_integer_products_are_exact_or_saturate():
    left = np.array([[2**31 + 1], [2**40], [2**40]])
    right = np.array([[2**31 + 1], [2**40], [-(2**40)]])
    assert inner_products(left, right).tolist() == [
        (2**31 + 1) ** 2,
        2**63 - 1,
        -(2**63),
    ]


def test_nearest_embeddings_matches_reference_sql(spark, medium_dir, tmp_path):
    assert_matches_sql(
        nearest_embeddings(spark, medium_dir), NEAREST_EMBEDDINGS, medium_dir
    )
    vectors = [
        [-0.001, 1.0],
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 0.0],
        [0.0, 0.0],
        [0.5, 2.0],
        [0.5, 2.0],
    ]
    edge_case_df = create_local_df(
        spark, zip(range(-50, 350, 50), vectors), "vec_id long, embedding array<float>"
    )
    assert_matches_sql(
        nearest_embeddings(spark, write_test_tables(tmp_path, embeddings=edge_case_df)),
        NEAREST_EMBEDDINGS,
        tmp_path,
    )


def test_result_is_independent_of_shard_and_block_count(spark, medium_dir):
    vectors_df = spark.read.parquet(f"{medium_dir}/embeddings.parquet")
    sharded_df = top_inner_products(
        vectors_df, vectors_df, 3, block_values=64 * 120, page_entries=8
    )
    assert_rows_equal(sharded_df, top_inner_products(vectors_df, vectors_df, 3))


def test_handles_edge_case_rows_and_empty_inputs(spark):
    rows = [(1, [2, 1]), (1, [2, 1]), (2, [3]), (3, []), (None, [9, 9])]
    vectors_df = with_conflicting_columns(
        create_local_df(spark, rows, "vec_id int, embedding array<int>")
    )
    result_df = top_inner_products(vectors_df, vectors_df.filter("vec_id < 3"), 9)
    assert_rows_equal(
        result_df,
        [(1, 1, 2, 6), (1, 2, 3, 0), (2, 1, 1, 6), (2, 2, 1, 6), (2, 3, 3, 0)],
    )
    assert_rows_equal(top_inner_products(vectors_df.limit(0), vectors_df, 2), [])
    assert_rows_equal(top_inner_products(vectors_df, vectors_df.limit(0), 2), [])

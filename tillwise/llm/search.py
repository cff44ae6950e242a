"""Exact top-k inner product search using M-trees that are built and searched on the executors.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task searches one shard's
tree for one block, and only ``k`` results per query and shard are merged. No vectors are broadcast or collected.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillwise.llm.mtree import PAGE_ENTRIES, MTree
from tillwise.operators.joins import cogroup_block_pairs
from tillwise.operators.ranking import top_n_per_group
from tillwise.runtime import get_shuffle_partitions

# Maximum number of vector components per shard or block (32 MB). Queries per block are also capped, because each
# query may be queued at every leaf of a tree.
BLOCK_VALUES = 2**22
BLOCK_QUERIES = 4_096

# Minimum shard size, in full pages, when adding shards only to increase parallelism.
_MIN_PAGES = 8


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_values: int = BLOCK_VALUES,
    page_entries: int = PAGE_ENTRIES,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``id`` and ``score`` of each query's top ``k`` vectors, breaking ties by lower id.

    Ids are integers, and a query never matches its own id. Scores are exact bigints if both inputs have integer
    vectors, otherwise doubles. Rows with a null id or vector, or a null or non-finite component, are dropped. Shorter
    vectors are zero-padded. Vector rows are not deduplicated, while rows with the same query id share one ranking.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    is_integral = all(
        isinstance(df.schema[vector_col].dataType.elementType, IntegralType)
        for df in (vectors, queries)
    )
    element_type = "bigint" if is_integral else "double"
    vectors, queries = (
        _filter_valid_vectors(
            df.select(id_col, vector_col).toDF("id", "vector"), element_type
        )
        for df in (vectors, queries)
    )
    queries = queries.distinct()
    (n_vectors, dim), (n_queries, query_dim) = (
        df.agg(
            F.count("*"), F.greatest(F.max(F.array_size("vector")), F.lit(1))
        ).first()
        for df in (vectors, queries)
    )
    dim = max(dim, query_dim)
    parallelism = min(
        get_shuffle_partitions(vectors.sparkSession),
        n_vectors // (_MIN_PAGES * page_entries),
    )
    n_shards = max(
        math.ceil(n_vectors * max(dim, page_entries) / block_values), parallelism, 1
    )
    n_blocks = max(
        math.ceil(n_queries * dim / block_values),
        math.ceil(n_queries / BLOCK_QUERIES),
        1,
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        ids = shard["id"].to_numpy()
        query_ids = block["id"].to_numpy()
        matrix = _to_matrix(shard["vector"], dim)
        row_indices = np.zeros((0, k), int)
        scores = np.zeros((0, k), matrix.dtype)
        if len(shard) and len(block):
            self_match_ranges = np.column_stack(
                [np.searchsorted(ids, query_ids, side) for side in ("left", "right")]
            )
            row_indices, scores = MTree(matrix, page_entries).search(
                _to_matrix(block["vector"], dim), k, self_match_ranges
            )
        hits = np.nonzero(row_indices >= 0)
        return pa.table(
            {
                "query_id": query_ids[hits[0]],
                "id": ids[row_indices[hits]],
                "score": scores[hits],
            }
        )

    block_pairs = cogroup_block_pairs(
        (vectors, queries), ("id", "id"), (n_shards, n_blocks)
    )
    candidates = block_pairs.applyInArrow(
        search_shard, f"query_id bigint, id bigint, score {element_type}"
    )
    top_k = top_n_per_group(candidates, "query_id", [F.desc("score"), "id"], k, "rank")
    return top_k.select("query_id", "rank", "id", "score")


def _filter_valid_vectors(df: DataFrame, element_type: str) -> DataFrame:
    all_finite = F.forall(
        "vector", lambda value: F.abs(value.cast("double")) < math.inf
    )
    typed = df.select(
        F.col("id").cast("bigint"), F.col("vector").cast(f"array<{element_type}>")
    )
    return typed.filter(F.col("id").isNotNull() & all_finite)


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dim), values.dtype)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = values
    return matrix

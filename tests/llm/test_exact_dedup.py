"""Test the extendible hash index against reference SQL and hand-computed directories."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    write_test_tables,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal
from tillwise.llm.exact_dedup import (
    assign_bucket_ids,
    build_index,
    drop_exact_duplicates,
    grow_directory,
)
from tillwise.llm.queries import exact_copies
from tillwise.llm.queries_sql import EXACT_COPIES


def test_job_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(exact_copies(spark, medium_dir), EXACT_COPIES, medium_dir)


def test_directory_growth_splits_only_overflowing_buckets():
    assert grow_directory(np.ones(8, int), capacity=8).tolist() == [0]
    local_depths = grow_directory(np.array([9, 1, 1, 1, 1, 1, 1, 1]), capacity=4)
    assert local_depths.tolist() == [3, 3, 2, 2, 1, 1, 1, 1]
    assert assign_bucket_ids(local_depths).tolist() == [0, 1, 2, 2, 3, 3, 3, 3]


def test_resolves_hash_collisions_by_comparing_bytes(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One",
        "one ",
        "é",
        "e\u0301",
        *[generate_text(seed % 40, 5) for seed in range(100)],
    ]
    docs = documents(spark, texts)
    groups = build_index(docs, key_bits=2).groups().withColumnRenamed("id", "doc_id")
    assert_matches_sql(
        groups, EXACT_COPIES, write_test_tables(tmp_path, documents=docs)
    )


def test_hot_key_is_shuffled_once_per_partition_and_supports_lookup(spark, tmp_path):
    docs = documents(
        spark, ["hot"] * 900 + [generate_text(seed, 3) for seed in range(1_800)]
    )
    index = build_index(docs, index_dir=str(tmp_path / "index"))
    pages = spark.read.parquet(f"{index.path}/pages")
    assert (
        pages.filter("id < 900 AND link IS NOT NULL").count()
        == docs.rdd.getNumPartitions()
    )
    assert max(count for _, count in pages.groupBy("bucket").count().collect()) < 450
    assert_rows_equal(index.lookup("hot"), [(899,)])
    assert_rows_equal(index.lookup("cold"), [])
    with pytest.raises(AnalysisException, match="already exists"):
        build_index(docs, index_dir=index.path)


def test_keeps_one_full_row_per_text_with_duplicate_rows_and_null_ids(spark):
    docs = with_conflicting_columns(
        documents(
            spark, ["a", "a", "a", "b", "b", None, ""], [1, 1, None, None, None, 9, 8]
        )
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(1, "a", "my kept"), (None, "b", "my kept"), (9, None, "my kept")]
    assert_rows_equal(deduplicated.select("doc_id", "text", "kept"), expected)


def test_handles_empty_input(spark):
    assert build_index(documents(spark, [])).groups().collect() == []

"""Test the join and ranking operators that avoid single-task bottlenecks from key skew and global sorts."""

import random
from bisect import bisect_left
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, get_physical_plan, session_settings
from tillwise.operators.joins import lookup_join, filter_by_keys
from tillwise.operators.ranking import (
    rank_bands,
    top_n_per_group,
    with_row_index,
    with_preceding_weight,
)
from tillwise.runtime import create_local_df


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows share one hot key and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 3 == 1, F.col("id") % 1_000
    )
    return spark.range(60_000, numPartitions=48).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    return create_local_df(
        spark,
        [*[(key, "a") for key in range(900)], (7, "b"), (None, "c")],
        "key bigint, value string",
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, no_broadcast, how):
    salted_df = lookup_join(facts, lookup, "key", how)
    unsalted_df = facts.join(F.broadcast(lookup), "key", how)
    assert_rows_equal(
        salted_df.groupBy(*salted_df.columns).count(),
        unsalted_df.groupBy(*unsalted_df.columns).count(),
    )


def test_hot_and_null_keys_are_distributed_across_partitions(
    facts, lookup, no_broadcast, many_partitions
):
    joined_df = lookup_join(facts, lookup.filter("value = 'a'"), "key")
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_join_strategy_depends_on_measured_lookup_size(
    spark, facts, lookup, monkeypatch
):
    large_lookup_df = lookup.withColumn("value", F.repeat("value", 1_000))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64KB"}):
        assert "Exchange hashpartitioning" not in get_physical_plan(
            lookup_join(facts, lookup, "key")
        )
        assert "ShuffledHashJoin" in get_physical_plan(
            lookup_join(facts, large_lookup_df, "key")
        )
        monkeypatch.setattr("tillwise.operators.joins.MAX_HASH_TABLE_BYTES", 1_000)
        assert "SortMergeJoin" in get_physical_plan(
            lookup_join(facts, large_lookup_df, "key")
        )


def test_large_key_filter_is_not_pushed_below_skewed_aggregation(spark, facts):
    # Spark estimates this DataFrame at a single row.
    keys_df = spark.range(1).select(
        F.explode(F.sequence(F.col("id"), F.lit(99_999))).alias("key")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64KB"}):
        plan = get_physical_plan(
            filter_by_keys(facts.groupBy("key").count(), keys_df, "key")
        )
    assert plan.index("Join") < plan.index("HashAggregate")


def test_row_index_is_contiguous_across_partitions(spark, many_partitions):
    values = random.Random(1).sample(range(-5_000, 5_000), 2_000)
    df = create_local_df(spark, [(value,) for value in values], "value int")
    indexed_df, count = with_row_index(df, [F.desc("value")])
    assert count == len(values)
    assert indexed_df.select(F.spark_partition_id()).distinct().count() == 8
    assert_rows_equal(
        indexed_df,
        [(value, index) for index, value in enumerate(sorted(values, reverse=True))],
    )


def test_preceding_weight_accumulates_across_partitions(spark, many_partitions):
    rows = [(value, value % 7) for value in range(500)]
    ranked_df, total = with_preceding_weight(
        create_local_df(spark, rows[::-1], "value int, weight int"), ["value"], "weight"
    )
    *prefix_sums, expected_total = accumulate((weight for _, weight in rows), initial=0)
    assert total == expected_total
    assert_rows_equal(
        ranked_df, [(*row, weight) for row, weight in zip(rows, prefix_sums)]
    )


def test_rank_bands_use_count_of_strictly_smaller_values(spark, many_partitions):
    rng = random.Random(2)
    rows = [
        (rng.choice([0, rng.randrange(-50, 50)]), rng.randrange(1_000), 3)
        for _ in range(503)
    ]
    df = create_local_df(spark, rows, "tied int, spread int, constant int")
    bands = rank_bands(df, {name: F.col(name) for name in df.columns}, bands=5)
    sorted_columns = [sorted(column) for column in zip(*rows)]
    expected = [
        [1 + 5 * rank // len(rows) for rank in map(bisect_left, sorted_columns, row)]
        for row in rows
    ]
    assert_rows_equal(
        df.select("*", *bands.values()),
        [(*row, *scores) for row, scores in zip(rows, expected)],
    )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).withColumn("odd", F.col("id") % 2),
        "odd",
        [F.desc("id")],
        2,
        "place",
    )
    assert "Partial" in get_physical_plan(top_df).split("Exchange")[1]
    assert_rows_equal(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])

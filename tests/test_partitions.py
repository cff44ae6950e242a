"""Test size-bounded partitioning and the data quality report that uses it to detect duplicates."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests import shop
from tests.support import assert_rows_equal, get_physical_plan
from tillwise.operators import partitions
from tillwise.plans.audits import history_quality_report
from tillwise.sources.tables import CUSTOMERS, PURCHASES


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_partition_size_is_bounded_for_large_skewed_input(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 1_000)
    df = spark.range(100_000).selectExpr(
        "CASE id % 10 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id END AS key", "1 AS n"
    )
    partitioned_df = partitions.partition_by_key(df, ["key"], add_up)
    stats = (
        partitioned_df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("size"), F.sum("n").alias("n"))
        .collect()
    )
    assert max(partition.size for partition in stats) < 1_200
    assert sum(partition.size for partition in stats) == 80_002
    assert sum(partition.n for partition in stats) == 100_000


def test_preaggregates_all_rows_when_hot_key_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(partitions, "MAX_HOT_KEYS", 2)
    df = spark.range(100_000).selectExpr("id % 5 AS key", "1 AS n")
    assert_rows_equal(
        partitions.partition_by_key(df, ["key"], add_up),
        [(key, 20_000) for key in range(5)],
    )


def test_full_rows_are_shuffled_once_without_partial_aggregation(spark, medium_dir):
    plan = get_physical_plan(history_quality_report(spark, medium_dir))
    (exchange_child,) = re.findall(r"Exchange .*article_id.*\n(.*)", plan)
    assert "Aggregate" not in exchange_child


@pytest.mark.parametrize("copies", [2, 20_000])
def test_duplicate_counts_are_exact_for_edge_case_rows(spark, tmp_path, copies):
    lines = [
        *[shop.line(None, "2020-05-01", shop.NAN, None)] * copies,
        shop.line(None, "2020-05-01", None, None),
        shop.line(None, "2020-05-01", shop.NAN, ""),
        *[shop.line(1, "2020-06-01", price) for price in (0.0, -0.0, None, None, -1.0)],
        *[shop.line(2, "2020-10-01")] * copies,
    ]
    data_dir = shop.write(tmp_path, {PURCHASES: lines, CUSTOMERS: [(1, 30, None)] * 2})
    assert_rows_equal(
        history_quality_report(spark, data_dir),
        [
            (
                date(2020, 5, 1),
                copies + 2,
                copies + 2,
                0,
                copies + 2,
                0,
                copies + 1,
                0,
                copies - 1,
            ),
            (date(2020, 6, 1), 5, 0, 0, 2, 1, 0, 0, 2),
            (date(2020, 10, 1), copies, 0, copies, 0, 0, 0, copies, copies - 1),
        ],
    )


def test_quality_report_is_empty_for_empty_history(spark, tmp_path):
    assert_rows_equal(
        history_quality_report(
            spark, shop.write(tmp_path, {PURCHASES: [], CUSTOMERS: []})
        ),
        [],
    )

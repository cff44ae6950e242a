"""Tests that sketch-based estimates stay within their documented error bounds."""

import pytest

from tests import shop
from tests.support import query
from tillwise.operators.features import SEGMENT_FEATURES
from tillwise.plans.audits import approx_heavy_keys
from tillwise.plans.customers import approx_active_customers
from tillwise.plans.segments import PROFILE_PERCENTILES, approx_feature_quantiles
from tillwise.plans.segments_sql import ASSIGN_SEGMENTS
from tillwise.sources.tables import PURCHASES

EXACT_BUYERS_SQL = """
WITH visits AS (
    SELECT date_trunc('month', purchase_date) AS month, category, customer_id, count(*) AS n
    FROM purchase_lines WHERE customer_id IS NOT NULL AND category IS NOT NULL GROUP BY ALL
)
SELECT month, category, sum(n) AS n_lines, count(*) AS buyers,
       (SELECT count(DISTINCT customer_id) FROM visits w
        WHERE w.category = v.category AND w.month BETWEEN v.month - INTERVAL 2 MONTH AND v.month) AS buyers_3_months
FROM visits v GROUP BY month, category
"""
EXACT_KEY_COUNTS_SQL = """
SELECT 'customer' AS kind, customer_id::VARCHAR AS key_text, count(*) AS n FROM purchase_lines GROUP BY ALL
UNION ALL SELECT 'article', article_id, count(*) FROM purchase_lines GROUP BY ALL
"""


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    clusters = query(ASSIGN_SEGMENTS, data_dir).groupby("cluster")
    estimates = approx_feature_quantiles(spark, data_dir).collect()
    assert len({row[:3] for row in estimates}) == len(clusters) * len(
        SEGMENT_FEATURES
    ) * len(PROFILE_PERCENTILES)
    for cluster, feature, percentile, count, estimate in estimates:
        diffs = clusters.get_group(cluster)[feature] - estimate
        assert count == len(diffs)
        assert diffs.abs().min() < 1e-6
        assert (diffs < -1e-6).sum() <= (percentile / 100 + 0.001) * count + 1
        assert (diffs <= 1e-6).sum() >= (percentile / 100 - 0.001) * count - 1


def test_approx_distinct_buyer_counts_are_within_three_percent(spark, data_dir):
    exact_counts = {
        (row.month.date(), row.category): row
        for row in query(EXACT_BUYERS_SQL, data_dir).itertuples()
    }
    estimates = approx_active_customers(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact_counts)
    for month, category, n_lines, *buyer_counts in estimates:
        expected = exact_counts[month, category]
        assert n_lines == expected.n_lines
        assert buyer_counts == pytest.approx(
            [expected.buyers, expected.buyers_3_months], rel=0.03, abs=1
        )


def assert_heavy_hitters(spark, data_dir):
    exact_pdf = query(EXACT_KEY_COUNTS_SQL, data_dir)
    total = exact_pdf.n.sum() // 2
    counts = exact_pdf.dropna().set_index(["kind", "key_text"]).n
    approx_pdf = (
        approx_heavy_keys(spark, data_dir)
        .toPandas()
        .set_index(["kind", "key_text"], verify_integrity=True)
    )
    assert (
        set(counts[counts >= 0.002 * total].index)
        <= set(approx_pdf.index)
        <= set(counts[counts >= 0.001 * total].index)
    )
    assert (
        approx_pdf.estimated_lines - counts[approx_pdf.index]
    ).abs().max() <= 0.0005 * total
    assert set(approx_pdf.total_lines) == {total}


def test_detects_heavy_hitters_and_excludes_null_keys(spark, data_dir):
    assert_heavy_hitters(spark, data_dir)


def test_empty_history_has_no_heavy_hitters(spark, tmp_path):
    assert approx_heavy_keys(spark, shop.write(tmp_path, {PURCHASES: []})).isEmpty()


def test_detects_heavy_hitters_when_cardinality_exceeds_sketch_size(spark, tmp_path):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 300 = 1 THEN -2 WHEN id % 1200 = 2 THEN -3 ELSE id END"
    ids_df = spark.range(300_000, numPartitions=12)
    lines_df = ids_df.selectExpr(
        f"{key_expr} AS customer_id", "string(id div 700) AS article_id"
    )
    lines_df.write.parquet(str(tmp_path / "purchase_lines.parquet"))
    assert_heavy_hitters(spark, str(tmp_path))

"""Physical plan checks for scalability: shuffle counts, partial aggregation, column pruning and predicate pushdown."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan, session_settings
from tillwise.plans import customers, segments, spend
from tillwise.plans.inputs import feature_lines


@pytest.mark.parametrize(
    ("job", "shuffles", "columns"),
    [
        (customers.customer_rfm, 1, 3),
        (spend.ltv_training_table, 2, 4),
        (spend.holdout_split, 1, 2),
        (customers.customer_features, 2, 4),
        (customers.customer_category_counts, 2, 2),
        (customers.rfm_monthly_snapshots, 2, 3),
        (customers.basket_rhythm, 2, 3),
        (segments.segment_history, 2, 4),
    ],
)
def test_purchases_are_scanned_once_and_aggregated_before_shuffle(
    spark, small_dir, job, shuffles, columns
):
    plan = get_physical_plan(job(spark, small_dir))
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert len(scanned_columns.split(",")) == columns
    assert plan.count("Exchange") == shuffles
    assert "HashAggregate" in plan.split("Exchange")[-1]
    assert "Python" not in plan


@pytest.mark.parametrize(
    "job",
    [spend.ltv_training_table, customers.customer_features, segments.segment_history],
)
def test_building_plan_does_not_read_purchases(spark, small_dir, monkeypatch, job):
    def failing_feature_lines(*args):
        return feature_lines(*args).filter(
            F.assert_true(F.isnull("purchase_date"), "a line was read").isNull()
        )

    monkeypatch.setattr(f"{job.__module__}.feature_lines", failing_feature_lines)
    result_df = job(spark, small_dir)
    with pytest.raises(Exception, match="a line was read"):
        result_df.collect()


def test_segment_transitions_shuffle_by_customer_once(spark, small_dir):
    plan = get_physical_plan(segments.segment_transitions(spark, small_dir))
    assert len(re.findall(r"Exchange .*customer_id", plan)) == 1
    assert "Broadcast" not in plan


def test_cutoff_filter_is_pushed_down_to_scan(spark, small_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(spend.ltv_training_table(spark, small_dir))
    assert "LessThanOrEqual(purchase_date,2020-09-22)" in plan
    assert "IsNotNull(customer_id)" in plan

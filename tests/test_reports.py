"""Tests for reconciliation, histograms and customer lookups, using datasets small enough to verify by hand."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests import shop
from tests.support import assert_matches_sql, assert_rows_equal, get_physical_plan
from tillwise.operators.ltv import LINEAR
from tillwise.operators.reconcile import Reconciliation
from tillwise.operators.reports import histogram
from tillwise.operators.rfm import rfm
from tillwise.plans import audits
from tillwise.plans.reporting import (
    dashboard_panels,
    look_up_customers,
    store_and_look_up_customers,
)
from tillwise.runtime import create_local_df
from tillwise.sources.tables import SEGMENTS, BEST_MODEL_PREDICTIONS, InputError


@pytest.fixture
def results_dir(tmp_path):
    predictions = [
        (1, 5, 2, 30.0, 1, 0.0, 1234.567),
        (2, 9, 1, 4.0, 1, 0.0, -0.001),
        (3, 1, 1, 1.0, 1, 0.0, 1.0),
    ]
    rows_with_model = [(*row, LINEAR) for row in predictions]
    return shop.write(
        tmp_path,
        {
            BEST_MODEL_PREDICTIONS: rows_with_model,
            SEGMENTS: [(1, 0, 3, 40.0, 1, 13.3, 0, "Segment 0")],
        },
    )


def test_reconciliation_applies_tolerance_and_flags_null_mismatches_and_missing_keys(
    spark,
):
    left_rows = [
        (1, 1, 1000.005),
        (2, 1, 1000.02),
        (3, None, None),
        (4, None, 5.0),
        (5, 1, 1.0),
        (6, 1, 1.0),
    ]
    right_rows = [
        (1, 1, 1000.0),
        (2, 1, 1000.0),
        (3, None, None),
        (4, 2, None),
        (5, 1, float("inf")),
        (7, 1, 2.0),
    ]
    dfs = [
        create_local_df(spark, rows, "key int, n int, amount double")
        for rows in (left_rows, right_rows)
    ]
    reconciliation = Reconciliation(*dfs, "key", exact=["n"], tolerant=["amount"])
    assert_rows_equal(
        reconciliation.summary(),
        [
            ("left_only", 6, 1, False),
            ("right_only", 6, 1, False),
            ("n", 5, 1, False),
            ("amount", 5, 3, False),
        ],
    )
    assert_rows_equal(
        reconciliation.examples(count=1),
        [
            ("left_only", 6, 1.0, None),
            ("right_only", 7, None, 2.0),
            ("n", 4, None, 2.0),
            ("amount", 2, 1000.02, 1000.0),
        ],
    )


def test_rfm_mismatch_raises_with_examples_and_writes_no_report(
    spark, odd_dir, tmp_path, monkeypatch
):
    def faulty_rfm(lines_df, as_of):
        rfm_df = rfm(lines_df, as_of).filter("customer_id <> 201")
        return rfm_df.withColumn(
            "frequency",
            F.col("frequency") + F.col("customer_id").between(1, 7).cast("int"),
        )

    monkeypatch.setattr(audits, "rfm", faulty_rfm)
    with pytest.raises(RuntimeError, match="8 customers differ") as exc_info:
        audits.validated_rfm(
            spark, odd_dir, out_dir=str(tmp_path), as_of=date(2021, 1, 1)
        )
    assert (
        str(exc_info.value).count("frequency"),
        str(exc_info.value).count("right_only"),
    ) == (5, 1)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (
            [0.0, 1.0, 1.0, 4.0, None],
            [(1, 0.0, 1.0, 1), (2, 1.0, 2.0, 2), (3, 2.0, 3.0, 0), (4, 3.0, 4.0, 1)],
        ),
        ([-2.5, -2.5], [(1, -2.5, -2.5, 2)]),
        ([], []),
    ],
    ids=["edges", "constant", "empty"],
)
def test_histogram(spark, values, expected):
    assert_rows_equal(
        histogram(
            create_local_df(spark, [(value,) for value in values], "x double"),
            "x",
            bins=4,
        ),
        expected,
    )


def test_histogram_counts_are_consistent_with_floating_point_bin_edges(spark):
    values = [step / 10 for step in range(41)]
    for bin_number, low, high, count in histogram(
        create_local_df(spark, zip(values), "x double"), "x"
    ).collect():
        assert count == sum(
            low <= value and (value < high or bin_number == 40) for value in values
        )


def test_customer_lookup_pushes_id_filter_down_to_scans(spark, results_dir):
    lookup_df = look_up_customers(
        spark, results_dir, customer_ids=["1", "2", "404", "guest"]
    )
    assert get_physical_plan(lookup_df).count("PushedFilters: [In(customer_id") == 2
    expected = [
        (1, "Segment 0", 5, 2, 1234.567, "$1234.57", LINEAR),
        (2, "N/A", 9, 1, -0.001, "$-0.00", LINEAR),
    ]
    assert_rows_equal(lookup_df, expected)


def test_lookup_requests_return_stored_values(spark, odd_dir, tmp_path):
    with pytest.raises(InputError, match="ltv_predictions table is missing"):
        look_up_customers(spark, str(tmp_path), requests_dir=odd_dir)
    lookup_df = store_and_look_up_customers(
        spark, odd_dir, out_dir=str(tmp_path), trees=2
    )
    expected_sql = f"""
    SELECT request_id, customer_id, segment_name, p.recency, p.frequency, predicted_ltv,
           printf('$%.2f', predicted_ltv) AS predicted_text, model
    FROM lookup_requests JOIN '{tmp_path}/ltv_predictions.parquet/*.parquet' p USING (customer_id)
    JOIN '{tmp_path}/customer_segments.parquet/*.parquet' s USING (customer_id)"""
    assert_matches_sql(lookup_df, expected_sql, odd_dir)


def test_dashboard_error_identifies_missing_input(spark, results_dir):
    with pytest.raises(InputError, match="ltv_metrics report is missing"):
        dashboard_panels(spark, results_dir)

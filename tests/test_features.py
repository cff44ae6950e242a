"""Test customer features on datasets small enough to verify by hand."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_rows_equal
from tillwise.operators.features import compute_full_features, compute_model_features
from tillwise.operators.ltv import build_training_table
from tillwise.operators.rfm import rfm
from tillwise.operators.summaries import summarize
from tillwise.operators.timeline import build_snapshots
from tillwise.plans.customers import customer_rfm
from tillwise.runtime import create_local_df
from tillwise.sources.tables import InputError

AS_OF = date(2020, 9, 22)
CUTOFF = date(2020, 6, 30)
SCHEMA = "customer_id string, purchase_date date, price double, category string"
LINES = [
    ("c1", date(2020, 6, 1), 10.0, "Shoes"),
    ("c1", date(2020, 6, 1), 10.0, "Shoes"),
    ("c1", date(2020, 6, 30), 30.0, "Bags"),
    ("c1", date(2020, 7, 1), 20.0, "Shoes"),
    ("c2", date(2020, 1, 15), 8.0, "Shoes"),
    ("c2", date(2020, 9, 22), 12.0, "Bags"),
    ("c3", date(2019, 12, 31), 5.0, None),
    ("c4", date(2020, 8, 10), float("nan"), "Hats"),
    ("c5", date(2020, 5, 1), None, "Hats"),
    ("c5", date(2020, 9, 23), 7.0, "Hats"),
    ("c6", date(2017, 6, 1), -9.0, "Bags"),
    (None, date(2020, 3, 3), 99.0, "Bags"),
]


@pytest.fixture
def lines(spark):
    return create_local_df(spark, LINES, SCHEMA)


def test_features_handle_duplicates_ties_missing_values_and_future_dates(lines):
    assert_rows_equal(
        compute_full_features(lines, AS_OF),
        [
            ("c1", 83, 4, 70.0, 2, 17.5, "Shoes"),
            ("c2", 0, 2, 20.0, 2, 10.0, "Bags"),
            ("c3", 266, 1, 5.0, 0, 5.0, None),
            ("c4", 43, 1, 0.0, 1, None, "Hats"),
            ("c5", -1, 2, 7.0, 1, 7.0, "Hats"),
            ("c6", 1209, 1, -9.0, 1, -9.0, "Bags"),
        ],
    )


def test_listed_customers_without_purchases_get_sentinel_values(spark, lines):
    customers_df = create_local_df(
        spark, [("c1",), ("c7",), ("c7",)], "customer_id string"
    )
    assert_rows_equal(
        rfm(lines, AS_OF, customers_df), [("c1", 83, 4, 70.0), ("c7", -1, 0, 0.0)]
    )


def test_feature_and_target_windows_include_their_end_dates(lines):
    assert_rows_equal(
        build_training_table(lines, CUTOFF, AS_OF),
        [
            ("c1", 0, 3, 50.0, 2, 20.0),
            ("c2", 167, 1, 8.0, 1, 12.0),
            ("c3", 182, 1, 5.0, 0, 0.0),
            ("c5", 60, 1, 0.0, 1, 0.0),
            ("c6", 1125, 1, -9.0, 1, 0.0),
        ],
    )


def test_purchases_after_cutoff_do_not_leak_into_features(spark, lines):
    future_df = create_local_df(
        spark, [(f"c{i}", date(2020, 7, 1), 500.0, "New") for i in range(9)], SCHEMA
    )
    before, after = (
        build_training_table(df, CUTOFF, AS_OF).drop("future_spend")
        for df in (lines, lines.union(future_df))
    )
    assert_rows_equal(after, before)


def test_target_window_must_end_after_cutoff(lines):
    with pytest.raises(ValueError, match="must end after the cutoff"):
        build_training_table(lines, AS_OF, CUTOFF)


def test_null_purchase_date_raises(spark):
    with pytest.raises(Exception, match="has no purchase_date"):
        rfm(create_local_df(spark, [("c1", None, 1.0, None)], SCHEMA), AS_OF).collect()


@pytest.mark.parametrize("count", [0, 64, 65, 1_000])
def test_diversity_is_exact_for_any_number_of_categories(spark, count):
    rows = [
        ("c1", AS_OF, 1.0, category) for category in [None, *map(str, range(count))]
    ] * 2
    lines_df = create_local_df(spark, rows, SCHEMA)
    assert compute_model_features(lines_df, AS_OF).first().category_diversity == count
    assert sorted(map(int, summarize(lines_df).first().categories)) == list(
        range(count)
    )


def test_reads_string_ids_timestamps_and_decimal_prices(spark, tmp_path):
    data = {
        "customer_id": ["00a", "00a"],
        "date": [datetime(2020, 9, 20, 23)] * 2,
        "price": [Decimal("1.25")] * 2,
    }
    pd.DataFrame(data).to_parquet(
        tmp_path / "purchase_lines.parquet", coerce_timestamps="us"
    )
    assert_rows_equal(customer_rfm(spark, str(tmp_path)), [("00a", 2, 2, 2.5)])


def test_errors_name_missing_tables_and_columns(spark, tmp_path):
    with pytest.raises(InputError, match="purchase_lines table is missing"):
        customer_rfm(spark, str(tmp_path))
    pd.DataFrame({"customer_id": [1]}).to_parquet(tmp_path / "purchase_lines.parquet")
    with pytest.raises(InputError, match="price, purchase_date"):
        customer_rfm(spark, str(tmp_path))


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "b", None]),
            st.dates(AS_OF - timedelta(days=12), AS_OF + timedelta(days=2)),
            st.sampled_from([None, -2.5, 0.0, 4.0]),
            st.sampled_from([None, "", "x", "X"]),
        ),
        min_size=8,
        max_size=30,
    )
)
def test_snapshots_match_point_in_time_recomputation(spark, rows):
    dates = [AS_OF - timedelta(days=days) for days in (9, 8, 3, 0)]
    expected = []
    for as_of in dates:
        for customer in "ab":
            history = [row for row in rows if row[0] == customer and row[1] <= as_of]
            prices = [price for _, _, price, _ in history if price is not None]
            if history:
                recency = (as_of - max(row[1] for row in history)).days
                diversity = len({row[3] for row in history} - {None})
                spend = sum(prices, 0.0)
                expected.append(
                    (
                        as_of,
                        customer,
                        recency,
                        len(history),
                        spend,
                        diversity,
                        spend / max(len(prices), 1),
                    )
                )
    assert_rows_equal(
        build_snapshots(create_local_df(spark, rows, SCHEMA), dates), expected
    )


@pytest.mark.parametrize(
    "copies", [0, 2, 5_000], ids=["no lines", "small accounts", "large accounts"]
)
def test_single_shuffle_snapshots_match_default_on_edge_cases(spark, copies):
    lines_df = create_local_df(
        spark,
        [*LINES, ("c1", CUTOFF, None, None), ("c1", AS_OF, float("nan"), "")] * copies,
        SCHEMA,
    )
    dates = [date(2020, 3, 31), CUTOFF, AS_OF]
    result_df = build_snapshots(lines_df, dates, one_shuffle=True)
    expected_df = build_snapshots(lines_df, dates)
    assert result_df.dtypes == expected_df.dtypes
    assert_rows_equal(result_df, expected_df)

"""Tests that synthetic customers and purchases follow their specified distributions, regardless of partitioning."""

import math
from datetime import date

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows_equal, get_data_file_mtimes
from tillwise.operators.segments import compute_archetype_agreement
from tillwise.plans.clustering import segment_customers
from tillwise.plans.ingest import synthetic_customers, synthetic_purchases
from tillwise.sources.synthetic import (
    CATEGORIES,
    generate_customers,
    generate_purchases,
)
from tillwise.sources.tables import ARCHETYPES, CUSTOMERS, LOAD_SUMMARY, PURCHASES

COUNT = 4_000


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("generated"))


@pytest.fixture(scope="module")
def customers(spark, out_dir):
    return synthetic_customers(spark, out_dir, out_dir=out_dir, count=COUNT).toPandas()


@pytest.fixture(scope="module")
def lines(spark, out_dir):
    lines = (
        synthetic_purchases(spark, out_dir, out_dir=out_dir, count=COUNT)
        .toArrow()
        .to_pandas()
    )
    return lines.assign(
        day=(pd.to_datetime(lines.purchase_date) - pd.Timestamp("2024-01-01")).dt.days
    )


@pytest.mark.parametrize(
    ("column", "shares"),
    [
        (
            "archetype",
            {
                "loyal_high_spender": 0.15,
                "seasonal_bargain": 0.35,
                "one_time": 0.3,
                "category_loyalist": 0.2,
            },
        ),
        ("club_member_status", {"ACTIVE": 0.7, "PRE-CREATE": 0.2, "LEFT CLUB": 0.1}),
        ("age", dict.fromkeys(range(18, 70), 1 / 52)),
    ],
)
def test_customer_attributes_match_expected_distribution(customers, column, shares):
    assert sorted(customers.customer_id) == list(range(1, COUNT + 1))
    counts = customers[column].value_counts(dropna=False)
    assert set(counts.index) == set(shares)
    for value, share in shares.items():
        assert abs(counts[value] - COUNT * share) <= 4 * math.sqrt(
            COUNT * share * (1 - share)
        )


@pytest.mark.parametrize(
    ("archetype", "counts", "days", "price", "favourites"),
    [
        ("loyal_high_spender", (25, 59), (700, 729), 45, 3),
        ("seasonal_bargain", (6, 14), (0, 718), 15, 2),
        ("one_time", (1, 1), (0, 529), 25, 1),
        ("category_loyalist", (15, 29), (0, 729), 35, 1),
    ],
)
def test_purchases_match_archetype_distribution(
    customers, lines, archetype, counts, days, price, favourites
):
    archetype_lines = lines[lines.archetype == archetype]
    by_customer = archetype_lines.groupby("customer_id")
    assert set(archetype_lines.customer_id) == set(
        customers.customer_id[customers.archetype == archetype]
    )
    assert (by_customer.size().min(), by_customer.size().max()) == counts
    assert by_customer.size().mean() == pytest.approx(
        sum(counts) / 2, abs=4 * by_customer.size().sem()
    )
    assert archetype_lines.day.between(*days).all()
    assert archetype_lines.day.mean() == pytest.approx(
        sum(days) / 2, abs=(days[1] - days[0]) / 20
    )
    assert archetype_lines.price.mean() == pytest.approx(
        price, abs=4 * archetype_lines.price.sem()
    )
    assert archetype_lines.price.std() == pytest.approx(0.35 * price, rel=0.08)
    assert by_customer.category.nunique().max() == favourites


def test_all_purchase_lines_are_valid(lines):
    seasonal_days = (
        lines[lines.archetype == "seasonal_bargain"].groupby("customer_id").day
    )
    assert (seasonal_days.max() - seasonal_days.min()).max() == 29
    assert lines.price.min() == 3.0
    assert (lines.price == lines.price.round(2)).all()
    assert (lines.article_id // 100_000 == lines.category.map(CATEGORIES.index)).all()
    assert set(lines.category) == set(CATEGORIES)
    assert set(lines.sales_channel_id) == {1, 2}


def test_archetypes_are_stored_separately_and_purchases_are_sorted_by_date(
    spark, customers, lines, out_dir
):
    stored_pdf = pd.concat(
        map(pd.read_parquet, sorted(get_data_file_mtimes(PURCHASES.path(out_dir))))
    )
    assert list(stored_pdf.columns) == list(PURCHASES.types)
    assert stored_pdf.purchase_date.is_monotonic_increasing
    assert pq.read_table(CUSTOMERS.path(out_dir)).column_names == list(CUSTOMERS.types)
    assert_rows_equal(
        ARCHETYPES.read(spark, out_dir),
        customers[["customer_id", "archetype"]].to_numpy().tolist(),
    )
    expected_summary = (
        len(lines),
        lines.purchase_date.min(),
        lines.purchase_date.max(),
        COUNT,
        0,
    )
    assert_rows_equal(LOAD_SUMMARY.read(spark, out_dir), [expected_summary])


def test_segmentation_recovers_ground_truth_archetypes(
    spark, customers, lines, out_dir
):
    segments_df = segment_customers(spark, out_dir, as_of=date(2025, 12, 31))
    agreement = compute_archetype_agreement(
        segments_df, ARCHETYPES.read(spark, out_dir)
    ).first()
    assert agreement.n_customers == COUNT
    assert agreement.purity > 0.8


def test_generated_rows_depend_on_seed_but_not_partitioning(spark):
    customers_df = generate_customers(spark, 100)
    assert_rows_equal(
        generate_purchases(customers_df.repartition(3, "age")),
        generate_purchases(customers_df.coalesce(1)),
    )
    assert generate_customers(spark, 100, seed=7).collect() != customers_df.collect()


def test_default_count_matches_customers_table(spark, odd_dir):
    assert (
        synthetic_customers(spark, odd_dir).count()
        == CUSTOMERS.read(spark, odd_dir).count()
    )

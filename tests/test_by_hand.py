"""Test jobs on small synthetic datasets against hand-computed expected values."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from math import log

import pytest

from tests import shop
from tests.support import assert_rows_equal
from tillwise.cli import discover_jobs
from tillwise.operators.ltv import LAST_PERIOD, LINEAR
from tillwise.sources import tables

HIGH = "Loyal High-Spenders"
LOW = "Category Loyalists"

# Customers with total spend under 45 are assigned to cluster 4, and the rest to cluster 9.
CENTROIDS = shop.make_spend_centroids({4: 10.0, 9: 80.0})


def on(month, day):
    return date(2020, month, day)


# Customer 1's cumulative spend is 20, 50, then 5 after a refund. On 31 August, 2 has been inactive for 83 days and 3 for 84.
FOUR_CUSTOMERS = {
    tables.PURCHASES: [
        shop.line(1, "2020-06-01", 10.0, "Tops"),
        shop.line(1, "2020-06-01", 10.0, "Tops"),
        shop.line(1, "2020-07-10", 30.0, "Hats"),
        shop.line(1, "2020-08-20", -45.0, "Tops"),
        shop.line(2, "2020-06-09", 20.0, "Hats"),
        shop.line(3, "2020-06-08", 100.0, "Bags"),
        shop.line(4, "2020-05-01", shop.NAN, None),
        shop.line(4, "2020-08-05", 60.0, "Hats"),
        shop.line(None, "2020-08-05", 7.0, "Tops"),
    ],
    tables.CENTROIDS: CENTROIDS,
    tables.CUSTOMERS: [
        (1, 25, " active "),
        (1, 999, "LEFT CLUB"),
        (2, 29, "ACTIVE"),
        (3, -1, ""),
        (7, 40, "ACTIVE"),
    ],
    tables.ARCHETYPES: [(1, "a"), (2, "a"), (3, "b"), (4, "c")],
    tables.REQUESTS: [
        (1, 1, datetime(2020, 7, 10, 23, 59)),
        (2, 1, datetime(2020, 7, 11)),
        (3, 2, datetime(2020, 6, 9, 12)),
        (4, None, datetime(2020, 9, 1)),
    ],
    tables.RAW_PURCHASES: [
        ("a.csv", "2020-09-20", "07", "twice", "2.5", "web"),
        ("a.csv", "2020-09-23", "07", "twice", "-1", "1"),
        ("a.csv", "2020-09-12", "7", "blank", "", "1"),
        ("a.csv", "2020-09-31", "7", "new", "1", "1"),
        ("a.csv", "2020-09-13", "7", "sound", "1,5", "1"),
        ("a.csv", "2020-09-13", "", "", "1", "1"),
    ],
    tables.ARTICLES: [
        ("twice", "Tops"),
        ("twice", "Hats"),
        ("blank", ""),
        ("sound", "Tops"),
        ("unsold", None),
    ],
    tables.ORDERS: [
        (1, 5, on(1, 1)),
        (2, 6, on(1, 11)),
        (3, None, on(2, 1)),
        (4, 7, on(3, 1)),
    ],
    tables.ORDER_LINES: [
        (1, 1, 3.0),
        (1, 2, 5.0),
        (1, 9, None),
        (2, 9, shop.NAN),
        (3, 1, 1.0),
    ],
    tables.PRODUCTS: [(1, "small"), (2, "LARGE")],
}

# Customer n spends 10 * n before the cutoff and 5 + 20 * n after it, so the fitted model is 5 + 2 * monetary.
# The holdout set contains customers 1, 3, 6 and 8.
TEN_CUSTOMERS = {
    tables.PURCHASES: [
        *[shop.line(n, "2020-05-01", 10.0 * n) for n in range(1, 11)],
        *[shop.line(n, "2020-08-01", 5.0 + 20 * n) for n in range(1, 11)],
    ],
    tables.CENTROIDS: CENTROIDS,
}

# The model trained at the 7 April cutoff is 2 * monetary. At the 30 June cutoff it predicts 60 and 120.
THREE_PERIODS = {
    tables.PURCHASES: [
        shop.line(customer_id, day, price)
        for customer_id, prices in {
            1: (10.0, 20.0, 50.0),
            2: (20.0, 40.0, 130.0),
        }.items()
        for day, price in zip(("2020-03-01", "2020-05-01", "2020-08-01"), prices)
    ]
}

OPTIONS = {
    "segment_transitions": {"as_of": on(9, 30)},
    "top_customers_per_segment": {"count": 2},
    "winback_candidates": {"as_of": on(10, 24)},
    "ltv_rolling_backtest": {"count": 2},
}

EXPECTED_FOUR_CUSTOMERS = {
    "rfm_text_keys": [("07", -1, 2, 1.5), ("7", 10, 1, 0.0)],
    "category_join_audit": [
        ("twice", "repeated", 2, 2, 2, 2),
        ("blank", "no_category", 1, 1, 0, 0),
        ("new", "unknown", 1, 0, 0, 0),
    ],
    "order_history_features": [
        (5, 10, 3, 8.0, 2, 4.0, "LARGE"),
        (6, 0, 1, 0.0, 0, None, None),
    ],
    "dataset_summary": [(9, on(5, 1), on(8, 20), 4, 5, 4)],
    "history_quality_report": [
        (on(5, 1), 1, 0, 1, 1, 0, 1, 0, 0),
        (on(6, 1), 4, 0, 0, 0, 0, 0, 0, 1),
        (on(7, 1), 1, 0, 0, 0, 0, 0, 0, 0),
        (on(8, 1), 3, 1, 1, 0, 1, 0, 0, 0),
    ],
    "encode_purchase_lines": [
        *[(0, 0, 882, 10.0), (0, 0, 882, 10.0), (0, 0, 921, 30.0), (0, 0, 962, -45.0)],
        *[
            (1, 0, 890, 20.0),
            (2, 0, 889, 100.0),
            (3, 0, 851, None),
            (3, 0, 947, 60.0),
            (None, 0, 947, 7.0),
        ],
    ],
    "customer_category_counts": [
        *[(1, "Tops", 3, 0.75, 1), (1, "Hats", 1, 0.25, 2)],
        *[(2, "Hats", 1, 1.0, 1), (3, "Bags", 1, 1.0, 1), (4, "Hats", 1, 1.0, 1)],
    ],
    "features_at_request_time": [
        (1, 1, 39, 2, 20.0, 1),
        (2, 1, 1, 3, 50.0, 2),
        (3, 2, -1, 0, 0.0, 0),
        (4, None, -1, 0, 0.0, 0),
    ],
    "basket_rhythm": [
        (1, 3, 4 / 3, 5 / 3, 40.0, 41, 2),
        (2, 1, 1.0, 20.0, None, None, 1),
        (3, 1, 1.0, 100.0, None, None, 1),
        (4, 2, 1.0, 30.0, 96.0, 96, 1),
    ],
    "cohort_value_curves": [
        (on(5, 1), 0, 1, 1, 0.0, 0.0),
        (on(5, 1), 1, 1, 0, 0.0, 0.0),
        (on(5, 1), 2, 1, 0, 0.0, 0.0),
        (on(5, 1), 3, 1, 1, 60.0, 60.0),
        (on(5, 1), 4, 1, 0, 0.0, 60.0),
        (on(6, 1), 0, 3, 3, 140.0, 140 / 3),
        (on(6, 1), 1, 3, 1, 30.0, 170 / 3),
        (on(6, 1), 2, 3, 1, -45.0, 125 / 3),
        (on(6, 1), 3, 3, 0, 0.0, 125 / 3),
    ],
    "lifecycle_counts": [
        *[(on(5, 31), "new", 1), (on(6, 30), "new", 3), (on(6, 30), "active", 1)],
        *[(on(7, 31), "active", 3), (on(7, 31), "churned", 1)],
        *[
            (on(8, 31), "active", 2),
            (on(8, 31), "churned", 1),
            (on(8, 31), "reengaged", 1),
        ],
    ],
    "kmeans_warm_start": [
        (4, 69.0, 2.5, 12.5, 1.5, 10.625, 2),
        (9, 77.0, 1.5, 80.0, 1.0, 80.0, 2),
    ],
    "segment_sizes": [(HIGH, 2, 0.5), (LOW, 2, 0.5)],
    "segment_transitions": [
        (on(6, 30), 4, 4, 2, 2 / 3),
        (on(6, 30), 4, 9, 1, 1 / 3),
        (on(6, 30), 9, 9, 1, 1.0),
    ],
    "segment_history": [
        *[
            (1, on(6, 30), on(7, 31), 4, 1),
            (1, on(7, 31), on(8, 31), 9, 1),
            (1, on(8, 31), None, 4, 1),
        ],
        *[(2, on(6, 30), None, 4, 3), (3, on(6, 30), None, 9, 3)],
        *[(4, on(5, 31), on(8, 31), 4, 3), (4, on(8, 31), None, 9, 1)],
    ],
    "segment_category_affinity": [
        (4, "Tops", 3, 1, 0.6, 1.4),
        (4, "Hats", 2, 2, 0.4, 14 / 15),
        (9, "Bags", 1, 1, 0.5, 3.5),
        (9, "Hats", 1, 1, 0.5, 7 / 6),
    ],
    "segment_category_recommendations": [
        (2, 1, 4, "Tops", 0.5),
        (3, 1, 9, "Hats", 0.5),
        (4, 1, 9, "Bags", 0.5),
    ],
    "segment_demographics": [
        (4, "20-29", "ACTIVE", 2, 12.5),
        (9, "unknown", "UNKNOWN", 2, 80.0),
    ],
    "segment_archetype_agreement": [(4, 0.75, 4 / 7)],
    "profile_based_names": [(4, "a", 0.0), (9, "b", 400.0)],
}

EXPECTED_TEN_CUSTOMERS = {
    "ltv_forward_scores": [
        (n, 52, 2, 5.0 + 30 * n, 1, 15.0 + 60 * n) for n in range(1, 11)
    ],
    "segment_value_report": [
        (LOW, 1, 25.0, 25.0, 0.0, 25 / 1150),
        (HIGH, 9, 1125.0, 1125.0, 0.0, 1125 / 1150),
    ],
    "top_customers_per_segment": [
        (HIGH, 1, 10, 615.0),
        (HIGH, 2, 9, 555.0),
        (LOW, 1, 1, 75.0),
    ],
    "ltv_decile_gains": [
        (1, 1, 165.0, 165.0, 165 / 380),
        (3, 1, 125.0, 125.0, 290 / 380),
        (6, 1, 65.0, 65.0, 355 / 380),
        (8, 1, 25.0, 25.0, 1.0),
    ],
    "spend_concentration": [
        *[(percent, 1, 305.0, 305.0, 305 / 1700) for percent in (1, 5, 10)],
        (20, 2, 275.0, 580.0, 580 / 1700),
        (50, 5, 185.0, 1225.0, 1225 / 1700),
    ],
    "winback_candidates": [
        (9, 84, 2, 275.0, 1, 137.5, "Tops"),
        (10, 84, 2, 305.0, 1, 152.5, "Tops"),
    ],
    # Each spend decile has one customer at baseline. Later, six are empty, three have one and the top decile has seven.
    "ltv_feature_drift": [
        ("recency", 60.0, 52.0, 0.0),
        ("frequency", 1.0, 2.0, 0.0),
        ("monetary", 55.0, 170.0, 0.4 * log(3) + 0.4 * log(5)),
        ("category_diversity", 1.0, 1.0, 0.0),
    ],
}

EXPECTED_THREE_PERIODS = {
    "ltv_rolling_backtest": [
        (on(4, 7), LINEAR, 2, None, None),
        (on(4, 7), LAST_PERIOD, 2, 250**0.5, -1.5),
        (on(6, 30), LINEAR, 2, 10.0, 1 - 100 / 1600),
        (on(6, 30), LAST_PERIOD, 2, 4500**0.5, 1 - 4500 / 1600),
    ]
}

SCENARIOS = [
    (FOUR_CUSTOMERS, EXPECTED_FOUR_CUSTOMERS),
    (TEN_CUSTOMERS, EXPECTED_TEN_CUSTOMERS),
    (THREE_PERIODS, EXPECTED_THREE_PERIODS),
]
EXPECTED = EXPECTED_FOUR_CUSTOMERS | EXPECTED_TEN_CUSTOMERS | EXPECTED_THREE_PERIODS


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the jobs concurrently, since a single small job leaves most cores idle."""

    def run_job(name, data_dir):
        return discover_jobs()[name](spark, data_dir, **OPTIONS.get(name, {})).collect()

    jobs_by_dir = {
        shop.write(tmp_path_factory.mktemp("by_hand"), dataset): names
        for dataset, names in SCENARIOS
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_job, name, data_dir)
            for data_dir, names in jobs_by_dir.items()
            for name in names
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_hand_computed_rows(results, name):
    assert_rows_equal(results[name].result(), EXPECTED[name])

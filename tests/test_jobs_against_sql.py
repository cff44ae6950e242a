"""Test that each job with a reference SQL query returns the same schema and rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import shop
from tests.support import assert_matches_sql, get_physical_plan
from tillwise.cli import discover_jobs
from tillwise.plans.reporting import refresh_dashboard
from tillwise.sources.tables import PURCHASES

# Test dashboard_panels through refresh_dashboard, which also writes its input tables.
JOBS = {**discover_jobs(), "dashboard_panels": refresh_dashboard}

SQL_BY_JOB = {
    name: statement
    for name, job in JOBS.items()
    if find_spec(f"{job.__module__}_sql")
    and (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}


def compare(spark, name, folder):
    result_df = JOBS[name](spark, folder)
    assert_matches_sql(result_df, SQL_BY_JOB[name], folder)
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in get_physical_plan(result_df)


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir, small_dir):
    """Run the selected comparisons concurrently, since a single small job leaves most cores idle."""
    data_dirs = {"odd": odd_dir, "small": small_dir}
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (case["name"], case["data"]): pool.submit(
                compare, spark, case["name"], data_dirs[case["data"]]
            )
            for case in selected_cases
        }


@pytest.mark.parametrize("data", ["odd", "small"])
@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()


@pytest.mark.parametrize(
    "name",
    [
        "encode_purchase_lines",
        "order_history_features",
        "features_at_request_time",
        "segment_category_recommendations",
        "customer_lookup",
        "segments_upsert",
        "stream_segments",
    ],
)
def test_job_matches_reference_sql_with_broadcast_disabled(
    spark, odd_dir, no_broadcast, name
):
    compare(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name", ["top_customers_per_segment", "segment_history", "features_at_request_time"]
)
def test_diversity_is_exact_for_high_cardinality_categories(spark, tmp_path, name):
    rows_by_table = shop.generate_edge_case_tables()
    rows_by_table[PURCHASES] += [
        shop.line(3 + i % 2, f"2020-0{1 + i % 8}-01", 1.0, f"range {i % 90}")
        for i in range(200)
    ]
    compare(spark, name, shop.write(tmp_path, rows_by_table))


@pytest.mark.parametrize(
    "name",
    [
        "customer_lookup",
        "holdout_split_exact_size",
        "segments_upsert",
        "stream_segments",
        "stream_lapses",
        "stream_segment_daily_spend",
    ],
)
def test_job_supports_string_customer_ids(spark, odd_dir, tmp_path, name):
    for path in Path(odd_dir).iterdir():
        table = pq.read_table(path)
        column_types = {
            field.name: pa.string() if field.name == "customer_id" else field.type
            for field in table.schema
        }
        pq.write_table(table.cast(pa.schema(column_types)), tmp_path / path.name)
    compare(spark, name, str(tmp_path))

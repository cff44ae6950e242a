"""Tests for table maintenance jobs: idempotency, failure recovery and incremental loads."""

import shutil
from datetime import date
from pathlib import Path

import pandas as pd
import pytest

from tests import shop
from tests.support import assert_matches_sql, assert_rows_equal, get_data_file_mtimes
from tillwise.plans import upkeep, upkeep_sql
from tillwise.plans.spend import holdout_split
from tillwise.plans.spend_sql import HOLDOUT_SPLIT
from tillwise.runtime import create_local_df
from tillwise.sources.batches import KeyedTable
from tillwise.sources.tables import CENTROIDS, FEED, PURCHASES, InputError

SCHEMA = "customer_id bigint, value string"


@pytest.fixture
def partial_dir(tmp_path):
    """Write the edge-case dataset with only half of its feed events."""
    tables = shop.generate_edge_case_tables()
    return shop.write(tmp_path / "partial", {**tables, FEED: tables[FEED][::2]})


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


def test_upsert_updates_inserts_skips_replays_and_compacts_into_snapshots(
    spark, out_dir
):
    table = KeyedTable(spark, out_dir, SCHEMA, max_pending=2)
    assert_rows_equal(table.read(), [])
    expected = {}
    for batch, updates in enumerate(
        [{1: "a", 2: "a"}, {2: "b", 3: "b"}, {2: None}, {}, {1: "e"}]
    ):
        table.upsert(create_local_df(spark, updates.items(), SCHEMA), batch)
        table.upsert(create_local_df(spark, [(9, "replayed")], SCHEMA), batch)
        expected.update(updates)
        assert_rows_equal(table.read(), expected.items())
        assert_rows_equal(
            table.read_matching(
                create_local_df(spark, [(2, ""), (2, ""), (7, "")], SCHEMA)
            ),
            [(2, expected[2])],
        )
    assert len(table.superseded()) == 4
    assert not [
        file
        for file in table.read().inputFiles()
        for superseded_dir in table.superseded()
        if superseded_dir in file
    ]


def test_uncommitted_batch_is_ignored_and_overwritten_on_retry(spark, out_dir):
    table = KeyedTable(spark, out_dir, SCHEMA)
    table.upsert(create_local_df(spark, [(1, "a")], SCHEMA), 0)
    uncommitted_dir = Path(out_dir, "changes", "batch=1")
    uncommitted_dir.mkdir(parents=True)
    pd.DataFrame({"customer_id": [1], "value": ["half"]}).to_parquet(
        uncommitted_dir / "part-0.parquet"
    )
    assert_rows_equal(table.read(), [(1, "a")])
    table.upsert(create_local_df(spark, [(2, "b")], SCHEMA), 1)
    assert_rows_equal(table.read(), [(1, "a"), (2, "b")])


def test_monthly_history_is_complete_sorted_and_supports_partition_pruning(
    spark, odd_dir, out_dir
):
    for _ in range(2):
        upkeep.write_history_by_month(spark, odd_dir, out_dir=out_dir)
    assert_rows_equal(PURCHASES.read(spark, out_dir), PURCHASES.read(spark, odd_dir))
    for path in get_data_file_mtimes(out_dir):
        purchase_dates = pd.read_parquet(path).purchase_date
        assert purchase_dates.is_monotonic_increasing
        assert {f"month_start={day.replace(day=1)}" for day in purchase_dates} == {
            path.parent.name
        }

    # Inject a corrupt file to verify that partitions after the cutoff are never read.
    Path(
        PURCHASES.path(out_dir), "month_start=2020-07-01", "part-corrupt.parquet"
    ).write_text("not Parquet")
    assert_matches_sql(holdout_split(spark, out_dir), HOLDOUT_SPLIT, odd_dir)


def test_monthly_history_rejects_overwriting_source(spark, partial_dir):
    with pytest.raises(InputError, match="its own folder"):
        upkeep.write_history_by_month(
            spark, partial_dir, out_dir=f"file://{partial_dir}/"
        )


def test_feed_is_appended_to_history_exactly_once_after_failure_and_rerun(
    spark, odd_dir, partial_dir, out_dir
):
    upkeep.append_feed_to_history(spark, partial_dir, out_dir=out_dir)
    mtimes_before = get_data_file_mtimes(out_dir)
    # Simulate orphaned output from a load that fails between task commit and job commit.
    sample_file = max(mtimes_before)
    orphaned_dir = Path(
        PURCHASES.path(out_dir),
        "_temporary",
        "0",
        "task_1_0001_m_000000",
        sample_file.parent.name,
    )
    orphaned_dir.mkdir(parents=True)
    shutil.copy(sample_file, orphaned_dir / "part-leftover.parquet")

    for _ in range(2):
        result_df = upkeep.append_feed_to_history(spark, odd_dir, out_dir=out_dir)
        assert_matches_sql(result_df, upkeep_sql.APPEND_FEED_TO_HISTORY, odd_dir)
    mtimes_after = get_data_file_mtimes(out_dir)
    assert mtimes_before.items() <= mtimes_after.items()
    assert (
        min(path.parent.name for path in mtimes_after.keys() - mtimes_before.keys())
        >= "month_start=2020-06-01"
    )


def test_incremental_merge_resumes_after_failure_and_completes_partial_month(
    spark, odd_dir, partial_dir, out_dir, tmp_path, monkeypatch
):
    original_upsert = KeyedTable.upsert

    def fail_on_batch_two(table, df, batch):
        if batch == 2:
            raise InterruptedError
        original_upsert(table, df, batch)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_on_batch_two)
        upkeep.rfm_incremental_merge(spark, partial_dir, out_dir=out_dir)

    no_history_dir = shop.write(
        tmp_path / "feed_only", {FEED: shop.generate_edge_case_tables()[FEED]}
    )
    merged_df = upkeep.rfm_incremental_merge(spark, no_history_dir, out_dir=out_dir)
    assert_matches_sql(merged_df, upkeep_sql.RFM_INCREMENTAL_MERGE, odd_dir)

    mtimes_before = get_data_file_mtimes(out_dir)
    upkeep.rfm_incremental_merge(spark, no_history_dir, out_dir=out_dir)
    assert get_data_file_mtimes(out_dir) == mtimes_before


def test_surrogate_keys_are_stable_across_incremental_loads_and_reruns(
    spark, odd_dir, partial_dir, out_dir
):
    initial_keys, extended_keys, rerun_keys = (
        set(upkeep.extend_customer_keys(spark, input_dir, out_dir=out_dir).collect())
        for input_dir in (partial_dir, odd_dir, odd_dir)
    )
    assert initial_keys < extended_keys == rerun_keys
    assert sorted(row.customer_code for row in rerun_keys) == list(
        range(len(rerun_keys))
    )


def test_segments_upsert_is_idempotent_and_tracks_previous_cluster(
    spark, odd_dir, out_dir
):
    upkeep.segments_upsert(spark, odd_dir, out_dir=out_dir)
    rerun_df = upkeep.segments_upsert(spark, odd_dir, out_dir=out_dir)
    assert_matches_sql(rerun_df, upkeep_sql.SEGMENTS_UPSERT, odd_dir)
    updated_df = upkeep.segments_upsert(
        spark, odd_dir, out_dir=out_dir, as_of=date(2022, 1, 1)
    )
    assert_rows_equal(
        updated_df.select("customer_id", "previous_cluster"),
        rerun_df.select("customer_id", "cluster"),
    )


def test_incremental_upsert_does_not_read_history(
    spark, odd_dir, partial_dir, out_dir, tmp_path
):
    upkeep.segments_upsert(spark, partial_dir, out_dir=out_dir)
    no_history_dir = shop.write(
        tmp_path / "later",
        {table: shop.generate_edge_case_tables()[table] for table in (FEED, CENTROIDS)},
    )
    result_df = upkeep.segments_upsert(spark, no_history_dir, out_dir=out_dir)
    assert_matches_sql(result_df, upkeep_sql.SEGMENTS_UPSERT, odd_dir)

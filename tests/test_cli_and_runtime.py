"""Test the CLI and the storage of intermediate job results."""

from datetime import date
from types import SimpleNamespace

import pytest

from tests import shop
from tests.support import assert_matches_sql, assert_rows_equal
from tillwise import cli
from tillwise.plans.upkeep import encode_customer_keys
from tillwise.plans.upkeep_sql import ENCODE_CUSTOMER_KEYS
from tillwise.runtime import (
    collect_at_most,
    materialize,
    resolve_output_dir,
    ensure_shared_dir,
)
from tillwise.sources.tables import PURCHASES, RFM_AUDIT


@pytest.fixture
def folder(tmp_path):
    return shop.write(
        tmp_path / "data",
        {PURCHASES: [shop.line(1, "2025-03-01"), shop.line(2, "2025-03-11")]},
    )


def test_keyword_arguments_become_typed_options():
    options = cli.build_parser().parse_args(
        ["nightly_run", "raw", "--as-of", "2021-02-03", "--k", "6", "--text-ids"]
    )
    assert (options.as_of, options.k, options.text_ids, options.seed) == (
        date(2021, 2, 3),
        6,
        True,
        42,
    )
    lookup_options = cli.build_parser().parse_args(
        ["look_up_customers", "data", "--customer-ids", "1", "2"]
    )
    assert lookup_options.customer_ids == ["1", "2"]


def test_resolves_relative_date_and_saves_result(spark, folder, tmp_path):
    assert (
        cli.main(
            [
                "customer_rfm",
                folder,
                "--as-of",
                "latest-3",
                "--save",
                str(tmp_path / "rfm"),
            ]
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "rfm")), [(1, 7, 1, 10.0), (2, -3, 1, 10.0)]
    )


def test_job_writes_to_output_dir_and_prints_result(spark, folder, tmp_path, capsys):
    assert (
        cli.main(
            [
                "validated_rfm",
                folder,
                "--out-dir",
                str(tmp_path / "out"),
                "--as-of",
                "latest",
            ]
        )
        == 0
    )
    assert_rows_equal(
        RFM_AUDIT.read(spark, str(tmp_path / "out")), [(2, 0, 2, 10, 2, 20.0, 0, True)]
    )
    assert "n_mismatched" in capsys.readouterr().out


def test_missing_input_prints_error_and_returns_nonzero_exit_code(
    spark, tmp_path, capsys
):
    assert cli.main(["customer_rfm", str(tmp_path)]) == 1
    assert "purchase_lines table is missing" in capsys.readouterr().err


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert resolve_output_dir(spark).startswith(checkpoint_dir)
    assert resolve_output_dir(spark) != resolve_output_dir(spark)
    assert b"ReliableCheckpointRDD" in materialize(spark.range(3)).rdd.toDebugString()
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_ranks_survive_loss_of_shuffle_output_and_cached_blocks(
    spark, odd_dir, many_partitions
):
    keys_df = encode_customer_keys(spark, odd_dir)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_matches_sql(keys_df, ENCODE_CUSTOMER_KEYS, odd_dir)


def test_cluster_without_checkpoint_dir_raises():
    stub_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_shared_dir(stub_spark)


def test_collect_at_most_raises_when_row_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 5 rows in the model"):
        collect_at_most(spark.range(10**12), 5, "the model")

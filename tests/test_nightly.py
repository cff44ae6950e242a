"""Test the nightly pipeline end to end, from CSV exports to the dashboard, including failure recovery."""

import csv
from pathlib import Path

import pytest

from tests import shop
from tests.support import assert_matches_sql
from tillwise.operators.reconcile import MismatchError
from tillwise.operators.segments import SEGMENT_NAMES
from tillwise.plans import nightly
from tillwise.plans.reporting import dashboard_panels
from tillwise.plans.spend_sql import LTV_TRAINING_TABLE
from tillwise.sources import tables
from tillwise.sources.exports import ARTICLE_EXPORT, CUSTOMER_EXPORT, PURCHASE_EXPORT

STAGES = ["ingest_raw_exports", "validated_rfm", "segment_customers", "predict_ltv"]
INGEST, VALIDATE, SEGMENT, PREDICT = STAGES
EXPORTS = {
    PURCHASE_EXPORT: tables.RAW_PURCHASES,
    ARTICLE_EXPORT: tables.ARTICLES,
    CUSTOMER_EXPORT: tables.CUSTOMERS,
}


@pytest.fixture
def raw_dir(tmp_path):
    rows_by_table = shop.generate_edge_case_tables()
    for name, table in EXPORTS.items():
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as export_file:
            csv.writer(export_file, lineterminator="\n").writerows(
                [table.types, *rows_by_table[table]]
            )
    return tmp_path


def test_pipeline_stops_on_failure_resumes_and_detects_new_input(
    spark, raw_dir, monkeypatch
):
    out_dir = str(raw_dir / "out")
    started_stages = []
    failures = {}

    def instrument_stage(name, job):
        def wrapper(*args, **kwargs):
            started_stages.append(name)
            result = job(*args, **kwargs)
            if name in failures:
                raise failures.pop(name)
            return result

        return wrapper

    def run_pipeline(**options):
        started_stages.clear()
        return nightly.nightly_run(
            spark, str(raw_dir), out_dir=out_dir, multiline=True, trees=3, **options
        )

    for name in STAGES:
        monkeypatch.setattr(
            nightly, name, instrument_stage(name, getattr(nightly, name))
        )

    failures[SEGMENT] = InterruptedError()
    with pytest.raises(InterruptedError):
        run_pipeline()
    assert started_stages == [INGEST, VALIDATE, SEGMENT]

    result_df = run_pipeline()
    assert started_stages == [SEGMENT, PREDICT]
    assert_matches_sql(
        result_df.drop("segment_name", "predicted_ltv"), LTV_TRAINING_TABLE, out_dir
    )
    assert {row.segment_name for row in result_df.collect()} == set(SEGMENT_NAMES)
    panel_counts_df = dashboard_panels(spark, out_dir).groupBy("panel").count()
    assert dict(panel_counts_df.collect()) == {
        "sizes": 4,
        "profiles": 20,
        "models": 4,
        "histogram": 40,
    }

    run_pipeline()
    assert started_stages == []

    Path(tables.RFM_AUDIT.path(out_dir), "_SUCCESS").unlink()
    run_pipeline()
    assert started_stages == [VALIDATE]

    run_pipeline(as_of=None)
    assert started_stages == [VALIDATE, SEGMENT, PREDICT]
    assert (
        min(row.recency for row in tables.SEGMENTS.read(spark, out_dir).collect()) == 0
    )

    with open(raw_dir / PURCHASE_EXPORT, "a") as export_file:
        export_file.write("late.csv,2020-01-01,5,0001,1.00,1\n")
    failures[VALIDATE] = MismatchError()
    with pytest.raises(MismatchError):
        run_pipeline()
    assert started_stages == [INGEST, VALIDATE]


def test_error_names_missing_export(spark, tmp_path):
    with pytest.raises(tables.InputError, match=PURCHASE_EXPORT):
        nightly.nightly_run(spark, str(tmp_path))


def test_read_rejects_partially_written_table(spark, tmp_path):
    Path(tables.PURCHASES.path(str(tmp_path)), "_temporary").mkdir(parents=True)
    with pytest.raises(tables.InputError, match="half written"):
        tables.PURCHASES.read(spark, str(tmp_path))

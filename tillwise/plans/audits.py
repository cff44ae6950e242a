"""Data quality and reconciliation jobs for stored tables and derived metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.defaults import AS_OF, DAY_ZERO
from tillwise.operators.quality import count_monthly_quality_issues, summarize_tables
from tillwise.operators.reconcile import (
    EXAMPLES_PER_CHECK,
    Reconciliation,
    audit_rfm,
    compare_rfm,
)
from tillwise.operators.rfm import RFM_INPUT_COLUMNS, rfm
from tillwise.operators.sketches import find_heavy_hitters
from tillwise.plans.inputs import feed_lines, read_rfm_lines
from tillwise.runtime import resolve_output_dir
from tillwise.sources.tables import CUSTOMERS, PURCHASES, RFM_AUDIT


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts, customer counts and date range of the purchase and customer tables."""
    lines = PURCHASES.read(spark, data_dir, "customer_id", "purchase_date")
    return summarize_tables(lines, CUSTOMERS.read(spark, data_dir, "customer_id"))


def history_quality_report(
    spark: SparkSession,
    data_dir: str,
    *,
    earliest: date = DAY_ZERO,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return monthly counts of data quality issues in the purchase history that distort customer features."""
    customers = CUSTOMERS.read(spark, data_dir, "customer_id")
    return count_monthly_quality_issues(
        PURCHASES.read(spark, data_dir), customers, earliest, as_of
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, *, share: float = 0.0015
) -> DataFrame:
    """Find heavy-hitter customers and articles whose share of purchase lines could skew the models."""
    key_columns = {"customer": "customer_id", "article": "article_id"}
    return find_heavy_hitters(
        PURCHASES.read(spark, data_dir, *key_columns.values()), key_columns, share
    )


def validated_rfm(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute RFM, validate every customer against an independent recomputation, and write the audit report.

    A mismatch fails the job before anything is written.
    """
    lines = read_rfm_lines(spark, data_dir)
    return RFM_AUDIT.write(
        audit_rfm(rfm(lines, as_of), lines, as_of), resolve_output_dir(spark, out_dir)
    )


def reconcile_rfm(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Count mismatches per check between the published RFM table and one restated with late-arriving lines."""
    return _compare_published_to_restated(spark, data_dir, as_of).summary()


def reconcile_rfm_examples(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    count: int = EXAMPLES_PER_CHECK,
) -> DataFrame:
    """Return the first ``count`` customers failing each ``reconcile_rfm`` check, with both compared values."""
    return _compare_published_to_restated(spark, data_dir, as_of).examples(count)


def _compare_published_to_restated(
    spark: SparkSession, data_dir: str, as_of: date
) -> Reconciliation:
    """Compare published RFM with a restatement that adds late-arriving lines and drops all lines after ``as_of``."""
    lines = read_rfm_lines(spark, data_dir)
    restated = lines.unionByName(
        feed_lines(spark, data_dir, *RFM_INPUT_COLUMNS)
    ).filter(F.col("purchase_date") <= as_of)
    return compare_rfm(rfm(lines, as_of), rfm(restated, as_of))

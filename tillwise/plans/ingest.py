"""Ingestion jobs: CSV export loading, pre-load validation and synthetic data generation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwise.defaults import SEED
from tillwise.operators.loading import (
    parse_valid_lines,
    build_catalogue,
    find_catalogue_issues,
    check_records,
    get_rejected_records,
    with_category,
)
from tillwise.operators.quality import load_summary
from tillwise.runtime import (
    materialize,
    materialize_as_parquet,
    resolve_output_dir,
    run_concurrently,
)
from tillwise.sources.exports import (
    read_article_export,
    read_customer_export,
    read_purchase_export,
)
from tillwise.sources.synthetic import (
    generate_customers,
    generate_purchases,
    assign_archetype,
)
from tillwise.sources.tables import (
    ARCHETYPES,
    ARTICLES,
    CUSTOMERS,
    LOAD_SUMMARY,
    PURCHASES,
    QUARANTINE,
    RAW_PURCHASES,
)


def ingest_raw_exports(
    spark: SparkSession,
    raw_dir: str,
    *,
    out_dir: str | None = None,
    text_ids: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Load the three CSV exports into typed purchase and customer tables.

    Each line is enriched with its article's category. Unparseable records are quarantined with a reason, and a
    summary reports the row counts and the date range. Returns the stored purchase table.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    raw_purchases = read_purchase_export(spark, raw_dir, multiline)
    customers = read_customer_export(spark, raw_dir, text_ids, multiline)
    catalogue = materialize(build_catalogue(read_article_export(spark, raw_dir)))
    records = materialize_as_parquet(check_records(raw_purchases, text_ids))
    lines = with_category(parse_valid_lines(records, text_ids), catalogue).drop(
        "export_file"
    )
    lines, customers, rejected = run_concurrently(
        spark,
        partial(PURCHASES.write, lines, out_dir),
        partial(CUSTOMERS.write, customers, out_dir),
        partial(QUARANTINE.write, get_rejected_records(records), out_dir),
    )
    LOAD_SUMMARY.write(
        load_summary(lines, customers.count(), rejected.count()), out_dir
    )
    return lines


def ingest_customer_list(
    spark: SparkSession,
    raw_dir: str,
    *,
    out_dir: str | None = None,
    text_ids: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Load only the customer export into the narrow, typed customer table."""
    return CUSTOMERS.write(
        read_customer_export(spark, raw_dir, text_ids, multiline),
        resolve_output_dir(spark, out_dir),
    )


def rejected_export_rows(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid export records with a rejection reason so they can be fixed upstream."""
    rejected = get_rejected_records(check_records(RAW_PURCHASES.read(spark, data_dir)))
    return QUARANTINE.write(rejected, resolve_output_dir(spark, out_dir))


def category_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before loading, find sold articles that would have no category or cause fan-out in the category join."""
    sold_articles = RAW_PURCHASES.read(spark, data_dir, "article_id")
    return find_catalogue_issues(
        sold_articles, build_catalogue(ARTICLES.read(spark, data_dir))
    )


def synthetic_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    count: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Generate synthetic customers. ``count`` defaults to the row count of the real customer table.

    Archetypes are written to a separate table to prevent label leakage.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    customers = generate_customers(
        spark, _resolve_customer_count(spark, data_dir, count), seed
    )
    CUSTOMERS.write(customers.drop("archetype"), out_dir)
    ARCHETYPES.write(customers.select("customer_id", "archetype"), out_dir)
    return customers


def synthetic_purchases(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    count: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Generate purchase lines for the synthetic customers and write them in date order.

    Returns the stored lines with each customer's archetype, which is excluded from the stored table.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    count = _resolve_customer_count(spark, data_dir, count)
    lines = generate_purchases(generate_customers(spark, count, seed), seed).drop(
        "archetype"
    )
    stored_lines = PURCHASES.write(
        lines.orderBy("purchase_date", "customer_id"), out_dir
    )
    LOAD_SUMMARY.write(load_summary(stored_lines, count), out_dir)
    return stored_lines.withColumn("archetype", assign_archetype(seed))


def _resolve_customer_count(
    spark: SparkSession, data_dir: str, count: int | None
) -> int:
    return (
        CUSTOMERS.read(spark, data_dir, "customer_id").count()
        if count is None
        else count
    )

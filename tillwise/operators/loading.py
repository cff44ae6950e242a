"""Validation, type casting and category enrichment of exported purchase records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.parsing import (
    empty_as_null,
    parse_amount,
    parse_code,
    parse_date,
    parse_id,
)
from tillwise.operators.joins import lookup_join

_FIELDS = ("t_dat", "customer_id", "article_id", "price", "sales_channel_id")


def check_records(records: DataFrame, text_ids: bool = False) -> DataFrame:
    """Convert empty fields to null and add a ``reason`` column with the first validation failure, if any.

    Values are not trimmed or repaired. Only the date is required. With ``text_ids``, any customer id is valid.
    """
    reason = F.when(parse_date("t_dat").isNull(), "bad_date")
    if not text_ids:
        reason = reason.when(
            _is_unparseable("customer_id", parse_id("customer_id")), "bad_customer"
        )
    reason = reason.when(_is_unparseable("price", parse_amount("price")), "bad_price")
    reason = reason.when(
        _is_unparseable("sales_channel_id", parse_code("sales_channel_id")),
        "bad_channel",
    )
    if "has_extra_fields" in records.columns:
        reason = reason.when(F.col("has_extra_fields"), "extra_fields")
    checked_df = records.withColumn("reason", reason).drop("has_extra_fields")
    return checked_df.withColumns({name: empty_as_null(name) for name in _FIELDS})


def get_rejected_records(checked_df: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their fields still as strings."""
    return checked_df.filter("reason IS NOT NULL")


def parse_valid_lines(checked_df: DataFrame, text_ids: bool = False) -> DataFrame:
    """Cast valid records to their target types. Duplicates, refunds and lines without a customer are kept."""
    return checked_df.filter("reason IS NULL").select(
        "export_file",
        F.col("customer_id")
        .try_cast("string" if text_ids else "bigint")
        .alias("customer_id"),
        "article_id",
        F.col("price").try_cast("double").alias("price"),
        F.col("t_dat").try_cast("date").alias("purchase_date"),
        F.col("sales_channel_id").try_cast("int").alias("sales_channel_id"),
    )


def build_catalogue(articles: DataFrame) -> DataFrame:
    """Select ``article_id`` and ``category`` for the articles that have an id, without deduplicating."""
    catalogue = articles.select(
        empty_as_null("article_id").alias("article_id"),
        empty_as_null("product_group_name").alias("category"),
    )
    return catalogue.dropna(subset=["article_id"])


def with_category(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Join the category onto valid lines. Unknown articles get null; duplicate catalogue entries cause fan-out."""
    return lookup_join(lines, catalogue, "article_id").select(
        "customer_id",
        "article_id",
        "price",
        "purchase_date",
        "category",
        "sales_channel_id",
        "export_file",
    )


def find_catalogue_issues(records: DataFrame, catalogue: DataFrame) -> DataFrame:
    """List the sold articles for which :func:`with_category` would produce a null category or duplicate lines."""
    line_counts = (
        records.filter("article_id <> ''")
        .groupBy("article_id")
        .agg(F.count("*").alias("n_lines"))
    )
    listing_counts = catalogue.groupBy("article_id").agg(
        F.count("*").alias("n_listings"),
        F.count_distinct("category").alias("n_categories"),
    )
    problem = (
        F.when(F.col("n_listings") == 0, "unknown")
        .when(F.col("n_listings") > 1, "repeated")
        .when(F.col("n_categories") == 0, "no_category")
    )
    extra_lines = F.col("n_lines") * F.greatest(F.col("n_listings") - 1, F.lit(0))
    return (
        line_counts.join(listing_counts, "article_id", "left")
        .fillna({"n_listings": 0, "n_categories": 0})
        .withColumns({"problem": problem, "extra_lines": extra_lines})
        .filter("problem IS NOT NULL")
        .select(
            "article_id",
            "problem",
            "n_lines",
            "n_listings",
            "n_categories",
            "extra_lines",
        )
    )


def flatten_orders(
    order_lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Denormalize a shop's order, order line and product tables into purchase lines.

    The inputs have the columns (``order_id``, ``article_id``, ``price``), (``order_id``, ``customer_id``,
    ``purchase_date``) and (``article_id``, ``category``). Orders without a customer or date are dropped.
    """
    enriched_lines = lookup_join(order_lines, products, "article_id").drop("article_id")
    valid_orders = orders.dropna(subset=["customer_id", "purchase_date"])
    return lookup_join(
        enriched_lines, valid_orders, "order_id", "inner", keys_like=order_lines
    )


def _is_unparseable(field: str, parsed: Column) -> Column:
    return (F.col(field) != "") & parsed.isNull()

"""Data quality summaries for checking the stored tables before modelling."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import month_start
from tillwise.functions.money import price_or_null
from tillwise.operators.partitions import partition_by_key
from tillwise.operators.rfm import drop_anonymous_lines


def date_range_aggregates() -> list[Column]:
    """Return the aggregate expressions for the ``first_date`` and ``last_date`` of purchase lines."""
    return [
        F.min("purchase_date").alias("first_date"),
        F.max("purchase_date").alias("last_date"),
    ]


def load_summary(lines: DataFrame, n_customers: int, n_rejected: int = 0) -> DataFrame:
    """Return a one-row load summary with the date range and the line, customer and rejected record counts."""
    return lines.agg(
        F.count("*").alias("n_lines"), *date_range_aggregates()
    ).withColumns(
        {
            "n_customers": F.lit(n_customers),
            "n_rejected": F.lit(n_rejected),
        }
    )


def summarize_tables(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row with the row counts and distinct customer counts of both tables, and the date range."""
    per_buyer = lines.groupBy("customer_id").agg(
        F.count("*").alias("n_lines"), *date_range_aggregates()
    )
    customer_stats = customers.agg(
        F.struct(
            F.count("*").alias("n_customer_rows"),
            F.count_distinct("customer_id").alias("n_listed"),
        )
    )
    line_stats = per_buyer.agg(
        F.coalesce(F.sum("n_lines"), F.lit(0)).alias("n_lines"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count("customer_id").alias("n_buyers"),
    )
    return line_stats.withColumn("listed", customer_stats.scalar()).select(
        *line_stats.columns, "listed.*"
    )


def count_monthly_quality_issues(
    lines: DataFrame, customers: DataFrame, min_date: date, max_date: date
) -> DataFrame:
    """Count the lines with each type of data quality issue per month. A line may have several issues."""
    month = month_start("purchase_date").alias("month_start")

    def count_lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(*lines.columns).agg(F.sum("count").alias("count"))

    # Nearly all lines are distinct, so deduplicate after the shuffle, in partitions of bounded size.
    # Spark normalizes floating-point grouping keys, so partitioning by the raw price would add a second shuffle.
    keys = [name for name in lines.columns if name != "price"]
    distinct_lines = deduplicate(
        partition_by_key(lines.withColumn("count", F.lit(1)), keys, deduplicate)
    )
    issue_counts = distinct_lines.groupBy(month).agg(
        F.sum("count").alias("n_lines"),
        count_lines_where(F.col("customer_id").isNull()).alias("n_null_customer"),
        count_lines_where(price_or_null().isNull()).alias("n_missing_price"),
        count_lines_where(F.col("price") < 0).alias("n_negative_price"),
        count_lines_where(F.col("category").isNull()).alias("n_null_category"),
        count_lines_where(~F.col("purchase_date").between(min_date, max_date)).alias(
            "n_out_of_range"
        ),
        F.sum(F.col("count") - 1).alias("n_repeated"),
    )
    # Pre-aggregate to one row per customer and month so large accounts cannot skew the join. Use a left join
    # because Spark may push an anti join below the aggregation.
    buyers = drop_anonymous_lines(lines).groupBy("customer_id", month).count()
    known_customers = customers.groupBy("customer_id").agg(
        F.count("*").alias("n_listings")
    )
    unmatched_buyers = buyers.join(known_customers, "customer_id", "left").filter(
        "n_listings IS NULL"
    )
    unmatched_counts = unmatched_buyers.groupBy("month_start").agg(
        F.sum("count").alias("n_unlisted")
    )
    report = issue_counts.join(unmatched_counts, "month_start", "left").fillna(
        {"n_unlisted": 0}
    )
    return report.select(
        "month_start",
        "n_lines",
        "n_null_customer",
        "n_unlisted",
        "n_missing_price",
        "n_negative_price",
        "n_null_category",
        "n_out_of_range",
        "n_repeated",
    )

"""Jobs that compute current and historical customer features from purchase lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.defaults import AS_OF, FIRST_TRADING_DAY, HORIZON_DAYS
from tillwise.functions.dates import month_ends
from tillwise.functions.money import round_to_cents
from tillwise.operators.features import (
    SPEND_FEATURES,
    count_lines_by_category,
    compute_full_features,
)
from tillwise.operators.loading import parse_valid_lines, check_records, flatten_orders
from tillwise.operators.ranking import rank_bands
from tillwise.operators.rfm import RFM_FEATURES, rfm
from tillwise.operators.sketches import estimate_active_buyers
from tillwise.operators.timeline import (
    compute_cohort_curves,
    join_features_as_of,
    assign_lifecycle_states,
    build_snapshots,
    compute_purchase_cadence,
)
from tillwise.operators.value import (
    compute_spend_concentration,
    find_lapsed_top_spenders,
)
from tillwise.plans.inputs import feature_lines, read_rfm_lines
from tillwise.runtime import materialize
from tillwise.sources.tables import (
    CUSTOMERS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    RAW_PURCHASES,
    REQUESTS,
)


def customer_rfm(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) for each customer."""
    return rfm(read_rfm_lines(spark, data_dir), as_of)


def rfm_all_customers(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute RFM for everyone in the customer table, defaulting to (-1, 0, 0) for those with no purchases."""
    return rfm(
        read_rfm_lines(spark, data_dir),
        as_of,
        customers=CUSTOMERS.read(spark, data_dir, "customer_id"),
    )


def rfm_text_keys(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute RFM directly from the raw export records, treating customer ids as opaque strings.

    Records with an unparseable date or price are skipped. The sales channel is unused, so it isn't validated.
    """
    records = RAW_PURCHASES.read(spark, data_dir).withColumn(
        "sales_channel_id", F.lit("")
    )
    return rfm(
        parse_valid_lines(check_records(records, text_ids=True), text_ids=True), as_of
    )


def customer_features(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Build the feature table: RFM, category diversity, mean line value and top category."""
    return compute_full_features(feature_lines(spark, data_dir), as_of)


def customer_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank each customer's purchases by category."""
    return count_lines_by_category(feature_lines(spark, data_dir))


def order_history_features(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Build the feature table from orders, line items and products. ``as_of`` defaults to the last purchase date."""
    lines = flatten_orders(
        ORDER_LINES.read(spark, data_dir).toDF("order_id", "article_id", "price"),
        ORDERS.read(spark, data_dir).toDF("order_id", "customer_id", "purchase_date"),
        PRODUCTS.read(spark, data_dir).toDF("article_id", "category"),
    )
    return compute_full_features(lines, as_of)


def rfm_quintile_scores(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Assign quintile scores (1 to 5) for recency, frequency and monetary value across all customers.

    Scores are based on the exact count of customers ranked strictly lower, so ties get the same score.
    """
    customers = rfm(read_rfm_lines(spark, data_dir), as_of)
    customers = materialize(
        customers.withColumn("monetary", round_to_cents("monetary"))
    )
    rank_exprs = {
        "r_score": -F.col("recency"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    scored = customers.withColumns(rank_bands(customers, rank_exprs, bands=5))
    rfm_code = F.concat(*[F.col(score).cast("string") for score in rank_exprs])
    return scored.select("customer_id", *rank_exprs, rfm_code.alias("rfm_code"))


def spend_concentration(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute the share of spend through ``as_of`` from the top 1, 5, 10, 20 and 50 percent of customers."""
    lines = read_rfm_lines(spark, data_dir, as_of).filter(
        F.col("purchase_date") <= as_of
    )
    return compute_spend_concentration(rfm(lines, as_of), percents=(1, 5, 10, 20, 50))


def winback_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    lapse_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return lapsed high-value customers with their top category, for win-back campaigns."""
    return find_lapsed_top_spenders(
        materialize(customer_features(spark, data_dir, as_of=as_of)), lapse_days
    )


def rfm_monthly_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = FIRST_TRADING_DAY,
    as_of: date = AS_OF,
) -> DataFrame:
    """Backfill month-end RFM snapshots for every customer."""
    return build_snapshots(
        read_rfm_lines(spark, data_dir, as_of), month_ends(since, as_of), RFM_FEATURES
    )


def features_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lookup request to point-in-time customer features, using only purchases before the request date."""
    requests = REQUESTS.read(spark, data_dir)
    requests = requests.select(
        "request_id", "customer_id", F.to_date("requested_at").alias("day")
    )
    enriched_requests = join_features_as_of(
        feature_lines(spark, data_dir), requests, "day"
    )
    return enriched_requests.select("request_id", "customer_id", *SPEND_FEATURES)


def basket_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's basket size, days between purchases and peak 30-day line count."""
    return compute_purchase_cadence(read_rfm_lines(spark, data_dir))


def cohort_value_curves(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute retention and cumulative spend for each monthly acquisition cohort."""
    return compute_cohort_curves(read_rfm_lines(spark, data_dir, as_of), as_of)


def lifecycle_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = FIRST_TRADING_DAY,
    as_of: date = AS_OF,
    churn_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Count the new, active, churned and re-engaged customers at each month end."""
    states = assign_lifecycle_states(
        read_rfm_lines(spark, data_dir, as_of), month_ends(since, as_of), churn_days
    )
    return states.groupBy("month_end", "state").agg(F.count("*").alias("n_customers"))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct buyers of each category per month and per trailing quarter."""
    return estimate_active_buyers(feature_lines(spark, data_dir))

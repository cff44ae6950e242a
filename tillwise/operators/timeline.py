"""Point-in-time features and customer behaviour over time.

Lines are pre-aggregated by customer, category and day or period. Window partitions are therefore bounded by
the number of dates and categories, regardless of how many lines an account has.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import next_date_index, month_start, purchase_day
from tillwise.functions.literals import array_literal
from tillwise.functions.money import price_or_null, total
from tillwise.operators.features import SEGMENT_FEATURES, SPEND_FEATURES
from tillwise.operators.joins import lookup_join, filter_by_keys
from tillwise.operators.partitions import partition_by_key
from tillwise.operators.rfm import (
    NO_PURCHASE_DEFAULTS,
    drop_anonymous_lines,
    line_aggregates,
    merge_aggregates,
)
from tillwise.runtime import materialize

BURST_DAYS = 30


def build_snapshots(
    lines: DataFrame,
    dates: Sequence[date],
    features: Sequence[str] = SEGMENT_FEATURES,
    *,
    one_shuffle: bool = False,
) -> DataFrame:
    """Return the features as of each of the ascending ``dates``, for every customer with a purchase by that date.

    All snapshots come from one aggregation of the lines: running totals are forward-filled from each
    period with purchases to the next.

    Category diversity needs high-cardinality per-category aggregates, which are shuffled twice. ``one_shuffle``
    partitions the lines directly by customer instead, at the cost of an upfront scan to detect skewed keys.
    """
    history = lines.filter(F.col("purchase_date") <= dates[-1])
    step = next_date_index(dates, "purchase_date")
    step_totals, diversity = _aggregate_by_step(
        history, step, "category_diversity" in features, one_shuffle
    )
    next_step = F.lead("step", default=len(dates)).over(
        Window.partitionBy("customer_id").orderBy("step")
    )
    running_totals = _compute_cumulative_features(step_totals, diversity).withColumn(
        "lasts", next_step - F.col("step")
    )
    snapshot_dates = F.slice(
        array_literal(dates, "date"), F.col("step") + 1, F.col("lasts")
    )
    return (
        running_totals.withColumn("snapshot_date", F.explode(snapshot_dates))
        .withColumn("recency", F.datediff("snapshot_date", "last_date"))
        .select("snapshot_date", "customer_id", *features)
    )


def join_features_as_of(
    lines: DataFrame, requests: DataFrame, date_col: str
) -> DataFrame:
    """Add customer features to each request, using only lines dated strictly before its ``date_col``.

    This is an as-of join. Each distinct (customer, date) key is unioned into the customer's timeline and takes
    the running totals at that point, so requests are never joined to individual lines.
    """
    request_keys = materialize(
        drop_anonymous_lines(requests)
        .select("customer_id", F.col(date_col).alias("step"))
        .distinct()
    )
    step_totals, diversity = _aggregate_by_step(
        lines, F.date_add("purchase_date", 1), with_diversity=True
    )
    timeline = filter_by_keys(step_totals, request_keys, "customer_id").unionByName(
        request_keys.withColumn("is_request", F.lit(True)), allowMissingColumns=True
    )
    request_features = (
        _compute_cumulative_features(timeline, diversity)
        .filter("is_request")
        .withColumn("recency", F.datediff("step", "last_date"))
        .select("customer_id", F.col("step").alias(date_col), *SPEND_FEATURES)
    )
    enriched = lookup_join(
        requests, materialize(request_features), ["customer_id", date_col]
    )
    return enriched.fillna({**NO_PURCHASE_DEFAULTS, "category_diversity": 0})


def assign_lifecycle_states(
    lines: DataFrame, month_ends: Sequence[date], churn_days: int
) -> DataFrame:
    """Classify each customer as new, churned, reengaged or active at each of the consecutive ``month_ends``."""
    prev_month_end = month_ends[0].replace(day=1) - timedelta(days=1)
    prev_recency = F.lag("recency").over(
        Window.partitionBy("customer_id").orderBy("snapshot_date")
    )
    state = (
        F.when(F.col("earlier").isNull(), "new")
        .when(F.col("recency") >= churn_days, "churned")
        .when(F.col("earlier") >= churn_days, "reengaged")
        .otherwise("active")
    )
    return (
        build_snapshots(lines, [prev_month_end, *month_ends], ["recency"])
        .withColumn("earlier", prev_recency)
        .filter(F.col("snapshot_date") > prev_month_end)
        .select(
            "customer_id",
            F.col("snapshot_date").alias("month_end"),
            state.alias("state"),
        )
    )


def compute_purchase_cadence(lines: DataFrame) -> DataFrame:
    """Summarize each customer's baskets (all lines on one day), gaps between them and peak rolling line count."""
    baskets = (
        drop_anonymous_lines(lines)
        .groupBy("customer_id", F.unix_date("purchase_date").alias("day"))
        .agg(*line_aggregates())
    )
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    basket_metrics = baskets.withColumns(
        {
            "gap": F.col("day") - F.lag("day").over(customer_window),
            "burst": F.sum("frequency").over(
                customer_window.rangeBetween(1 - BURST_DAYS, 0)
            ),
        }
    )
    return basket_metrics.groupBy("customer_id").agg(
        F.count("*").alias("n_baskets"),
        F.avg("frequency").alias("avg_basket_lines"),
        F.avg("monetary").alias("avg_basket_value"),
        F.median("gap").alias("median_gap_days"),
        F.max("gap").alias("max_gap_days"),
        F.max("burst").alias(f"peak_{BURST_DAYS}_day_lines"),
    )


def compute_cohort_curves(lines: DataFrame, end_date: date) -> DataFrame:
    """Compute monthly activity and spend per acquisition cohort through ``end_date``, including inactive months."""
    history = drop_anonymous_lines(lines).filter(F.col("purchase_date") <= end_date)
    activity = history.groupBy(
        "customer_id", month_start("purchase_date").alias("month")
    ).agg(*line_aggregates())
    cohorts = (
        activity.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("n_active"), total("monetary").alias("spend"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month")
    next_active_month = F.coalesce(
        F.lead("month").over(cohort_window),
        F.add_months(month_start(F.lit(end_date)), 1),
    )
    curves = cohorts.withColumns(
        {
            "n_customers": F.first("n_active").over(cohort_window),
            "spend_so_far": F.sum("spend").over(cohort_window),
            "silent_months": F.months_between(next_active_month, "month").cast("int")
            - 1,
        }
    )
    is_active = F.col("delay") == 0
    return curves.withColumn(
        "delay", F.explode(F.sequence(F.lit(0), "silent_months"))
    ).select(
        "cohort_month",
        (F.months_between("month", "cohort_month").cast("int") + F.col("delay")).alias(
            "months_since"
        ),
        "n_customers",
        F.when(is_active, F.col("n_active")).otherwise(0).alias("n_active"),
        F.when(is_active, F.col("spend")).otherwise(0.0).alias("spend"),
        (F.col("spend_so_far") / F.col("n_customers")).alias("value_per_customer"),
    )


def _cumulative(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy("customer_id").orderBy("step"))


def _aggregate_by_step(
    lines: DataFrame, step: Column, with_diversity: bool, one_shuffle: bool = False
) -> tuple[DataFrame, Column]:
    """Return totals per customer and step, and an expression for their running count of distinct categories."""
    lines_with_step = drop_anonymous_lines(lines).withColumn("step", step)
    aggregates = [*line_aggregates(), F.count(price_or_null()).alias("n_priced")]
    if not with_diversity:
        return lines_with_step.groupBy("customer_id", "step").agg(*aggregates), F.lit(
            None
        )
    # One shuffle by customer is reused by this window, the per-step aggregation and the callers' windows.
    if one_shuffle:
        purchases = _partition_lines_by_customer(lines_with_step)
    else:
        purchases = (
            lines_with_step.groupBy("customer_id", "category", "step")
            .agg(*aggregates)
            .repartition("customer_id")
        )
    is_first = (
        F.row_number().over(
            Window.partitionBy("customer_id", "category").orderBy("step")
        )
        == 1
    )
    flagged_purchases = purchases.withColumn(
        "tried", F.when(is_first, F.col("category"))
    )
    step_totals = flagged_purchases.groupBy("customer_id", "step").agg(
        *merge_aggregates(),
        F.sum("n_priced").alias("n_priced"),
        F.count("tried").alias("n_tried"),
    )
    return step_totals, _cumulative(F.sum("n_tried"))


def _partition_lines_by_customer(lines_with_step: DataFrame) -> DataFrame:
    """Partition the lines by customer, each as a total of one line. Only large accounts are totalled beforehand."""

    def pre_aggregate(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("customer_id", "category", "step")
        return grouped.agg(*merge_aggregates(), F.sum("n_priced").alias("n_priced"))

    partial_aggregates = lines_with_step.select(
        "customer_id",
        "step",
        purchase_day().alias("last_date"),
        F.lit(1).alias("frequency"),
        price_or_null().isNotNull().cast("bigint").alias("n_priced"),
        price_or_null().alias("monetary"),
        "category",
    )
    return partition_by_key(partial_aggregates, ["customer_id"], pre_aggregate)


def _compute_cumulative_features(
    step_totals: DataFrame, diversity: Column
) -> DataFrame:
    running_totals = step_totals.withColumns(
        {
            "last_date": _cumulative(F.max("last_date")),
            "frequency": _cumulative(F.sum("frequency")),
            "monetary": _cumulative(F.sum("monetary")),
            "n_priced": _cumulative(F.sum("n_priced")),
            "category_diversity": F.zeroifnull(diversity.cast("bigint")),
        }
    )
    return running_totals.withColumn(
        "avg_transaction_value", F.col("monetary") / F.greatest("n_priced", F.lit(1))
    )

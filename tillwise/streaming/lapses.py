"""Alerts for customers who have stopped buying."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.defaults import AS_OF, FEED_AS_OF, HORIZON_DAYS
from tillwise.operators.rfm import drop_anonymous_lines
from tillwise.runtime import resolve_output_dir
from tillwise.sources.batches import KeyedTable
from tillwise.sources.tables import PURCHASES
from tillwise.streaming.runner import (
    get_customer_key_type,
    read_feed_stream,
    run_stream,
)

_STATE = "visits array<date>, lapses array<struct<last_date date, lapsed_on date, returned_on date>>"


def stream_lapses(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    history_as_of: date = AS_OF,
    as_of: date = FEED_AS_OF,
    lapse_days: int = HORIZON_DAYS,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Raise an alert when a customer goes ``lapse_days`` without buying, and close it when they return.

    The stored table has one row per customer with their recent purchase dates and the lapses derived from
    them, including future-dated ones. Each event upserts its customer's row, which may create, close or
    retract alerts. Inactive customers need no update: their alert appears once ``as_of`` reaches ``lapsed_on``.
    Returns the lapses that began after ``history_as_of``.
    """
    job_dir = f"{resolve_output_dir(spark, out_dir)}/live_lapses"
    table = KeyedTable(
        spark,
        f"{job_dir}/table",
        f"customer_id {get_customer_key_type(spark, data_dir)}, {_STATE}",
    )

    def get_recent_visits(lines: DataFrame) -> DataFrame:
        # Older purchases cannot start or end a lapse that begins after history_as_of.
        recent = drop_anonymous_lines(lines).filter(
            F.col("purchase_date") > history_as_of - timedelta(days=lapse_days)
        )
        return recent.groupBy("customer_id").agg(
            F.collect_set("purchase_date").alias("visits")
        )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        # Merging sets of dates is idempotent, so this stream needs no event ID deduplication state.
        existing_visits = table.read_matching(events).select(
            "customer_id", F.col("visits").alias("known")
        )
        visits = F.coalesce(F.array_union("visits", "known"), "visits").alias("visits")
        updates = (
            get_recent_visits(events)
            .join(existing_visits, "customer_id", "left")
            .select("customer_id", visits)
        )
        table.upsert(_with_lapses(updates, lapse_days), batch_id + 1)

    if table.last_batch() < 0:
        history = PURCHASES.read(spark, data_dir, "customer_id", "purchase_date")
        table.upsert(_with_lapses(get_recent_visits(history), lapse_days), batch=0)
    run_stream(
        read_feed_stream(spark, data_dir, files_per_batch),
        job_dir,
        process_batch,
        interval,
        cached=False,
    )
    return (
        table.read()
        .select("customer_id", F.inline("lapses"))
        .filter(F.col("lapsed_on") <= as_of)
    )


def _with_lapses(customers: DataFrame, lapse_days: int) -> DataFrame:
    def build_purchase_gap(visit_date: Column, index: Column) -> Column:
        lapsed_on = F.date_add(visit_date, lapse_days)
        returned_on = F.get("visits", index + 1)
        return F.struct(
            visit_date.alias("last_date"),
            lapsed_on.alias("lapsed_on"),
            returned_on.alias("returned_on"),
        )

    def is_lapse(gap: Column) -> Column:
        return gap["returned_on"].isNull() | (gap["returned_on"] > gap["lapsed_on"])

    sorted_visits = customers.withColumn("visits", F.sort_array("visits"))
    return sorted_visits.withColumn(
        "lapses", F.filter(F.transform("visits", build_purchase_gap), is_lapse)
    )

"""Jobs that build stored tables and update them incrementally from the feed. All are safe to restart."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.defaults import AS_OF, DAY_ZERO, FEED_AS_OF
from tillwise.functions.dates import month_start
from tillwise.functions.money import price_or_null, total
from tillwise.operators.features import FEATURE_INPUT_COLUMNS
from tillwise.operators.keys import encode_keys, encode_lines, assign_new_surrogate_keys
from tillwise.operators.quality import date_range_aggregates
from tillwise.operators.rfm import (
    RFM_INPUT_COLUMNS,
    aggregate_by_customer,
    drop_anonymous_lines,
    merge_aggregates,
    with_recency,
)
from tillwise.operators.summaries import summarize, to_features, merge_with_history
from tillwise.plans.inputs import (
    feed_lines,
    history_summary,
    read_rfm_lines,
    load_centroids,
)
from tillwise.runtime import materialize, resolve_output_dir
from tillwise.sources import files
from tillwise.sources.batches import AppendOnlyTable, KeyedTable
from tillwise.sources.history import MonthlyHistory
from tillwise.sources.tables import FEED, PURCHASES, InputError


def write_history_by_month(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the purchase history partitioned by month and sorted by date, and summarize each partition."""
    lines, history = _load_lines_and_history(spark, data_dir, out_dir)
    history.overwrite(lines)
    return (
        history.read()
        .groupBy("month_start")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("customer_id").alias("n_customers"),
            total(price_or_null()).alias("spend"),
            *date_range_aggregates(),
        )
    )


def append_feed_to_history(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Append feed lines to the history exactly once, including late arrivals, and return monthly totals."""
    lines, history = _load_lines_and_history(spark, data_dir, out_dir)
    if not history.exists():
        history.overwrite(lines)
    history.append(FEED.read(spark, data_dir))
    return (
        history.read()
        .groupBy("month_start")
        .agg(
            F.count_if(F.col("event_id").isNull()).alias("n_before"),
            F.count("event_id").alias("n_added"),
            F.count("*").alias("n_lines"),
            total(price_or_null()).alias("spend"),
        )
    )


def encode_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense surrogate key to each customer with a purchase, ordered by customer id."""
    return encode_keys(
        PURCHASES.read(spark, data_dir, "customer_id"), "customer_id", "customer_code"
    )


def encode_purchase_lines(
    spark: SparkSession, data_dir: str, *, day_zero: date = DAY_ZERO
) -> DataFrame:
    """Encode purchase lines in compact numeric form, using customer and article codes and a day offset."""
    return encode_lines(
        PURCHASES.read(spark, data_dir, "article_id", *RFM_INPUT_COLUMNS), day_zero
    )


def extend_customer_keys(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Assign and store the next available surrogate keys for new feed customers; existing keys never change."""
    feed = FEED.read(spark, data_dir, "customer_id", "sent_at")
    schema = f"{_key_column_ddl(feed)}, customer_code bigint, is_new boolean"
    key_table = AppendOnlyTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/customer_keys", schema
    )
    if not key_table.finished():
        key_table.append(
            encode_customer_keys(spark, data_dir).withColumn("is_new", F.lit(False)),
            batch=0,
        )
    new_keys = assign_new_surrogate_keys(
        key_table.read(), feed, "customer_id", "customer_code", "sent_at"
    )
    if not new_keys.isEmpty():
        key_table.append(
            new_keys.withColumn("is_new", F.lit(True)),
            batch=key_table.finished()[-1] + 1,
        )
    return key_table.read()


def rfm_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = FEED_AS_OF,
) -> DataFrame:
    """Incrementally merge the feed into a stored RFM table, one batch per ``sent_at`` month.

    The history is read only for the initial load. Each batch's new events go to a write-ahead journal before
    they are merged. A restart replays any unmerged journal batches, and a month can be reprocessed when more
    of its events arrive without double counting.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    feed = drop_anonymous_lines(
        FEED.read(spark, data_dir, "event_id", "sent_at", *RFM_INPUT_COLUMNS)
    )
    table = KeyedTable(
        spark, f"{output_dir}/rfm_totals", aggregate_by_customer(feed).schema
    )
    journal = AppendOnlyTable(spark, f"{output_dir}/rfm_journal", feed.schema)
    if table.last_batch() < 0:
        table.upsert(aggregate_by_customer(read_rfm_lines(spark, data_dir)), batch=0)
    _merge_journal(journal, table)
    new_events = feed.distinct().join(journal.read(), "event_id", "left_anti")
    for (month,) in sorted(
        new_events.select(month_start("sent_at")).distinct().collect()
    ):
        # Duplicates of an event have the same sent_at, so they land in the same batch.
        sent_in_month = (F.col("sent_at") >= month) & (
            F.col("sent_at") < F.add_months(F.lit(month), 1)
        )
        journal.append(new_events.filter(sent_in_month), batch=table.last_batch() + 1)
        _merge_journal(journal, table)
    return with_recency(table.read(), as_of)


def segments_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    history_as_of: date = AS_OF,
    as_of: date = FEED_AS_OF,
) -> DataFrame:
    """Rescore only the customers with feed purchases, and upsert them into the stored segment table.

    Only the first run reads the history; it persists per-customer summaries for later runs.
    Returns the full table, with an ``outcome`` column showing whether this run inserted, updated or kept each row.
    """
    table_dir = f"{resolve_output_dir(spark, out_dir)}/current_segments"
    model = load_centroids(spark, data_dir)
    history = history_summary(spark, data_dir, table_dir)

    def assign_segments(summaries: DataFrame, day: date) -> DataFrame:
        return model.assign(to_features(summaries, day)).select(
            "customer_id", "cluster", F.lit(day).alias("scored_on")
        )

    schema = f"{_key_column_ddl(history)}, cluster bigint, previous_cluster bigint, scored_on date"
    table = KeyedTable(spark, table_dir, schema)
    if table.last_batch() < 0:
        table.upsert(
            assign_segments(history, history_as_of).withColumn(
                "previous_cluster", F.col("cluster")
            ),
            batch=0,
        )

    feed_summary = materialize(
        summarize(feed_lines(spark, data_dir, *FEATURE_INPUT_COLUMNS))
    )
    is_rescored = F.col("scored_on") == as_of
    # On a rerun, rows already scored for this date keep their original previous_cluster.
    previous = (
        F.when(is_rescored, F.col("previous_cluster"))
        .otherwise(F.col("cluster"))
        .alias("previous_cluster")
    )
    existing = table.read_matching(feed_summary).select("customer_id", previous)
    changes = assign_segments(merge_with_history(feed_summary, history), as_of).join(
        existing, "customer_id", "left"
    )
    table.upsert(changes, batch=table.last_batch() + 1)

    outcome = (
        F.when(~is_rescored, "kept")
        .when(F.col("previous_cluster").isNull(), "inserted")
        .otherwise("updated")
    )
    return table.read().select(
        "customer_id", "cluster", previous, "scored_on", outcome.alias("outcome")
    )


def _load_lines_and_history(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[DataFrame, MonthlyHistory]:
    out_dir = resolve_output_dir(spark, out_dir)
    if files.qualify_path(spark, out_dir) == files.qualify_path(spark, data_dir):
        raise InputError(
            "The monthly history needs its own folder: it would overwrite the table it is made from"
        )
    lines = PURCHASES.read(spark, data_dir)
    return lines, MonthlyHistory(spark, out_dir, lines.schema.toDDL())


def _key_column_ddl(df: DataFrame) -> str:
    return df.select("customer_id").schema.toDDL()


def _merge_journal(journal: AppendOnlyTable, table: KeyedTable) -> None:
    """Merge unapplied journal batches into the table, rewriting only the affected customers' rows."""
    last_merged_batch = table.last_batch()
    for batch in (batch for batch in journal.finished() if batch > last_merged_batch):
        events = journal.read([batch])
        existing = table.read_matching(events)
        table.upsert(
            existing.unionByName(aggregate_by_customer(events))
            .groupBy("customer_id")
            .agg(*merge_aggregates()),
            batch,
        )

"""Streaming jobs that maintain one current row per purchasing customer: RFM, segment and predicted spend.

Spark's state store holds each customer's running totals over the feed, and each micro-batch upserts only the
customers it changed. Stored results are independent of arrival order, batch size and restarts.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.defaults import AS_OF, CUTOFF, FEED_AS_OF
from tillwise.operators.features import (
    FEATURE_INPUT_COLUMNS,
    SEGMENT_FEATURES,
    SPEND_FEATURES,
)
from tillwise.operators.rfm import (
    RFM_INPUT_COLUMNS,
    aggregate_by_customer,
    with_recency,
)
from tillwise.operators.summaries import summarize_stream, merge_with_history
from tillwise.plans.inputs import history_summary, load_centroids
from tillwise.plans.spend import ltv_linear_model
from tillwise.runtime import materialize, resolve_output_dir
from tillwise.sources import files
from tillwise.sources.batches import KeyedTable
from tillwise.sources.models import load_spend_model
from tillwise.sources.tables import SPEND_MODEL
from tillwise.streaming.runner import feed_events, run_stream
from tillwise.streaming.scored_table import ScoredTable


def stream_rfm(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = FEED_AS_OF,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each customer's RFM over the feed as purchases arrive."""
    job_dir = f"{resolve_output_dir(spark, out_dir)}/live_rfm"
    totals = aggregate_by_customer(
        feed_events(spark, data_dir, files_per_batch, RFM_INPUT_COLUMNS)
    )
    table = KeyedTable(spark, f"{job_dir}/table", totals.schema)
    run_stream(totals, job_dir, table.upsert, interval)
    return with_recency(table.read(), as_of)


def stream_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = FEED_AS_OF,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each customer's features and segment as purchases arrive, starting from the stored history."""
    job_dir = f"{resolve_output_dir(spark, out_dir)}/live_segments"
    model = load_centroids(spark, data_dir)
    events = feed_events(spark, data_dir, files_per_batch, FEATURE_INPUT_COLUMNS)
    customers = _update_scores(events, data_dir, job_dir, as_of, model.assign, interval)
    return customers.select("customer_id", *SEGMENT_FEATURES, "cluster")


def stream_ltv_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = FEED_AS_OF,
    cutoff: date = CUTOFF,
    end: date = AS_OF,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each customer's predicted spend as purchases arrive.

    Uses the linear model saved in ``out_dir``, first fitting one on the history if none exists.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    if not files.is_write_complete(spark, SPEND_MODEL.path(out_dir)):
        SPEND_MODEL.write(
            ltv_linear_model(spark, data_dir, cutoff=cutoff, end=end), out_dir
        )
    model = load_spend_model(spark, out_dir)
    events = feed_events(spark, data_dir, files_per_batch, FEATURE_INPUT_COLUMNS)
    customers = _update_scores(
        events, data_dir, f"{out_dir}/live_scores", as_of, model.score, interval
    )
    return customers.select("customer_id", *SPEND_FEATURES, "predicted_ltv")


def _update_scores(
    events: DataFrame,
    data_dir: str,
    folder: str,
    as_of: date,
    score: Callable[[DataFrame], DataFrame],
    interval: str | None,
) -> DataFrame:
    history = history_summary(events.sparkSession, data_dir, folder)
    table = ScoredTable(f"{folder}/table", history, score, as_of)

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        # Materialize because the join reads the batch twice. With caching, only one read would hit the cache;
        # the other would re-aggregate the events and commit the state again.
        table.upsert(merge_with_history(materialize(updates), history), batch_id)

    run_stream(summarize_stream(events), folder, process_batch, interval, cached=False)
    return table.read()

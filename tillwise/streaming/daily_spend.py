"""Streaming daily totals per segment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.defaults import AS_OF
from tillwise.functions.money import price_or_null, total
from tillwise.operators.joins import filter_by_keys
from tillwise.operators.reports import with_segments
from tillwise.plans.segments import assign_segments
from tillwise.runtime import resolve_output_dir
from tillwise.sources import files
from tillwise.sources.batches import AppendOnlyTable, KeyedTable
from tillwise.sources.tables import FEED, SEGMENTS
from tillwise.streaming.runner import feed_events, run_stream

_KEYS = ["purchase_date", "segment_name"]
_SCHEMA = "purchase_date date, segment_name string, n_lines bigint, spend double"


def stream_segment_daily_spend(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    history_as_of: date = AS_OF,
    grace_days: int = 7,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain daily line counts and spend per segment, routing late events to a separate table.

    An event is late if it was sent more than ``grace_days`` after the purchase. A watermark would make lateness
    depend on arrival order. Segment assignments are fixed when the stream first starts.
    """
    job_dir = f"{resolve_output_dir(spark, out_dir)}/live_daily_spend"
    if not files.is_write_complete(spark, SEGMENTS.path(job_dir)):
        SEGMENTS.write(assign_segments(spark, data_dir, as_of=history_as_of), job_dir)
    segments = SEGMENTS.read(spark, job_dir, "customer_id", "segment_name")
    table = KeyedTable(spark, f"{job_dir}/table", _SCHEMA, _KEYS)
    late_events_table = AppendOnlyTable(spark, f"{job_dir}/late_events", FEED.schema)
    is_late = F.datediff("sent_at", "purchase_date") > grace_days

    def process_batch(events: DataFrame, batch_id: int) -> None:
        late_events_table.append(events.filter(is_late), batch_id)
        # Pre-aggregate to one row per customer per day so high-volume accounts don't skew the join.
        daily_totals = events.filter(~is_late).groupBy("customer_id", "purchase_date")
        daily_totals = daily_totals.agg(
            F.count("*").alias("n_lines"), total(price_or_null()).alias("spend")
        )
        new_totals = with_segments(
            daily_totals, filter_by_keys(segments, events, "customer_id")
        ).drop("customer_id")
        existing_totals = table.read_matching(events, "purchase_date")
        grouped = existing_totals.unionByName(new_totals).groupBy(*_KEYS)
        table.upsert(
            grouped.agg(
                F.sum("n_lines").alias("n_lines"), total("spend").alias("spend")
            ),
            batch_id,
        )

    run_stream(
        feed_events(spark, data_dir, files_per_batch), job_dir, process_batch, interval
    )
    return table.read()

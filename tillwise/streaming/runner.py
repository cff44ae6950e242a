"""Helpers for reading the purchase feed as a stream and writing micro-batches to tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillwise.sources.tables import FEED, PURCHASES, InputError

# Cap each micro-batch's input per core to limit the work lost if a job stops while processing a backlog.
BATCH_BYTES_PER_CORE = 256 * 2**20

# Deduplication state for all event IDs outgrows the heap, so use RocksDB unless the session overrides it.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Return a reader that limits each trigger to ``files_per_batch`` files or, by default, by bytes per core."""
    # By default Spark skips new files whose modification time is over a week older than the newest file's.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger",
        spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE,
    )


def get_customer_key_type(spark: SparkSession, data_dir: str) -> str:
    """Return the feed's ``customer_id`` type, falling back to the history if the feed has no files yet."""
    for table in (FEED, PURCHASES):
        with suppress(AnalysisException, InputError):
            return dict(table.read(spark, data_dir, "customer_id").dtypes)[
                "customer_id"
            ]
    return FEED.types["customer_id"]


def read_feed_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Stream the raw feed, which has at-least-once delivery and no ordering guarantee."""
    parent_dir, name = FEED.existing_path(spark, data_dir).rsplit("/", 1)
    schema = FEED.keyed_by(get_customer_key_type(spark, data_dir))
    # The file source requires a directory or a glob. Using a glob also supports a single-file feed.
    return (
        create_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(f"{parent_dir}/{{{name}}}")
    )


def feed_events(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Stream the feed deduplicated by ``event_id``, with the given columns (all by default).

    The watermark is intentionally omitted: events and duplicates may arrive months late, and no event may be lost.
    """
    raw_events = read_feed_stream(spark, data_dir, files_per_batch)
    projected_events = (
        raw_events.select("event_id", *columns) if columns else raw_events
    )
    return deduplicate_within_arrow_batches(projected_events).dropDuplicates(
        ["event_id"]
    )


def deduplicate_within_arrow_batches(events: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id`` within each Arrow batch, without a shuffle.

    Unlike batch deduplication, streaming deduplication shuffles every row. Without this step, a producer that
    keeps resending one event would create a hot key and overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["event_id"], return_index=True)[1])

    return events.mapInArrow(deduplicate_batches, events.schema)


def run_stream(
    stream: DataFrame,
    job_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    cached: bool = True,
) -> None:
    """Pass each micro-batch's new or updated rows to ``process_batch``, checkpointing under ``job_dir``.

    On restart, Spark may replay the last batch with the same ID, so ``process_batch`` must be idempotent.
    If ``cached`` is true, each batch is persisted and fully computed first. Its files are then parsed and its
    state committed exactly once, even if the handler reads the batch twice or skips it.
    """

    def cache_and_process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            batch_df.count()
            process_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{job_dir}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _temporary_conf_defaults(stream.sparkSession, STATE_SETTINGS):
        query = writer.foreachBatch(
            cache_and_process_batch if cached else process_batch
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings not already set on the session, so a query can copy them at startup."""
    added_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in added_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)

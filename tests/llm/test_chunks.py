"""Test the size of Arrow batches sent to Python workers."""

from pyspark.sql import functions as F

from tests.support import session_settings
from tillwise.llm.chunks import CHUNK_BYTES, map_partitions, small_batches

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_small_batches_preserves_rows_and_restores_session_config(spark):
    texts = spark.range(2_000, numPartitions=1).select(
        F.repeat(F.lit("x"), 10_000).alias("text")
    )
    sizes = map_partitions(
        texts,
        lambda batches: (([len(batch)], [batch.nbytes]) for batch in batches),
        "n long, size long",
    )
    with small_batches(spark):
        batches = sizes.collect()
    assert sum(batch.n for batch in batches) == 2_000
    assert max(batch.size for batch in batches) < 2 * CHUNK_BYTES
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None


def test_small_batches_respects_configured_batch_size(spark):
    with session_settings(spark, {BATCH_BYTES_CONFIG_KEY: "12345"}), small_batches(
        spark
    ):
        assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "12345"

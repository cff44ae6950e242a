"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

Each text is keyed by a hash of its bytes. The directory maps key prefixes to buckets, and doubles whenever a bucket
at the global depth overflows. Each bucket is a key range handled by a single task, which resolves hash collisions by
chaining, compares texts byte for byte and writes the bucket's page. Keys are only used to route rows: equality never
relies on a hash.

Each input partition is deduplicated before the shuffle. This limits skew: a bucket receives at most one copy of a
text per input partition, even if that text makes up a third of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.chunks import text_or_empty
from tillwise.llm.words import sizes_to_offsets
from tillwise.runtime import materialize, resolve_output_dir, get_shuffle_partitions

BUCKET_BYTES = 256 * 2**20
KEY_BITS = 63

# Cap the directory at 2 ** MAX_DEPTH slots to bound its broadcast size. With full buckets, this covers a petabyte.
MAX_DEPTH = 22

# Extra prefix bits used when measuring load, beyond those needed for evenly filled buckets.
_SPARE_BITS = 3
_ENTRY_BYTES = 100


@dataclass(frozen=True)
class HashIndex:
    """A hash index stored under ``path`` as a ``directory`` table and a ``pages`` table with one file per bucket."""

    spark: SparkSession
    path: str

    def groups(self) -> DataFrame:
        """Return ``id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every indexed row."""
        pages_df = self._pages()
        join_keys = ["key", "origin", "local_link"]
        agg_exprs = [
            F.count("*").alias("n"),
            F.max("id").alias("id"),
            F.max("link").alias("link"),
        ]
        local_groups_df = pages_df.groupBy(*join_keys).agg(*agg_exprs)
        text_window = Window.partitionBy("key", "link")
        group_stats = [
            F.max("id").over(text_window).alias("keep_id"),
            F.sum("n").over(text_window).alias("group_size"),
        ]
        joined_df = pages_df.join(
            local_groups_df.select(*join_keys, *group_stats), join_keys
        )
        return joined_df.select("id", "keep_id", "group_size", "kept", "text_sha256")

    def kept_rows(self) -> DataFrame:
        """Return the retained row for each distinct text. Requires an index built with ``store_rows``."""
        return self._pages().filter("kept").select("row.*")

    def lookup(self, text: str | None) -> DataFrame:
        """Return the retained ``id`` for a text, or no rows if it is not indexed. Only its bucket's page is read."""
        query_text = text_or_empty(F.lit(text))
        directory_df = self.spark.read.parquet(f"{self.path}/directory")
        global_depth, key_bits = directory_df.select("depth", "key_bits").first()
        key = _key(query_text, key_bits)
        bucket = (
            directory_df.filter(
                F.col("slot") == F.shiftright(key, key_bits - global_depth)
            )
            .first()
            .bucket
        )
        candidates_df = self._pages().filter(
            (F.col("bucket") == bucket) & (F.col("key") == key) & F.col("kept")
        )
        return candidates_df.filter(
            F.col("text_sha256") == F.sha2(query_text, 256)
        ).select("id")

    def _pages(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/pages")


def build_index(
    docs_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    index_dir: str | None = None,
    store_rows: bool = False,
    bucket_bytes: int = BUCKET_BYTES,
    key_bits: int = KEY_BITS,
) -> HashIndex:
    """Build a hash index of all texts at the new path ``index_dir``, which defaults to one on shared storage.

    Texts are compared byte for byte, with null treated as empty. Exactly one row is kept per distinct text, even
    among identical rows: the one with the largest id, with null ranked lowest. Empty input yields an empty index.
    With ``store_rows``, the pages also store the full retained rows, regardless of their column names.
    """
    spark = docs_df.sparkSession
    text = text_or_empty(text_col)
    index = HashIndex(spark, resolve_output_dir(spark, index_dir))
    sizes_df = docs_df.select(
        _key(text, key_bits).alias("key"),
        (F.octet_length(text) + _ENTRY_BYTES).alias("size"),
    )
    local_depths = _plan_directory(
        materialize(sizes_df.distinct()), bucket_bytes, key_bits
    )
    global_depth = int(local_depths.max())
    bucket_ids = assign_bucket_ids(local_depths)
    n_buckets = int(bucket_ids[-1]) + 1
    slots = pa.table(
        {
            "slot": np.arange(len(bucket_ids)),
            "bucket": bucket_ids,
            "local_depth": local_depths,
        }
    )
    directory_df = spark.createDataFrame(slots).withColumns(
        {"depth": F.lit(global_depth), "key_bits": F.lit(key_bits)}
    )
    directory_df.coalesce(1).write.parquet(f"{index.path}/directory")

    keyed_df = docs_df.select(
        _key(text, key_bits).alias("key"),
        F.col(id_col).alias("id"),
        F.sha2(text, 256).alias("text_sha256"),
        F.struct("*" if store_rows else text_col).alias("row"),
    )
    local_dedup_df = (
        _assign_chain_positions(keyed_df, text_col)
        .withColumnRenamed("link", "local_link")
        .withColumns(
            {
                "origin": F.spark_partition_id(),
                "slot": F.shiftright("key", key_bits - global_depth),
            }
        )
    )
    # Duplicates resolved within their input partition only need to be stored, so they can go to any bucket.
    target_bucket = F.when(F.col("kept"), F.col("bucket")).otherwise(
        F.pmod(F.xxhash64("id", "origin"), F.lit(n_buckets))
    )
    routed_df = local_dedup_df.join(
        F.broadcast(directory_df.select("slot", "bucket")), "slot"
    ).withColumn("bucket", target_bucket.cast("int"))
    pages_df = _assign_chain_positions(
        routed_df.drop("slot").repartitionById(n_buckets, "bucket"), text_col
    )
    (pages_df if store_rows else pages_df.drop("row")).write.parquet(
        f"{index.path}/pages"
    )
    return index


def drop_exact_duplicates(
    docs_df: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deduplicate by text as in :func:`build_index`, leaving retained rows unchanged. Texts are shuffled once."""
    return build_index(docs_df, id_col, text_col, store_rows=True).kept_rows()


def grow_directory(loads: np.ndarray, capacity: float) -> np.ndarray:
    """Split overflowing buckets, starting from a single bucket, and return the local depth of each directory slot.

    ``loads`` holds the total bytes for each fixed-length key prefix. A bucket covering a single prefix cannot be
    split and may exceed ``capacity``, which is safe because tasks stream their rows.
    """
    cumulative_loads = sizes_to_offsets(loads)
    local_depths = np.zeros(1, np.int32)
    while True:
        bucket_ids = assign_bucket_ids(local_depths)
        slot_loads = np.diff(cumulative_loads[:: len(loads) // len(local_depths)])
        needs_split = (np.bincount(bucket_ids, slot_loads) > capacity)[bucket_ids] & (
            2**local_depths < len(loads)
        )
        if not needs_split.any():
            return local_depths
        local_depths = local_depths + needs_split
        if 2 ** local_depths.max() > len(local_depths):
            local_depths = np.repeat(local_depths, 2)


def assign_bucket_ids(local_depths: np.ndarray) -> np.ndarray:
    """Assign bucket ids to slots in key order. Slots with the same first ``local_depth`` bits share a bucket."""
    is_bucket_start = (
        np.arange(len(local_depths)) % (len(local_depths) >> local_depths) == 0
    )
    return np.cumsum(is_bucket_start) - 1


def _key(text: Column, key_bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(text), 64 - key_bits)


def _plan_directory(
    sizes_df: DataFrame, bucket_bytes: int, key_bits: int
) -> np.ndarray:
    """Size the directory for the distinct keys, targeting at least one bucket per shuffle partition."""
    total_bytes = sizes_df.agg(F.sum("size")).first()[0] or 1
    capacity = min(
        bucket_bytes, total_bytes / get_shuffle_partitions(sizes_df.sparkSession)
    )
    prefix_bits = min(
        math.ceil(math.log2(total_bytes / capacity)) + _SPARE_BITS, key_bits, MAX_DEPTH
    )
    prefixes, sizes = (
        sizes_df.groupBy(F.shiftright("key", key_bits - prefix_bits))
        .agg(F.sum("size"))
        .toArrow()
        .columns
    )
    loads = np.zeros(2**prefix_bits, np.int64)
    loads[prefixes.to_numpy()] = sizes.to_numpy()
    return grow_directory(loads, capacity)


def _assign_chain_positions(df: DataFrame, text_col: str) -> DataFrame:
    """Set ``link`` to each text's collision-chain position within the partition, and null ``row`` for duplicates."""
    text = F.when(
        F.col("row").isNotNull(), text_or_empty(F.col("row")[text_col]).cast("binary")
    )
    # The UDF depends on row order, so mark it nondeterministic to stop Spark from moving it or eliminating the sort.
    chain_udf = F.arrow_udf(
        _iter_chain_positions, "link int, kept boolean"
    ).asNondeterministic()
    sorted_df = df.sortWithinPartitions("key", F.desc_nulls_last("id"), "text_sha256")
    output_cols = {
        "link": F.col("place.link"),
        "kept": F.col("place.kept"),
        "row": F.when(F.col("place.kept"), F.col("row")),
    }
    return (
        sorted_df.withColumn("place", chain_udf("key", text))
        .withColumns(output_cols)
        .drop("place")
    )


def _iter_chain_positions(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    current_key, chain = None, []
    for keys, texts in batches:
        positions, keep_flags = [], []
        for key, value in zip(keys.to_pylist(), texts):
            if key != current_key:
                current_key, chain = key, []
            text = value.as_py()
            is_new = text is not None and text not in chain
            if is_new:
                chain.append(text)
            positions.append(None if text is None else chain.index(text))
            keep_flags.append(is_new)
        yield pa.StructArray.from_arrays(
            [pa.array(positions, pa.int32()), pa.array(keep_flags, pa.bool_())],
            ["link", "kept"],
        )

"""Skew-aware joins between a large fact table and a lookup table of unknown size.

A single join key may account for a third of the fact rows.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from tillwise.runtime import get_shuffle_partitions, create_local_df

# The broadcast threshold targets compressed files, so scale it up for in-memory rows (to 60 MB by default).
IN_MEMORY_SIZE_FACTOR = 6
MAX_BROADCAST_BYTES = 512 * 2**20

# Maximum lookup size per partition for a shuffled hash join, which avoids sorting the fact table.
MAX_HASH_TABLE_BYTES = 64 * 2**20

# Fraction of rows sampled to detect hot keys. Sampling only affects partitioning, never the join result.
KEY_SAMPLE_FRACTION = 0.01

# Hot keys are salted into buckets of about a quarter of a shuffle partition each.
SALT_BUCKETS_PER_PARTITION = 4

_WORD_BYTES = 8
_BYTES_PER_UNIT = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
    size: int | None = None,
) -> DataFrame:
    """Join ``fact_df`` to ``lookup_df`` (left, inner, semi or anti), handling skewed join keys.

    The lookup's size is measured first, so it should be stored or materialized. If it is small enough to
    broadcast, the fact table is not shuffled. Otherwise each hot key, including null, is salted across several
    tasks and its lookup rows are replicated to each. ``keys_like`` is an optional DataFrame with the same key
    distribution as ``fact_df`` that is cheaper to sample. ``size`` is the lookup's size in bytes, if already known.
    """
    spark = fact_df.sparkSession
    join_keys = [on] if isinstance(on, str) else list(on)
    size = measure_size_bytes(lookup_df) if size is None else size
    if size <= get_broadcast_threshold(spark):
        return fact_df.join(F.broadcast(lookup_df), join_keys, how)
    strategy = (
        "shuffle_hash"
        if size / get_shuffle_partitions(spark) <= MAX_HASH_TABLE_BYTES
        else "merge"
    )
    return salted_join(fact_df, lookup_df, join_keys, how, keys_like, strategy)


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
    strategy: str = "merge",
) -> DataFrame:
    """Join to a lookup table known to be too large to broadcast, salting hot keys. See :func:`lookup_join`."""
    hot_keys_df = _find_hot_keys(fact_df if keys_like is None else keys_like, join_keys)
    # Hashing the partition id spreads duplicate rows across salts, and is stable across task retries.
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *fact_df.columns), "_pieces")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
    salted_df = _with_salt_bucket_count(fact_df, join_keys, hot_keys_df).select(
        *fact_df.columns, salt.alias("_piece")
    )
    replicated_df = _with_salt_bucket_count(lookup_df, join_keys, hot_keys_df).select(
        *lookup_df.columns, all_salts.alias("_piece")
    )
    return salted_df.join(
        replicated_df.hint(strategy), [*join_keys, "_piece"], how
    ).drop("_piece")


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to the rows whose ``key`` appears in ``keys_df``.

    ``df`` should have no hot keys, and ``keys_df`` should be stored or materialized. A small key set is broadcast
    and applied during the scan. Filtering before an outer join avoids shuffling the full table for a small batch.
    """
    distinct_keys_df = keys_df.select(key).distinct()
    if measure_size_bytes(distinct_keys_df) <= get_broadcast_threshold(df.sparkSession):
        return df.join(F.broadcast(distinct_keys_df), key, "left_semi")
    # Use an inner join: Spark may push a semi join below the aggregation that removed the skew.
    return df.join(distinct_keys_df, key)


def cogroup_block_pairs(
    dfs: Sequence[DataFrame], keys: Sequence[str], n_blocks: Sequence[int]
) -> PandasCogroupedOps:
    """Hash-partition two DataFrames into blocks by their ``keys`` and cogroup every left/right pair of blocks.

    Used for searches where neither side can be broadcast. Each row is replicated once per block of the other
    side rather than once per row.
    """

    def group_by_block_pair(side: int, other_side: int) -> GroupedData:
        return (
            dfs[side]
            .withColumns(
                {
                    f"_block_{side}": F.pmod(
                        F.xxhash64(keys[side]), F.lit(n_blocks[side])
                    ).cast("int"),
                    f"_block_{other_side}": F.explode(
                        F.sequence(F.lit(0), F.lit(n_blocks[other_side] - 1))
                    ),
                }
            )
            .groupBy("_block_0", "_block_1")
        )

    return group_by_block_pair(0, 1).cogroup(group_by_block_pair(1, 0))


def measure_size_bytes(df: DataFrame) -> int:
    """Sum the in-memory row sizes in bytes. Spark's own estimate is based on file sizes and can be far too low."""
    row_bytes = sum(
        (_value_bytes(F.col(field.name), field.dataType) for field in df.schema),
        F.lit(_WORD_BYTES),
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum in-memory broadcast size in bytes, or a negative value if broadcasts are disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return min(
        int(amount) * _BYTES_PER_UNIT[unit] * IN_MEMORY_SIZE_FACTOR, MAX_BROADCAST_BYTES
    )


def _value_bytes(column: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, StructType):
        return sum(
            (_value_bytes(column[field.name], field.dataType) for field in data_type),
            _WORD_BYTES,
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return (F.zeroifnull(F.array_size(column)) + 3) * _WORD_BYTES
    if isinstance(data_type, (StringType, BinaryType, ArrayType, MapType)):
        return F.zeroifnull(F.octet_length(column.cast("string"))) + _WORD_BYTES
    return _WORD_BYTES


def _find_hot_keys(fact_df: DataFrame, join_keys: list[str]) -> DataFrame:
    """Return the hashed keys that need multiple salt buckets. The total bucket count bounds the result size."""
    spark = fact_df.sparkSession
    total_buckets = get_shuffle_partitions(spark) * SALT_BUCKETS_PER_PARTITION
    sample_df = fact_df.select(F.xxhash64(*join_keys).alias("_key")).sample(
        KEY_SAMPLE_FRACTION, seed=0
    )
    # The rollup's grand total is the largest count, so a single pass returns both the total and the top keys.
    key_counts = (
        sample_df.rollup("_key")
        .count()
        .orderBy(F.desc("count"))
        .limit(total_buckets + 1)
        .collect()
    )
    sample_size = max((count for _, count in key_counts), default=1)
    bucket_counts = [
        (key, count * total_buckets // sample_size)
        for key, count in key_counts
        if key is not None
    ]
    return create_local_df(
        spark,
        [(key, n) for key, n in bucket_counts if n > 1],
        "_key bigint, _pieces bigint",
    )


def _with_salt_bucket_count(
    df: DataFrame, join_keys: list[str], hot_keys_df: DataFrame
) -> DataFrame:
    return (
        df.withColumn("_key", F.xxhash64(*join_keys))
        .join(F.broadcast(hot_keys_df), "_key", "left")
        .fillna({"_pieces": 1})
    )

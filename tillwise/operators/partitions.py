"""Skew-aware repartitioning into bounded partitions, for data that map-side aggregation would barely reduce."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import KEY_SAMPLE_FRACTION

# This many purchase lines take about 50 MB in a hash table or a sort.
ROWS_PER_TASK = 350_000
MIN_TASKS_PER_CORE = 4

# Keys with fewer rows than this cannot cause partition skew.
HOT_KEY_ROWS = 5_000

# At this many hot keys, all rows are pre-aggregated instead, which bounds the key list for any table size.
MAX_HOT_KEYS = 10_000


def partition_by_key(
    df: DataFrame, keys: Sequence[str], pre_aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition by ``keys``, choosing the number of partitions from the estimated row count.

    Unlike a ``groupBy``, this builds no hash table of all rows before the shuffle. Only rows with hot keys go
    through ``pre_aggregate``, which must combine rows while preserving their schema and totals.
    Keys are sampled eagerly, so ``df`` should be cheap to read. The sample affects the shuffle, never the result.
    """
    key_hash = F.xxhash64(*keys)
    sample = df.select(key_hash.alias("_key")).sample(KEY_SAMPLE_FRACTION, seed=0)
    # The rollup reports the total sample size under a null key, which is unambiguous as hashes are never null.
    frequent_keys = (
        sample.rollup("_key")
        .count()
        .filter(F.col("count") >= HOT_KEY_ROWS * KEY_SAMPLE_FRACTION)
    )
    counts = dict(
        frequent_keys.orderBy(F.desc("count")).limit(MAX_HOT_KEYS + 1).collect()
    )
    n_rows = counts.pop(None, 0) / KEY_SAMPLE_FRACTION
    is_hot_key = (
        key_hash.isin(list(counts)) if len(counts) < MAX_HOT_KEYS else F.lit(True)
    )
    n_partitions = max(
        ceil(n_rows / ROWS_PER_TASK),
        MIN_TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        df.filter(~is_hot_key)
        .unionByName(pre_aggregate(df.filter(is_hot_key)))
        .repartition(n_partitions, *keys)
    )

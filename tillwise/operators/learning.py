"""Training data preparation for MLlib estimators, which make many passes over their input."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from tillwise.runtime import materialize

# Maximum number of quantile bins per feature when searching for tree splits.
MAX_BINS = 256

# Partitions should be small enough to fit in memory and large enough to justify the task overhead.
MAX_ROWS_PER_TASK = 1_000_000
MIN_ROWS_PER_TASK = 5_000


def repartition_for_training(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across the available cores, or into more partitions if the row count requires it.

    A seeded estimator is reproducible only if the row order is deterministic, so rows are partitioned and
    sorted by ``keys``, which default to all columns.
    """
    input_df = materialize(df)
    keys = keys or df.columns
    n_rows = input_df.count()
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        math.ceil(n_rows / MAX_ROWS_PER_TASK),
        min(math.ceil(n_rows / MIN_ROWS_PER_TASK), n_cores),
        1,
    )
    return materialize(
        input_df.repartition(n_partitions, *keys).sortWithinPartitions(*keys)
    )

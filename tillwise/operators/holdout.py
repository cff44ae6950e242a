"""Deterministic train/test splits based on a hash of the customer id."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.defaults import SEED
from tillwise.functions.draws import digest
from tillwise.operators.ranking import with_row_index

TEST_FRACTION = 0.2


def with_holdout(
    customers_df: DataFrame, share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Flag approximately ``share`` of the customers as ``is_test``. Assignments are stable as the data grows."""
    hash_prefix = F.conv(
        F.substring(digest(seed, "split", "customer_id"), 1, 8), 16, 10
    ).cast("bigint")
    return customers_df.withColumn("is_test", hash_prefix / 2**32 < share)


def with_exact_holdout(
    customers_df: DataFrame, share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Flag exactly ``share`` of the customers, rounded up, as ``is_test``, selecting those with the lowest hashes."""
    hashed_df = customers_df.withColumn("_ticket", digest(seed, "split", "customer_id"))
    ranked_df, row_count = with_row_index(
        hashed_df, ["_ticket", "customer_id"], "_position"
    )
    test_count = math.ceil(row_count * Fraction(str(share)))
    return ranked_df.select(
        *customers_df.columns, (F.col("_position") < test_count).alias("is_test")
    )

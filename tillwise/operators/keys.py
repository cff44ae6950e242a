"""Dense surrogate keys: the codes 0 to n-1 for the n distinct values of a column."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.money import price_or_null
from tillwise.operators.joins import lookup_join
from tillwise.operators.ranking import with_row_index
from tillwise.runtime import run_concurrently


def encode_keys(df: DataFrame, key: str, code: str) -> DataFrame:
    """Map the distinct non-null values of ``key`` to zero-based surrogate keys, in ascending order."""
    key_mapping, _ = with_row_index(df.select(key).dropna().distinct(), [key], code)
    return key_mapping


def assign_new_surrogate_keys(
    key_mapping: DataFrame, incoming: DataFrame, key: str, code: str, time_col: str
) -> DataFrame:
    """Assign the next available surrogate keys to values missing from ``key_mapping``, in first-seen order."""
    max_code = key_mapping.agg(F.max(code)).first()[0]
    next_code = 0 if max_code is None else max_code + 1
    first_seen = (
        incoming.dropna(subset=[key]).groupBy(key).agg(F.min(time_col).alias(time_col))
    )
    new_keys, _ = with_row_index(
        first_seen.join(key_mapping, key, "left_anti"), [time_col, key]
    )
    return new_keys.select(key, (F.col("position") + next_code).alias(code))


def encode_lines(lines: DataFrame, base_date: date) -> DataFrame:
    """Encode purchase lines as numeric columns: customer code, article code, day offset and price."""
    customer_codes, article_codes = run_concurrently(
        lines.sparkSession,
        partial(encode_keys, lines, "customer_id", "customer_code"),
        partial(encode_keys, lines, "article_id", "article_code"),
    )
    day_offset = F.datediff("purchase_date", F.lit(base_date)).alias("day_offset")
    encoded = lines.select(
        "customer_id", "article_id", day_offset, price_or_null().alias("price")
    )
    encoded = lookup_join(encoded, article_codes, "article_id").drop("article_id")
    encoded = lookup_join(encoded, customer_codes, "customer_id", keys_like=lines)
    return encoded.select("customer_code", "article_code", "day_offset", "price")

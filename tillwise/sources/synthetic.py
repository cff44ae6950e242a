"""Synthetic customers and purchases generated from known archetypes, for testing without real data.

Every value is a function of the seed and the row's key, so the tables are reproducible on any cluster.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.defaults import SEED
from tillwise.functions.draws import KeyedRandom
from tillwise.functions.literals import array_literal, map_value


@dataclass(frozen=True)
class Archetype:
    """Purchase behaviour parameters for one customer archetype. Ranges are inclusive.

    A customer's season starts on a day sampled from ``season_start``; purchase dates are uniform within it.
    """

    share: float
    lines: tuple[int, int]
    season_start: tuple[int, int]
    season_days: int
    mean_price: float
    favourites: tuple[int, int]


# Customer archetypes, club statuses with their probabilities, and categories ordered by category code.
ARCHETYPES = {
    "loyal_high_spender": Archetype(0.15, (25, 59), (700, 700), 30, 45.0, (2, 3)),
    "seasonal_bargain": Archetype(0.35, (6, 14), (0, 689), 30, 15.0, (1, 2)),
    "one_time": Archetype(0.30, (1, 1), (0, 0), 530, 25.0, (1, 1)),
    "category_loyalist": Archetype(0.20, (15, 29), (0, 0), 730, 35.0, (1, 1)),
}
CLUB_STATUSES = {"ACTIVE": 0.7, "PRE-CREATE": 0.2, "LEFT CLUB": 0.1}
CATEGORIES = (
    "Accessories",
    "Footwear",
    "Garment Lower Body",
    "Garment Upper Body",
    "Nightwear",
    "Outerwear",
    "Underwear",
)

START_DATE = date(2024, 1, 1)
AGE_RANGE = (18, 69)
MIN_PRICE = 3.0
RELATIVE_PRICE_DEVIATION = 0.35
ARTICLES_PER_CATEGORY = 100_000
CUSTOMERS_PER_TASK = 500_000


def assign_archetype(seed: int = SEED) -> Column:
    """Return the archetype of a row's ``customer_id``."""
    shares = {name: archetype.share for name, archetype in ARCHETYPES.items()}
    return KeyedRandom(seed, "customer_id").choice("archetype", shares)


def generate_customers(spark: SparkSession, count: int, seed: int = SEED) -> DataFrame:
    """Generate customers 1 to ``count`` with an age, a club status and an archetype."""
    num_partitions = max(
        spark.sparkContext.defaultParallelism, count // CUSTOMERS_PER_TASK
    )
    rng = KeyedRandom(seed, "customer_id")
    ids = spark.range(1, count + 1, numPartitions=num_partitions).toDF("customer_id")
    return ids.withColumns(
        {
            "age": rng.integer("age", *AGE_RANGE),
            "club_member_status": rng.choice("status", CLUB_STATUSES),
            "archetype": assign_archetype(seed),
        }
    )


def generate_purchases(customers: DataFrame, seed: int = SEED) -> DataFrame:
    """Expand customers (``customer_id``, ``archetype``) into purchase lines, without a shuffle."""
    customer_rng = KeyedRandom(seed, "customer_id")
    line_rng = KeyedRandom(seed, "customer_id", "line")
    profiles = customers.select(
        "customer_id",
        "archetype",
        customer_rng.integer("lines", *_range(lambda archetype: archetype.lines)).alias(
            "n_lines"
        ),
        customer_rng.integer(
            "season", *_range(lambda archetype: archetype.season_start)
        ).alias("season_start"),
        customer_rng.integer(
            "favourites", *_range(lambda archetype: archetype.favourites)
        ).alias("n_favourites"),
        customer_rng.permutation("taste", len(CATEGORIES)).alias("taste"),
        _get_archetype_attribute(lambda archetype: archetype.season_days).alias(
            "season_days"
        ),
        _get_archetype_attribute(lambda archetype: archetype.mean_price).alias(
            "mean_price"
        ),
    )
    lines = profiles.withColumn("line", F.explode(F.sequence(F.lit(1), "n_lines")))
    code = F.get("taste", line_rng.integer("category", 0, F.col("n_favourites") - 1))
    article_id = code.cast("bigint") * ARTICLES_PER_CATEGORY + line_rng.integer(
        "article", 0, ARTICLES_PER_CATEGORY - 2
    )
    price = F.col("mean_price") * (
        1 + RELATIVE_PRICE_DEVIATION * line_rng.normal("price")
    )
    day_offset = F.col("season_start") + line_rng.integer(
        "day", 0, F.col("season_days") - 1
    )
    return lines.select(
        "customer_id",
        article_id.alias("article_id"),
        (F.rint(F.greatest(price, F.lit(MIN_PRICE)) * 100) / 100).alias("price"),
        F.date_add(F.lit(START_DATE), day_offset).alias("purchase_date"),
        F.get(array_literal(CATEGORIES, "string"), code).alias("category"),
        line_rng.integer("channel", 1, 2).alias("sales_channel_id"),
        "archetype",
    )


def _get_archetype_attribute(getter: Callable[[Archetype], float]) -> Column:
    return map_value(
        F.col("archetype"),
        {name: getter(archetype) for name, archetype in ARCHETYPES.items()},
    )


def _range(getter: Callable[[Archetype], tuple[int, int]]) -> tuple[Column, Column]:
    return _get_archetype_attribute(lambda x: getter(x)[0]), _get_archetype_attribute(
        lambda x: getter(x)[1]
    )

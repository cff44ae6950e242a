"""Input loading and preparation shared across jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.centroids import Centroids
from tillwise.operators.features import (
    FEATURE_INPUT_COLUMNS,
    SEGMENT_FEATURES,
    compute_model_features,
)
from tillwise.operators.moments import Moments, compute_moments
from tillwise.operators.rfm import RFM_INPUT_COLUMNS
from tillwise.operators.summaries import summarize
from tillwise.runtime import materialize
from tillwise.sources import files
from tillwise.sources.tables import CENTROIDS, FEED, PURCHASES


def read_rfm_lines(
    spark: SparkSession, data_dir: str, through: date | None = None
) -> DataFrame:
    """Read purchase lines (customer, date, price), pruning month partitions after ``through``."""
    return PURCHASES.read(spark, data_dir, *RFM_INPUT_COLUMNS, through=through)


def feature_lines(
    spark: SparkSession, data_dir: str, through: date | None = None
) -> DataFrame:
    """Read purchase lines (customer, date, price, category), pruning month partitions after ``through``."""
    return PURCHASES.read(spark, data_dir, *FEATURE_INPUT_COLUMNS, through=through)


def feed_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the feed as purchase lines with the given columns, deduplicating redelivered events."""
    return FEED.read(spark, data_dir, "event_id", *columns).distinct().drop("event_id")


def history_summary(spark: SparkSession, data_dir: str, cache_dir: str) -> DataFrame:
    """Read the summary of the static purchase history from ``cache_dir``, writing it on the first call."""
    path = f"{cache_dir}/history_summary"
    if not files.is_write_complete(spark, path):
        files.overwrite_writer(summarize(feature_lines(spark, data_dir))).parquet(path)
    return spark.read.parquet(path)


def load_centroids(spark: SparkSession, data_dir: str) -> Centroids:
    """Load the centroids of the current segment model."""
    return Centroids.from_table(CENTROIDS.read(spark, data_dir))


def load_standardized_customers(
    spark: SparkSession, data_dir: str, as_of: date
) -> tuple[DataFrame, Moments]:
    """Return each customer's materialized features and z-scores, and the moments used to standardize them."""
    features = materialize(
        compute_model_features(feature_lines(spark, data_dir), as_of)
    )
    moments = compute_moments(features, SEGMENT_FEATURES)
    return moments.standardize(features), moments

"""Prepare training tokens from raw documents: quality filtering, exact and near deduplication, mixing and encoding.

Each stage reads the output of the previous one. Intermediate results are written to Parquet, so executor loss
only requires recomputing part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm.exact_dedup import drop_exact_duplicates
from tillwise.llm.mixing import apply_mix
from tillwise.llm.near_dedup import drop_near_duplicates
from tillwise.llm.quality import filter_by_score
from tillwise.llm.queries import (
    DOCUMENTS,
    MIN_QUALITY,
    train_quality_model,
    tokenise_with_digests,
    plan_training_mix,
)
from tillwise.runtime import resolve_output_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return filter_by_score(docs, train_quality_model(spark, sf_dir), MIN_QUALITY)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as an empty string."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate group (80% five-word shingle similarity) and all texts with no words."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match source weights, using each at most twice and dropping those with no words."""
    return apply_mix(docs, plan_training_mix(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and the decoded text. Null text yields no tokens."""
    return tokenise_with_digests(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``sf_dir``. Each writes a new directory under ``out_dir`` (default: the shared directory)."""
    output_dir = resolve_output_dir(spark, out_dir)
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}.parquet")
        docs = spark.read.parquet(f"{output_dir}/{name}.parquet")
    return docs

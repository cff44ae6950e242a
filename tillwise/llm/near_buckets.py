"""Candidate buckets for near-duplicate detection. Each has an *anchor* that its texts are compared with first.

Each LSH band key defines a bucket. Pages that share a template produce oversized buckets without being duplicates,
and comparing all their pairs would take quadratic time. Texts in oversized buckets are therefore re-bucketed by
their rare shingles using prefix filtering (Xiao et al., "Efficient similarity joins for near duplicate detection",
2008). The overlap of two texts is limited to their rarest shared shingle and the more frequent ones, so a text only
needs the buckets of shingles for which that bound can still reach the threshold. No matches are lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.chunks import Columns, map_chunks
from tillwise.llm.hyperminhash import SimilarityConfig, hash_shingles
from tillwise.operators.joins import lookup_join, filter_by_keys, salted_join
from tillwise.runtime import materialize, materialize_as_parquet

_COLUMNS = ("id", "n_shingles", "bucket", "rank", "anchor")


def find_candidate_buckets(
    sketches: DataFrame, texts: DataFrame, similarity: SimilarityConfig, max_size: int
) -> DataFrame:
    """Return the ``id`` and ``n_shingles`` of the texts in every ``bucket`` with more than one text.

    A band bucket is oversized if it has more than ``max_size`` texts; otherwise its anchor is its lowest id.
    Among the anchors of a text's buckets, the one with the lowest ``rank`` is the most likely match.
    """
    entries = sketches.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("id").alias("anchor"), F.count("*").alias("n_texts")
    )
    shared_buckets = materialize(bucket_stats.filter("n_texts > 1"))
    candidates = materialize_as_parquet(
        salted_join(
            entries, shared_buckets, ["bucket"], "inner", strategy="shuffle_hash"
        )
    )
    oversized_ids = candidates.filter(F.col("n_texts") > max_size).select("id")
    small_buckets = (
        candidates.filter(F.col("n_texts") <= max_size)
        .withColumn("rank", F.lit(0.0))
        .select(*_COLUMNS)
    )
    if oversized_ids.isEmpty():
        return small_buckets

    # Texts in oversized buckets also appear in many small ones. Re-bucket all texts in those, so they can be dropped.
    flagged = small_buckets.join(
        oversized_ids.distinct().withColumn("in_crowd", F.lit(True)), "id", "left"
    )
    flagged = materialize(
        flagged.withColumn(
            "touched", F.count("in_crowd").over(Window.partitionBy("bucket")) > 0
        )
    )
    affected_texts = materialize(
        filter_by_keys(
            texts, oversized_ids.union(flagged.filter("touched").select("id")), "id"
        )
    )
    prefix_buckets = _assign_bucket_anchors(
        _filter_compatible_entries(_select_prefix_shingles(affected_texts, similarity))
    )
    return flagged.filter("NOT touched").select(*_COLUMNS).union(prefix_buckets)


def _select_prefix_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each text's prefix shingles: those that could be the rarest one it shares with a near duplicate.

    ``room`` is the maximum shingle count of such a duplicate. ``rank`` decreases as the cosine similarity between
    the text and the sum of all texts increases.
    """

    def count_shingles(chunk: pa.RecordBatch) -> Columns:
        shingles = np.concatenate(hash_shingles(chunk["text"], similarity.words))
        return np.unique(shingles.view(np.int64), return_counts=True)

    def explode_shingles(chunk: pa.RecordBatch) -> Columns:
        shingle_sets = hash_shingles(chunk["text"], similarity.words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        return (
            chunk["id"].to_numpy().repeat(sizes),
            sizes.repeat(sizes),
            np.concatenate(shingle_sets).view(np.int64),
        )

    doc_freqs = (
        map_chunks(texts, count_shingles, "bucket long, n long")
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"))
    )
    shingles = map_chunks(
        texts, explode_shingles, "id long, n_shingles long, bucket long"
    )
    shared_shingles = lookup_join(
        shingles, materialize_as_parquet(doc_freqs.filter("n > 1")), "bucket", "inner"
    )
    sorted_shingles = shared_shingles.groupBy("id", "n_shingles").agg(
        F.sort_array(F.collect_set(F.struct("n", "bucket")), asc=False)["bucket"].alias(
            "commonest_first"
        ),
        (-F.sum("n") / F.sqrt("n_shingles")).alias("rank"),
    )
    entries = sorted_shingles.select(
        "id",
        "n_shingles",
        "rank",
        F.posexplode("commonest_first").alias("place", "bucket"),
    )
    # Round both bounds outwards so that floating-point error cannot exclude a pair exactly at the threshold.
    max_overlap = F.col("place") + 1
    in_prefix = max_overlap >= F.floor(similarity.threshold * F.col("n_shingles"))
    max_match_size = (
        F.ceil(max_overlap / similarity.threshold) + max_overlap - F.col("n_shingles")
    )
    return materialize_as_parquet(
        entries.filter(in_prefix).withColumn("room", max_match_size).drop("place")
    )


def _filter_compatible_entries(entries: DataFrame) -> DataFrame:
    """Apply a length filter: keep entries whose size limit (``room``) admits a text in their bucket, and vice versa."""
    aggs = [
        F.min("n_shingles").alias("smallest"),
        F.max("room").alias("most_room"),
        F.count("*").alias("n_texts"),
    ]
    buckets = materialize_as_parquet(
        entries.groupBy("bucket")
        .agg(*aggs)
        .filter("n_texts > 1 AND smallest <= most_room")
    )
    with_bounds = lookup_join(entries, buckets, "bucket", "inner")
    return with_bounds.filter("smallest <= room AND n_shingles <= most_room").select(
        *entries.columns
    )


def _assign_bucket_anchors(entries: DataFrame) -> DataFrame:
    """Use each bucket's most central text as its anchor. An outlier would leave the rest to be compared pairwise."""
    best_anchor = F.min(F.struct("rank", F.col("id").alias("anchor"))).alias("typical")
    buckets = (
        entries.groupBy("bucket")
        .agg(best_anchor, F.count("*").alias("n_texts"))
        .filter("n_texts > 1")
    )
    anchors = materialize_as_parquet(buckets.select("bucket", "typical.*"))
    return materialize_as_parquet(
        lookup_join(entries.drop("rank"), anchors, "bucket", "inner").select(*_COLUMNS)
    )

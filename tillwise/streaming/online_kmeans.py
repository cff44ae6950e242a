"""Online k-means that updates the segment model as purchases arrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.defaults import FEED_AS_OF
from tillwise.functions.literals import map_value
from tillwise.operators.centroids import Centroids
from tillwise.operators.features import FEATURE_INPUT_COLUMNS, SEGMENT_FEATURES
from tillwise.operators.kmeans import (
    WeightedCentroids,
    mini_batch_step,
    refresh_centroids,
)
from tillwise.operators.summaries import (
    summarize_stream,
    to_features,
    merge_with_history,
)
from tillwise.plans.inputs import history_summary, load_centroids
from tillwise.runtime import resolve_output_dir
from tillwise.sources import files
from tillwise.sources.batches import AppendOnlyTable, KeyedTable
from tillwise.sources.tables import CENTROIDS, InputError
from tillwise.streaming.runner import feed_events, run_stream

_MODEL_SCHEMA = f"{CENTROIDS.schema}, n_customers bigint"


def stream_online_kmeans(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = FEED_AS_OF,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the segment centroids with mini-batch k-means, saving the model after each micro-batch.

    Centroids are initialized from the deployed model, which also gives historical customers their initial clusters.
    Each micro-batch reassigns its customers and shifts each centroid by the change in its cluster mean.
    A customer's previous contribution is removed first; otherwise an account that appears in every batch would
    bias its centroid. Returns each centroid with its cluster size and ``drift``, the scaled distance from the
    deployed model. Recency is relative to a single ``as_of``, so restarting with another date raises ``InputError``.
    """
    job_dir = f"{resolve_output_dir(spark, out_dir)}/live_model"
    _require_same_as_of_date(spark, f"{job_dir}/as_of", as_of)
    base_model = load_centroids(spark, data_dir)
    history = history_summary(spark, data_dir, job_dir)

    def assign_clusters(summaries: DataFrame, model: Centroids) -> DataFrame:
        return model.assign(to_features(summaries, as_of)).select(
            "customer_id", "cluster", *SEGMENT_FEATURES
        )

    initial_assignments = assign_clusters(history, base_model)
    members = KeyedTable(spark, f"{job_dir}/members", initial_assignments.schema)
    model_versions = AppendOnlyTable(spark, f"{job_dir}/versions", _MODEL_SCHEMA)
    initial_means_table = AppendOnlyTable(
        spark, f"{job_dir}/first_means", _MODEL_SCHEMA
    )
    if not initial_means_table.finished():
        initial_means_table.append(
            refresh_centroids(initial_assignments, base_model, steps=1).to_table(spark),
            batch=0,
        )
    initial_means = WeightedCentroids.from_table(initial_means_table.read())
    offsets = base_model.centres - initial_means.centroids.centres

    def save_version(
        model: WeightedCentroids, assignments: DataFrame, version: int
    ) -> None:
        # Write the model first: it is derived from the previous assignments, and a retry keeps the saved version.
        model_versions.append(model.to_table(spark), version)
        members.upsert(assignments, version)

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        model = WeightedCentroids.from_table(model_versions.read([batch_id]))
        new_assignments = assign_clusters(
            merge_with_history(updates, history), model.centroids
        )
        means = mini_batch_step(
            model.shifted(-offsets), new_assignments, members.read_matching(updates)
        )
        save_version(means.shifted(offsets), new_assignments, batch_id + 1)

    if members.last_batch() < 0:
        save_version(
            WeightedCentroids(base_model, initial_means.sizes),
            initial_assignments,
            version=0,
        )
    run_stream(
        summarize_stream(
            feed_events(spark, data_dir, files_per_batch, FEATURE_INPUT_COLUMNS)
        ),
        job_dir,
        process_batch,
        interval,
    )

    drift = F.sqrt(
        map_value(
            F.col("cluster_id"), dict(zip(base_model.ids, base_model.distances()))
        )
    ).alias("drift")
    latest_centroids = model_versions.read(model_versions.finished()[-1:])
    return latest_centroids.select(
        F.col("cluster_id").alias("cluster"), *SEGMENT_FEATURES, "n_customers", drift
    )


def _require_same_as_of_date(spark: SparkSession, note: str, as_of: date) -> None:
    saved_as_of = files.read_text(spark, note)
    if not saved_as_of:
        files.write_text(spark, note, str(as_of))
    elif saved_as_of != str(as_of):
        raise InputError(
            f"The saved model measures recency to {saved_as_of}; use a new output folder for {as_of}"
        )

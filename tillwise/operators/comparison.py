"""Metrics for comparing multiple segmentations of the same customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.defaults import SEED
from tillwise.operators.segments import compute_label_agreement
from tillwise.operators.silhouette import compute_sampled_silhouettes


def compare_clusterings(
    points_df: DataFrame,
    feature_cols: Sequence[str],
    label_cols: Sequence[str],
    seed: int = SEED,
) -> list[tuple]:
    """Compute clustering metrics for each label column of a materialized DataFrame. Null labels denote noise.

    Returns one tuple per column: its name, cluster count, noise fraction, silhouette score of the sampled non-noise
    points, and adjusted Rand index against the first of ``label_cols``. The index treats noise as a single cluster.
    """
    silhouettes_df = compute_sampled_silhouettes(
        points_df, feature_cols, label_cols, seed=seed
    )
    silhouettes = dict(silhouettes_df.select("labelling", "silhouette").collect())
    return [
        (
            label_col,
            *points_df.agg(
                F.count_distinct(label_col), F.avg(F.isnull(label_col).cast("double"))
            ).first(),
            silhouettes[label_col],
            compute_label_agreement(points_df, label_col, label_cols[0])
            .first()
            .adjusted_rand,
        )
        for label_col in label_cols
    ]

"""Centroid-based segment models and nearest-centroid assignment."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.literals import array_literal
from tillwise.functions.vectors import squared_distance
from tillwise.operators.features import SEGMENT_FEATURES
from tillwise.operators.moments import Moments
from tillwise.runtime import collect_at_most, create_local_df

# Centroids are inlined as literals in the query plan. Use tillwise.operators.embeddings for larger sets.
MAX_CLUSTERS = 1_000


@dataclass(frozen=True)
class Centroids:
    """Cluster centroids sorted by ascending ``ids``. Distances divide each feature difference by ``scales``."""

    features: Sequence[str]
    ids: Sequence[int]
    centres: np.ndarray
    scales: np.ndarray

    @classmethod
    def unscaled(
        cls, features: Sequence[str], centres: Sequence[Sequence[float]]
    ) -> Centroids:
        """Create a model with zero-based cluster ids and unscaled Euclidean distances."""
        matrix = np.array(centres, dtype=float).reshape(-1, len(features))
        return cls(features, range(len(matrix)), matrix, np.ones_like(matrix))

    @classmethod
    def from_table(
        cls, df: DataFrame, features: Sequence[str] = SEGMENT_FEATURES
    ) -> Centroids:
        """Load a model with one row per cluster: ``cluster_id``, the features and their ``_scale`` columns."""
        model_df = df.select("cluster_id", *features, *_scale_column_names(features))
        rows = sorted(collect_at_most(model_df, MAX_CLUSTERS, "the segment model"))
        values = np.array([row[1:] for row in rows], dtype=float).reshape(
            -1, 2 * len(features)
        )
        return cls(features, [row.cluster_id for row in rows], *np.hsplit(values, 2))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with the schema expected by :meth:`from_table`."""
        values = np.hstack([self.centres, self.scales]).tolist()
        fields_ddl = ", ".join(
            f"{name} double"
            for name in (*self.features, *_scale_column_names(self.features))
        )
        rows = [(cluster_id, *row) for cluster_id, row in zip(self.ids, values)]
        return create_local_df(
            spark, rows, f"cluster_id bigint, {fields_ddl}"
        ).coalesce(1)

    def in_feature_units(self, moments: Moments) -> Centroids:
        """Convert centroids fitted on z-scores to the original feature units, preserving cluster assignments."""
        centres = moments.mean + self.centres * moments.deviation
        return Centroids(
            moments.columns, self.ids, centres, self.scales * moments.deviation
        )

    def distances(self) -> list[Column]:
        """Return one squared-distance expression per centroid. A zero scale is treated as 1."""
        scales = np.where(self.scales == 0, 1.0, self.scales)
        return [
            squared_distance(self.features, centre, scale)
            for centre, scale in zip(self.centres, scales)
        ]

    def assign(self, df: DataFrame, output_col: str = "cluster") -> DataFrame:
        """Add the nearest cluster and its ``squared_distance`` without a shuffle, breaking ties by lowest id."""
        nearest_index = (
            F.array_position("_distances", F.col("squared_distance")).cast("int") - 1
        )
        return (
            df.withColumn(
                "_distances", F.array(*self.distances()).cast("array<double>")
            )
            .withColumn("squared_distance", F.array_min("_distances"))
            .withColumn(
                output_col, F.get(array_literal(self.ids, "bigint"), nearest_index)
            )
            .drop("_distances")
        )


def _scale_column_names(features: Sequence[str]) -> list[str]:
    return [f"{feature}_scale" for feature in features]

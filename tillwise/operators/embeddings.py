"""Nearest-centroid assignment for high-dimensional vectors and any number of centroids."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from tillwise.operators.joins import cogroup_block_pairs
from tillwise.operators.kernels import as_matrix, find_nearest_centre
from tillwise.runtime import materialize

# Maximum number of values (32 MB) per broadcast or block.
MAX_BLOCK_VALUES = 4_000_000


def compute_mean_vectors(
    df: DataFrame, label_col: str, vector_col: str, width: int
) -> DataFrame:
    """Compute the element-wise mean vector for each non-null label, as (``label``, ``centre``) rows."""
    means_sql = ", ".join(f"avg(`{vector_col}`[{index}])" for index in range(width))
    grouped_by_label = df.dropna(subset=[label_col]).groupBy(
        F.col(label_col).alias("label")
    )
    return grouped_by_label.agg(F.expr(f"array({means_sql})").alias("centre"))


def assign_nearest(
    df: DataFrame,
    vector_col: str,
    centroids_df: DataFrame,
    width: int,
    max_values: int = MAX_BLOCK_VALUES,
) -> DataFrame:
    """Add ``nearest_label`` and ``squared_distance`` for the nearest (``label``, ``centre``) centroid.

    Ties are broken by lowest label. Vectors must be finite and have ``width`` elements. If the centroids are too
    large to broadcast, a shuffled block join is used instead. Both columns are null if there are no centroids.
    """
    match_schema = (
        StructType()
        .add("squared_distance", DoubleType())
        .add("label", centroids_df.schema["label"].dataType)
    )
    centroids_df = materialize(centroids_df.select("label", "centre"))
    centroid_count, invalid_count = centroids_df.agg(
        F.count("*"), F.count_if(F.array_size("centre") != width)
    ).first()
    if invalid_count:
        raise ValueError(f"Every centroid must have {width} elements.")
    rows_per_block = max(max_values // width, 1)
    if not centroid_count:
        matched_df = df.withColumn("_best", F.lit(None).cast(match_schema))
    elif centroid_count <= rows_per_block:
        matched_df = df.withColumn(
            "_best",
            _nearest_by_broadcast(
                df.sparkSession,
                sorted(centroids_df.collect()),
                vector_col,
                match_schema,
            ),
        )
    else:
        indexed_df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
        points_df = indexed_df.select("_row", F.col(vector_col).alias("point"))
        matched_df = indexed_df.join(
            _nearest_by_block_join(
                points_df, centroids_df, width, rows_per_block, match_schema
            ),
            "_row",
        )
    return matched_df.select(
        *df.columns,
        F.col("_best.label").alias("nearest_label"),
        "_best.squared_distance",
    )


def _nearest_by_broadcast(
    spark: SparkSession,
    centroids: Sequence[Row],
    vector_col: str,
    match_schema: StructType,
) -> Column:
    labels, centres = zip(*centroids)
    broadcast_centroids = spark.sparkContext.broadcast(
        (pa.array(labels), np.array(centres, dtype=float))
    )

    def find_nearest(vectors: pa.Array) -> pa.Array:
        centroid_labels, centroid_matrix = broadcast_centroids.value
        nearest_indices, distances = find_nearest_centre(
            as_matrix(vectors, centroid_matrix.shape[1]), centroid_matrix
        )
        return pa.StructArray.from_arrays(
            [pa.array(distances), centroid_labels.take(nearest_indices)],
            match_schema.names,
        )

    return F.arrow_udf(find_nearest, match_schema)(vector_col)


def _nearest_by_block_join(
    points_df: DataFrame,
    centroids_df: DataFrame,
    width: int,
    rows_per_block: int,
    match_schema: StructType,
) -> DataFrame:
    def find_nearest(point_block: pa.Table, centroid_block: pa.Table) -> pa.Table:
        point_block, centroid_block = (
            point_block if len(centroid_block) else point_block[:0]
        ), centroid_block.sort_by("label")
        matrices = (
            as_matrix(vectors.combine_chunks(), width)
            for vectors in (point_block["point"], centroid_block["centre"])
        )
        nearest_indices, distances = find_nearest_centre(*matrices)
        return pa.table(
            {
                "squared_distance": distances,
                "label": centroid_block["label"].take(nearest_indices),
                "_row": point_block["_row"],
            }
        )

    n_blocks = [
        max(math.ceil(df.count() / rows_per_block), 1)
        for df in (points_df, centroids_df)
    ]
    block_pairs = cogroup_block_pairs(
        (points_df, centroids_df), ("_row", "label"), n_blocks
    )
    candidates_df = block_pairs.applyInArrow(
        find_nearest, StructType([*match_schema]).add("_row", LongType())
    )
    return candidates_df.groupBy("_row").agg(
        F.min(F.struct(*match_schema.names)).alias("_best")
    )

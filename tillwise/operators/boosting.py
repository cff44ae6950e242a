"""Gradient-boosted regression trees, trained with MLlib on the full dataset.

A tree only depends on which bin each feature falls into. Rows with identical bins reach the same leaf in every
tree, and under squared loss their count and mean label determine every split and leaf value. Large datasets are
therefore pre-aggregated to one weighted row per bin combination, which yields the same trees while reducing the
data read by hundreds of training passes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.defaults import SEED
from tillwise.functions.vectors import to_vector
from tillwise.operators.bins import fit_bins
from tillwise.operators.learning import MAX_BINS, repartition_for_training
from tillwise.runtime import materialize

TREES = 150
DEPTH = 3
LEARNING_RATE = 0.1

# Up to this row count, MLlib finds the same bins itself and too few rows share them to justify pre-aggregation.
MERGE_ABOVE_ROWS = MAX_BINS**2

_MAGNITUDES_PER_E_FOLD = 4


@dataclass(frozen=True)
class BoostedModel:
    """A GBT model fitted on ``features``, bucketized by ``bins`` if set. Both stages support MLlib persistence."""

    features: Sequence[str]
    trees: GBTRegressionModel
    bins: Bucketizer | None = None

    def score(self, df: DataFrame, name: str = "predicted_ltv") -> DataFrame:
        """Add the unclipped prediction as column ``name``."""
        input_exprs = _inputs(self.features)
        input_df = df.withColumns(input_exprs)
        input_cols = list(input_exprs)
        if self.bins:
            input_df = self.bins.transform(input_df)
            input_cols = self.bins.getOutputCols()
        scored_df = self.trees.transform(
            input_df.withColumn("_inputs", to_vector(input_cols))
        )
        return scored_df.select(*df.columns, F.col("_boosted").alias(name, metadata={}))


def fit_boosted_trees(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    seed: int = SEED,
    trees: int = TREES,
    depth: int = DEPTH,
) -> BoostedModel:
    """Fit a GBT regressor for ``label`` with squared loss on all rows of ``df``."""
    train_df = materialize(df.select(*features, label))
    input_exprs = _inputs(features)
    row_count = train_df.count()
    if not row_count:
        raise ValueError(f"There are no customers to learn {label} from.")
    estimator = GBTRegressor(
        featuresCol="_inputs",
        labelCol=label,
        predictionCol="_boosted",
        lossType="squared",
        maxIter=trees,
        maxDepth=depth,
        # MLlib fits each tree to twice the residual, so halve the step size to get the conventional learning rate.
        stepSize=LEARNING_RATE / 2,
        maxBins=MAX_BINS,
        seed=seed,
    )
    if row_count <= MERGE_ABOVE_ROWS:
        return BoostedModel(
            features,
            estimator.fit(
                repartition_for_training(train_df).withColumn(
                    "_inputs", to_vector(input_exprs.values())
                )
            ),
        )
    train_df = train_df.withColumns(input_exprs)
    bucketizer = fit_bins(train_df, list(input_exprs), MAX_BINS)
    bin_cols = bucketizer.getOutputCols()
    weighted_df = repartition_for_training(
        _aggregate_by_keys(bucketizer.transform(train_df), bin_cols, label), *bin_cols
    )
    # MLlib samples only maxBins**2 rows for split candidates, so raise maxBins until the sample covers every bin.
    # This cannot introduce splits within a bin.
    estimator.setParams(
        weightCol="_rows", maxBins=max(MAX_BINS, math.isqrt(weighted_df.count()) + 1)
    )
    return BoostedModel(
        features,
        estimator.fit(weighted_df.withColumn("_inputs", to_vector(bin_cols))),
        bucketizer,
    )


def _inputs(features: Sequence[str]) -> dict[str, Column]:
    """Map input column names to the raw features and their rounded log-scale magnitudes.

    MLlib only considers splits at quantiles, which never separate the few largest accounts, where values vary
    the most. The magnitudes provide extra split candidates in that tail.
    """
    input_exprs = [
        *map(F.col, features),
        *[F.rint(F.asinh(feature) * _MAGNITUDES_PER_E_FOLD) for feature in features],
    ]
    return {
        f"_input_{index}": column.cast("double")
        for index, column in enumerate(input_exprs)
    }


def _aggregate_by_keys(df: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """Compute the row count and mean label per group. Null labels propagate so that MLlib rejects them."""
    # Decimal sums are independent of row order, which keeps training deterministic.
    mean_label = F.sum(F.col(label).cast("decimal(38, 15)")).cast("double") / F.count(
        "*"
    )
    has_no_nulls = F.every(F.col(label).isNotNull())
    return df.groupBy(*keys).agg(
        F.count("*").alias("_rows"), F.when(has_no_nulls, mean_label).alias(label)
    )

"""Test gradient boosting on rows aggregated by feature bin against MLlib on unaggregated rows."""

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from tillwise.operators import boosting
from tillwise.operators.boosting import fit_boosted_trees
from tillwise.operators.features import SPEND_FEATURES
from tillwise.operators.learning import MAX_BINS
from tillwise.operators.ltv import BOOSTED, LABEL
from tillwise.runtime import create_local_df
from tillwise.sources.models import load_best_model, save_best_model


def customers(spark, seed):
    """Generate distinct synthetic customers with one very frequent recency value, refunds and a constant feature.

    The dataset is large enough to avoid tied splits, which would be decided by floating-point error.
    """
    rng, count = np.random.default_rng(seed), 30_000
    recency = np.where(rng.random(count) < 0.3, 40, rng.integers(0, 700, count))
    frequency = rng.integers(1, 4, count)
    monetary = rng.lognormal(4, 0.5, count) - 30
    spend = frequency * np.clip(monetary, 0, 60) * np.exp(-recency / 300) + rng.normal(
        0, 5, count
    )
    rows = zip(range(count), recency, frequency, monetary, [1] * count, spend)
    schema = f"id int, recency int, frequency bigint, monetary double, category_diversity bigint, {LABEL} double"
    return create_local_df(spark, rows, schema)


@pytest.fixture(scope="module")
def single_and_merged(spark):
    train_df = customers(spark, 0)
    baseline_model = fit_boosted_trees(train_df, SPEND_FEATURES, LABEL, trees=8)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(boosting, "MERGE_ABOVE_ROWS", 0)
        return baseline_model, fit_boosted_trees(
            train_df, SPEND_FEATURES, LABEL, trees=8
        )


def test_large_fit_trains_on_weighted_bins_covering_all_rows(spark, monkeypatch):
    fit_inputs, original_fit = [], GBTRegressor.fit
    monkeypatch.setattr(
        GBTRegressor,
        "fit",
        lambda estimator, df: fit_inputs.append(df) or original_fit(estimator, df),
    )
    fit_boosted_trees(
        spark.range(100_000).selectExpr("id / 7 AS x", "sqrt(id) AS y"),
        ["x"],
        "y",
        trees=1,
    )
    assert fit_inputs[0].count() < 2 * MAX_BINS
    totals_df = fit_inputs[0].agg(F.sum("_rows"), F.sum(F.col("_rows") * F.col("y")))
    assert_rows_equal(totals_df, [(100_000, np.sqrt(np.arange(100_000)).sum())])


def test_outlier_is_isolated_in_large_dataset(spark):
    inliers_df = spark.range(300_000).selectExpr(
        "id % 100 AS a", "id div 100 % 100 AS b", "id div 10000 AS c", "1D AS y"
    )
    df = inliers_df.union(
        create_local_df(spark, [(10**6, 0, 0, 1e5)], inliers_df.schema)
    )
    scored_df = fit_boosted_trees(df, ["a", "b", "c"], "y", trees=1).score(df)
    assert_rows_equal(
        scored_df.select("y", "predicted_ltv").distinct(), [(1.0, 1.0), (1e5, 1e5)]
    )


def test_binned_model_matches_baseline_on_training_and_unseen_data(
    spark, single_and_merged
):
    baseline_model, binned_model = single_and_merged
    assert baseline_model.bins is None and binned_model.bins is not None
    for df in (customers(spark, 0), customers(spark, 1)):
        assert_rows_equal(binned_model.score(df), baseline_model.score(df))


def test_bins_are_saved_and_overwritten_with_model(spark, single_and_merged, tmp_path):
    df = customers(spark, 1)
    for model in reversed(single_and_merged):
        save_best_model(spark, BOOSTED, model, str(tmp_path))
        assert_rows_equal(
            load_best_model(spark, str(tmp_path))[1].score(df), model.score(df)
        )

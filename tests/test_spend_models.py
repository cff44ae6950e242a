"""Tests for the spend models, using a NumPy least-squares baseline and holdout evaluation."""

import numpy as np
import pandas as pd
import pytest

from tests import shop
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    index_by_customer,
    get_data_file_mtimes,
    query,
)
from tillwise.operators.boosting import fit_boosted_trees
from tillwise.operators.features import SPEND_FEATURES
from tillwise.operators.holdout import with_exact_holdout, with_holdout
from tillwise.operators.ltv import BOOSTED, LINEAR
from tillwise.operators.regression import (
    fit_linear,
    fit_linear_by_group,
    r_squared,
    rmse,
)
from tillwise.plans import spend, spend_sql
from tillwise.plans.reporting import refresh_dashboard
from tillwise.runtime import create_local_df
from tillwise.sources.tables import CENTROIDS, MODEL_METRICS, PURCHASES, InputError


def predict_least_squares(train_pdf, eval_pdf):
    def build_design_matrix(pdf):
        return np.column_stack([np.ones(len(pdf)), pdf[list(SPEND_FEATURES)]])

    return (
        build_design_matrix(eval_pdf)
        @ np.linalg.lstsq(build_design_matrix(train_pdf), train_pdf.future_spend)[0]
    )


def compute_rmse(pdf, predictions):
    return float(np.sqrt(np.mean((pdf.future_spend - predictions) ** 2)))


def load_training_with_split(input_dir):
    return index_by_customer(query(spend_sql.LTV_TRAINING_TABLE, input_dir)).join(
        index_by_customer(query(spend_sql.HOLDOUT_SPLIT, input_dir))
    )


def write_spend_dataset(tmp_path, future_spend_fn):
    """Write 200 customers whose future spend is a function of their past spend, which ranges from 1 to 20."""
    lines = []
    for customer_id in range(200):
        past_spend = 1.0 + customer_id % 20
        lines += [
            shop.line(customer_id, "2020-05-01", past_spend),
            shop.line(customer_id, "2020-08-01", future_spend_fn(past_spend)),
        ]
    return shop.write(
        tmp_path / "data",
        {PURCHASES: lines, CENTROIDS: shop.make_spend_centroids({0: 10.0})},
    )


def test_linear_fit_handles_constant_and_collinear_features(spark):
    x = np.arange(7.0)
    y = np.array([1.0, 4.0, 2.0, 8.0, 5.0, 7.0, 12.0])
    df = create_local_df(
        spark,
        zip(x, 1e6 - 3 * x, [0.1] * 7, y),
        "x double, twin double, fixed double, y double",
    )
    model = fit_linear(df, ["x", "twin", "fixed"], "y")
    assert (model.coefficients[2], model.effects[2]) == (0, 0)
    expected = np.polyval(np.polyfit(x, y, 1), x)
    assert_rows_equal(
        model.score(df).select("x", "predicted_ltv"), zip(x.tolist(), expected.tolist())
    )


def test_linear_fit_is_numerically_stable_with_extreme_outlier(spark):
    rng = np.random.default_rng(4)
    line_counts = np.append(3e6, rng.integers(1, 40, 500))
    amounts = 25 * line_counts + rng.integers(-90, 90, 501)
    rows = zip(line_counts, amounts, 3 + 2 * line_counts + amounts / 4, [0] * 501)
    df = create_local_df(
        spark, rows, "lines double, paid double, y double, segment int"
    ).coalesce(1)
    features = ["lines", "paid"]
    for model in (
        fit_linear(df, features, "y"),
        fit_linear_by_group(df, "segment", features, "y")[0],
    ):
        np.testing.assert_allclose(
            [model.intercept, *model.coefficients], [3, 2, 0.25], rtol=1e-8
        )


def test_metrics_match_known_values_and_r_squared_is_null_for_constant_label(spark):
    rows = [
        ("a", 0.0, 2.0),
        ("a", 10.0, 10.0),
        ("a", 20.0, 16.0),
        *[("b", 0.1, 1.1)] * 3,
    ]
    groups = create_local_df(spark, rows, "name string, y double, p double").groupBy(
        "name"
    )
    assert_rows_equal(
        groups.agg(rmse("y", "p"), r_squared("y", "p")),
        [("a", (20 / 3) ** 0.5, 0.9), ("b", 1.0, None)],
    )


def test_holdout_split_uses_first_eight_hex_digits_of_hash(spark):
    customer_df = create_local_df(spark, [(7,)], "customer_id bigint")
    is_test_flags = [
        with_holdout(customer_df, share=threshold / 2**32).first().is_test
        for threshold in (3_948_244_035, 3_948_244_036)
    ]
    assert is_test_flags == [False, True]


def test_exact_holdout_size_is_not_inflated_by_floating_point_error(spark):
    assert (
        with_exact_holdout(spark.range(100).toDF("customer_id"), share=0.07)
        .where("is_test")
        .count()
        == 7
    )


def test_default_boosted_model_is_comparable_to_least_squares_on_train_and_test(
    spark, medium_dir
):
    scored_pdf = index_by_customer(spend.ltv_boosted_predictions(spark, medium_dir))
    dataset_pdf = load_training_with_split(medium_dir)
    pd.testing.assert_frame_equal(
        scored_pdf[["is_test", "future_spend"]],
        dataset_pdf[["is_test", "future_spend"]],
    )
    train_pdf = dataset_pdf[~dataset_pdf.is_test]
    test_pdf = dataset_pdf[dataset_pdf.is_test]
    assert compute_rmse(
        train_pdf, scored_pdf.predicted_ltv[train_pdf.index]
    ) <= compute_rmse(train_pdf, predict_least_squares(train_pdf, train_pdf))
    assert compute_rmse(
        test_pdf, scored_pdf.predicted_ltv[test_pdf.index]
    ) <= 1.1 * compute_rmse(test_pdf, predict_least_squares(train_pdf, test_pdf))
    assert (
        scored_pdf.predicted_ltv.groupby([dataset_pdf[name] for name in SPEND_FEATURES])
        .nunique()
        .max()
        == 1
    )


def write_narrow_spend_dataset(tmp_path, n_customers):
    """Write customers with past spend between 1,000 and 1,200 and future spend of 30% of that, plus noise."""
    rng = np.random.default_rng(0)
    past_spend = rng.uniform(1_000, 1_200, n_customers)
    prices = {
        "2020-05-01": past_spend,
        "2020-08-01": 0.3 * past_spend + rng.normal(0, 10, n_customers),
    }
    lines = [
        shop.line(customer_id, day, price)
        for day in prices
        for customer_id, price in enumerate(prices[day])
    ]
    return shop.write(tmp_path, {PURCHASES: lines})


def test_boosting_fits_narrow_feature_range(spark, tmp_path):
    input_dir = write_narrow_spend_dataset(tmp_path, 2_000)
    train_pdf = load_training_with_split(input_dir).query("not is_test")
    scored_pdf = index_by_customer(spend.ltv_boosted_predictions(spark, input_dir))
    assert compute_rmse(
        train_pdf, scored_pdf.predicted_ltv[train_pdf.index]
    ) <= 1.05 * compute_rmse(train_pdf, predict_least_squares(train_pdf, train_pdf))


def test_boosted_rmse_is_close_to_linear_rmse_on_large_linear_dataset(spark, tmp_path):
    metrics = {
        row.model: row
        for row in spend.ltv_model_comparison(
            spark, write_narrow_spend_dataset(tmp_path, 30_000)
        ).collect()
    }
    assert metrics[BOOSTED].n_test >= 5_000
    assert metrics[BOOSTED].rmse <= 1.2 * metrics[LINEAR].rmse


def test_boosting_isolates_extreme_outlier(spark):
    df = create_local_df(
        spark,
        [(float(x), 1.0) for x in range(3_000)] + [(1e6, 1e5)],
        "x double, y double",
    )
    assert_rows_equal(
        fit_boosted_trees(df, ["x"], "y", trees=1)
        .score(df)
        .select("x", "predicted_ltv"),
        df,
    )


def test_boosted_model_is_independent_of_test_labels_and_row_order(
    spark, odd_dir, tmp_path
):
    holdout_ids = load_training_with_split(odd_dir).query("is_test").index.tolist()
    extra_purchases = [
        shop.line(customer_id, "2020-08-01", 9_000.0) for customer_id in holdout_ids
    ]
    modified_dir = shop.write(
        tmp_path,
        {
            PURCHASES: shop.generate_edge_case_tables()[PURCHASES][::-1]
            + extra_purchases
        },
    )
    before_df, after_df = (
        spend.ltv_boosted_predictions(spark, input_dir, trees=10)
        for input_dir in (odd_dir, modified_dir)
    )
    assert_rows_equal(after_df.drop("future_spend"), before_df.drop("future_spend"))


def test_boosting_distinguishes_near_zero_amounts(spark):
    df = create_local_df(
        spark,
        [(amount, 5 * amount) for amount in (-0.01, 0.0, 0.01, 0.02)],
        "x double, y double",
    )
    scored_df = fit_boosted_trees(df, ["x"], "y", trees=1).score(df)
    assert_rows_equal(scored_df.select("x", "predicted_ltv"), df)


def test_model_comparison_evaluates_both_models_on_same_holdout(spark, odd_dir):
    metrics = {
        row.model: row
        for row in spend.ltv_model_comparison(spark, odd_dir, trees=3).collect()
    }
    dataset_pdf = load_training_with_split(odd_dir)
    train_pdf = dataset_pdf[~dataset_pdf.is_test]
    test_pdf = dataset_pdf[dataset_pdf.is_test]
    boosted_predictions = index_by_customer(
        spend.ltv_boosted_predictions(spark, odd_dir, trees=3)
    ).predicted_ltv[test_pdf.index]
    rmse_by_model = {
        LINEAR: compute_rmse(test_pdf, predict_least_squares(train_pdf, test_pdf)),
        BOOSTED: compute_rmse(test_pdf, boosted_predictions),
    }
    variance = float(test_pdf.future_spend.var(ddof=0))
    expected = [
        (
            model,
            len(train_pdf),
            len(test_pdf),
            model_rmse,
            1 - model_rmse**2 / variance,
            model_rmse == min(rmse_by_model.values()),
        )
        for model, model_rmse in rmse_by_model.items()
    ]
    assert_rows_equal(metrics.values(), expected)


def test_linear_model_is_selected_for_proportional_spend_and_refit_on_all_customers(
    spark, tmp_path
):
    input_dir = write_spend_dataset(tmp_path, lambda past_spend: 3 * past_spend)
    out_dir = str(tmp_path / "out")
    predictions_df = spend.predict_ltv(spark, input_dir, out_dir=out_dir, trees=3)
    assert_rows_equal(predictions_df.select("model").distinct(), [(LINEAR,)])
    assert_matches_sql(
        predictions_df.drop("model"), spend_sql.LTV_LINEAR_PREDICTIONS, input_dir
    )
    scored_df = spend.apply_best_model(spark, input_dir, model_dir=out_dir)
    assert_matches_sql(
        scored_df.drop("previous_ltv", "tier", "model"),
        spend_sql.LTV_FORWARD_SCORES,
        input_dir,
    )
    expected = [
        (customer_id, 3.0 * (1 + customer_id % 20), 1 + customer_id % 20 // 4, LINEAR)
        for customer_id in range(200)
    ]
    assert_rows_equal(
        scored_df.select("customer_id", "previous_ltv", "tier", "model"), expected
    )


def test_boosted_model_is_selected_for_nonlinear_spend_and_scores_match_after_reload(
    spark, tmp_path
):
    input_dir = write_spend_dataset(
        tmp_path, lambda past_spend: 80.0 * (4 < past_spend < 9)
    )
    out_dir = str(tmp_path / "out")
    predictions_df = spend.predict_ltv(spark, input_dir, out_dir=out_dir, trees=3)
    mtimes_before = get_data_file_mtimes(out_dir)
    refresh_dashboard(spark, input_dir, out_dir=out_dir)
    assert_rows_equal(predictions_df.select("model").distinct(), [(BOOSTED,)])
    assert_rows_equal(
        MODEL_METRICS.read(spark, out_dir).select("model", "is_best"),
        [(LINEAR, False), (BOOSTED, True)],
    )
    assert_rows_equal(
        predictions_df.select("customer_id", "predicted_ltv"),
        predictions_df.select("customer_id", "future_spend"),
    )
    rescored_df = spend.apply_best_model(
        spark, input_dir, model_dir=out_dir, out_dir=out_dir, as_of=spend.CUTOFF
    )
    assert_rows_equal(
        rescored_df.drop("previous_ltv", "tier"), predictions_df.drop("future_spend")
    )
    assert mtimes_before.items() <= get_data_file_mtimes(out_dir).items()


def test_scoring_requires_saved_model_and_includes_new_customers(
    spark, odd_dir, tmp_path
):
    with pytest.raises(InputError, match="run predict_ltv first"):
        spend.apply_best_model(spark, odd_dir, model_dir=str(tmp_path))
    scored_pdf = index_by_customer(
        spend.train_and_apply_best_model(spark, odd_dir, trees=2)
    )
    assert scored_pdf.predicted_ltv.dropna().index.equals(
        index_by_customer(query(spend_sql.LTV_FORWARD_SCORES, odd_dir)).index
    )
    assert scored_pdf.previous_ltv.dropna().index.equals(
        load_training_with_split(odd_dir).index
    )


def test_linear_model_is_selected_on_tie(spark, tmp_path):
    metrics_df = spend.ltv_model_comparison(
        spark, write_spend_dataset(tmp_path, lambda past_spend: 0.0), trees=2
    )
    assert_rows_equal(
        metrics_df.drop("n_train", "n_test"),
        [(LINEAR, 0.0, None, True), (BOOSTED, 0.0, None, False)],
    )


def test_tiers_increase_with_prediction_and_are_nearly_equal_in_size(spark, data_dir):
    tiers_pdf = index_by_customer(spend.ltv_spending_tiers(spark, data_dir))
    expected_pdf = index_by_customer(query(spend_sql.LTV_FORWARD_SCORES, data_dir))
    pd.testing.assert_series_equal(tiers_pdf.predicted_ltv, expected_pdf.predicted_ltv)
    assert tiers_pdf.sort_values(
        ["predicted_ltv", "tier"], ascending=[True, False]
    ).tier.is_monotonic_increasing
    cumulative_shares = (
        tiers_pdf.tier.value_counts(normalize=True).sort_index().cumsum()
    )
    np.testing.assert_allclose(
        cumulative_shares,
        [0.2, 0.4, 0.6, 0.8, 1.0],
        atol=max(0.003, 1 / len(tiers_pdf)),
    )

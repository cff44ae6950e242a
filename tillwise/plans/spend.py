"""Jobs that train, evaluate and apply models of next-period customer spend."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.defaults import AS_OF, CUTOFF, HORIZON_DAYS, SEED
from tillwise.operators import ltv
from tillwise.operators.boosting import TREES
from tillwise.operators.features import (
    SEGMENT_FEATURES,
    SPEND_FEATURES,
    select_period,
    compute_period_features,
)
from tillwise.operators.holdout import TEST_FRACTION, with_exact_holdout, with_holdout
from tillwise.operators.regression import (
    LinearModel,
    fit_linear_by_group,
    predict_by_group,
)
from tillwise.operators.reports import HISTOGRAM_BINS, histogram
from tillwise.operators.rfm import drop_anonymous_lines
from tillwise.operators.value import compute_population_stability
from tillwise.plans.inputs import feature_lines, load_centroids
from tillwise.runtime import materialize, resolve_output_dir, create_local_df
from tillwise.sources.models import (
    load_spend_model,
    load_best_model,
    save_spend_model,
    save_best_model,
)
from tillwise.sources.tables import MODEL_METRICS, PREDICTIONS, PURCHASES, SCORES


def predict_ltv(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
    end: date = AS_OF,
    seed: int = SEED,
    trees: int = TREES,
) -> DataFrame:
    """Compare the linear and boosted models, refit the best on all customers and write its predictions.

    Both models' test metrics and the refitted model are saved alongside the predictions table.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    training = _materialize_training_table(spark, data_dir, cutoff, end)
    evaluations = ltv.compare_models(training, seed=seed, trees=trees)
    best_model_name = next(result.model for result in evaluations if result.is_best)
    model = ltv.fit_spend_model(training, best_model_name, seed, trees)
    save_best_model(spark, best_model_name, model, out_dir)
    MODEL_METRICS.write(
        create_local_df(spark, evaluations, MODEL_METRICS.schema), out_dir
    )
    return PREDICTIONS.write(
        model.score(training).withColumn("model", F.lit(best_model_name)), out_dir
    )


def apply_best_model(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    tiers: int = 5,
) -> DataFrame:
    """Predict spend after ``as_of`` with the best model ``predict_ltv`` saved in ``model_dir``; write the scores.

    The model is not refitted. The output includes each customer's spending tier and training-run prediction.
    """
    best_model_name, model = load_best_model(spark, model_dir)
    previous = PREDICTIONS.read(spark, model_dir, "customer_id", "predicted_ltv").toDF(
        "customer_id", "previous_ltv"
    )
    customers = compute_period_features(
        feature_lines(spark, data_dir, as_of), current=ltv.history_period(as_of)
    )
    scores = model.score(customers.select("customer_id", "current.*")).join(
        previous, "customer_id", "left"
    )
    tiered = ltv.with_tier(materialize(scores), tiers)
    return SCORES.write(
        tiered.withColumn("model", F.lit(best_model_name)),
        resolve_output_dir(spark, out_dir),
    )


def train_and_apply_best_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    trees: int = TREES,
) -> DataFrame:
    """Run ``predict_ltv`` on the twelve weeks up to ``as_of``, then score the next twelve with the saved best model."""
    out_dir = resolve_output_dir(spark, out_dir)
    predict_ltv(
        spark,
        data_dir,
        out_dir=out_dir,
        cutoff=as_of - timedelta(days=HORIZON_DAYS),
        end=as_of,
        trees=trees,
    )
    return apply_best_model(
        spark, data_dir, model_dir=out_dir, out_dir=out_dir, as_of=as_of
    )


def ltv_training_table(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF, end: date = AS_OF
) -> DataFrame:
    """Return each customer's features at the cutoff, labelled with their subsequent spend through ``end``."""
    return ltv.build_training_table(feature_lines(spark, data_dir, end), cutoff, end)


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split the customers known at the cutoff into train and test sets, with a stable assignment per customer."""
    return with_holdout(_read_buyers(spark, data_dir, cutoff), share, seed)


def holdout_split_exact_size(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Hold out an exact fraction of the customers known at the cutoff, using a reproducible random split."""
    return with_exact_holdout(_read_buyers(spark, data_dir, cutoff), share, seed)


def ltv_linear_model(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF, end: date = AS_OF
) -> DataFrame:
    """Fit the linear spend model and return its coefficients."""
    return ltv.fit_spend_model(
        ltv_training_table(spark, data_dir, cutoff=cutoff, end=end)
    ).to_table(spark)


def ltv_linear_predictions(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF, end: date = AS_OF
) -> DataFrame:
    """Fit the linear model on all customers and return in-sample predictions of spend after the cutoff."""
    training = _materialize_training_table(spark, data_dir, cutoff, end)
    return ltv.fit_spend_model(training).score(training)


def ltv_boosted_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    end: date = AS_OF,
    seed: int = SEED,
    trees: int = TREES,
) -> DataFrame:
    """Fit the boosted spend model on the training set, then score both the training and test sets."""
    split = with_holdout(
        _materialize_training_table(spark, data_dir, cutoff, end), seed=seed
    )
    model = ltv.fit_spend_model(split.filter("NOT is_test"), ltv.BOOSTED, seed, trees)
    return model.score(split).select(
        "customer_id", "is_test", ltv.LABEL, "predicted_ltv"
    )


def ltv_model_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
    end: date = AS_OF,
    seed: int = SEED,
    trees: int = TREES,
) -> DataFrame:
    """Compare the linear and boosted spend models on the same holdout set and write their metrics."""
    evaluations = ltv.compare_models(
        _materialize_training_table(spark, data_dir, cutoff, end),
        seed=seed,
        trees=trees,
    )
    return MODEL_METRICS.write(
        create_local_df(spark, evaluations, MODEL_METRICS.schema),
        resolve_output_dir(spark, out_dir),
    )


def ltv_forward_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
    end: date = AS_OF,
) -> DataFrame:
    """Fit and save the linear model, then write its predictions for the period after ``end``."""
    out_dir = resolve_output_dir(spark, out_dir)
    model, current_features = _build_model_and_current_features(
        spark, data_dir, cutoff, end
    )
    save_spend_model(spark, model, out_dir)
    return SCORES.write(
        load_spend_model(spark, out_dir).score(current_features), out_dir
    )


def ltv_spending_tiers(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    end: date = AS_OF,
    tiers: int = 5,
) -> DataFrame:
    """Bin all customers by predicted spend into tiers of nearly equal size."""
    model, current_features = _build_model_and_current_features(
        spark, data_dir, cutoff, end
    )
    return ltv.with_tier(
        model.score(current_features).select("customer_id", "predicted_ltv"), tiers
    )


def ltv_feature_drift(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF, end: date = AS_OF
) -> DataFrame:
    """Measure feature drift (population stability index) between training at the cutoff and scoring at ``end``."""
    periods = {"trained": ltv.history_period(cutoff), "scored": ltv.history_period(end)}
    customers = materialize(
        compute_period_features(feature_lines(spark, data_dir, end), **periods)
    )
    return compute_population_stability(
        select_period(customers, "trained"),
        select_period(customers, "scored"),
        SPEND_FEATURES,
    )


def ltv_rolling_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    horizon_days: int = HORIZON_DAYS,
    count: int = 6,
) -> DataFrame:
    """Backtest the linear model at rolling cutoffs against a naive baseline of previous-period spend."""
    lines = feature_lines(spark, data_dir, cutoff + timedelta(days=horizon_days))
    return ltv.backtest(lines, cutoff, horizon_days, count)


def ltv_per_segment_models(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF, end: date = AS_OF
) -> DataFrame:
    """Predict spend with one linear model per segment. Segments are assigned at the cutoff to avoid data leakage."""
    periods = ltv.training_periods(cutoff, end, SEGMENT_FEATURES)
    training = ltv.build_labelled_rows(
        compute_period_features(feature_lines(spark, data_dir, end), **periods)
    )
    training = materialize(
        load_centroids(spark, data_dir)
        .assign(training)
        .select(*ltv.TRAINING_COLUMNS, "cluster")
    )
    prediction = predict_by_group(
        "cluster", fit_linear_by_group(training, "cluster", SPEND_FEATURES, ltv.LABEL)
    )
    return training.select(
        "customer_id", "cluster", ltv.LABEL, prediction.alias("predicted_ltv")
    )


def ltv_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    end: date = AS_OF,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute a histogram of the linear model's predictions with equal-width bins."""
    return histogram(
        ltv_linear_predictions(spark, data_dir, cutoff=cutoff, end=end),
        "predicted_ltv",
        bins,
    )


def ltv_decile_gains(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    end: date = AS_OF,
    seed: int = SEED,
) -> DataFrame:
    """Evaluate the linear model's ranking of holdout customers by the actual spend captured per decile."""
    split = with_holdout(
        _materialize_training_table(spark, data_dir, cutoff, end), seed=seed
    )
    return ltv.compute_decile_gains(
        ltv.fit_spend_model(split.filter("NOT is_test")).score(split.filter("is_test"))
    )


def _materialize_training_table(
    spark: SparkSession, data_dir: str, cutoff: date, end: date
) -> DataFrame:
    return materialize(ltv_training_table(spark, data_dir, cutoff=cutoff, end=end))


def _read_buyers(spark: SparkSession, data_dir: str, cutoff: date) -> DataFrame:
    lines = drop_anonymous_lines(
        PURCHASES.read(spark, data_dir, "customer_id", "purchase_date", through=cutoff)
    )
    return (
        lines.filter(F.col("purchase_date") <= cutoff).select("customer_id").distinct()
    )


def _build_model_and_current_features(
    spark: SparkSession, data_dir: str, cutoff: date, end: date
) -> tuple[LinearModel, DataFrame]:
    periods = {**ltv.training_periods(cutoff, end), "current": ltv.history_period(end)}
    customers = materialize(
        compute_period_features(feature_lines(spark, data_dir, end), **periods)
    )
    current_features = select_period(customers, "current").select(
        "customer_id", *SPEND_FEATURES
    )
    return ltv.fit_spend_model(ltv.build_labelled_rows(customers)), current_features

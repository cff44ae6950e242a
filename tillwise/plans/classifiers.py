"""Classification jobs that fit on the training set, score all customers and report test set metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.defaults import AS_OF, CUTOFF, SEED
from tillwise.operators import ltv
from tillwise.operators.classification import (
    accuracy,
    area_under_roc,
    with_predicted_class,
    with_predicted_probability,
)
from tillwise.operators.features import (
    SEGMENT_FEATURES,
    SPEND_FEATURES,
    compute_model_features,
    compute_period_features,
)
from tillwise.operators.holdout import with_holdout
from tillwise.plans.inputs import feature_lines
from tillwise.runtime import materialize, resolve_output_dir
from tillwise.sources.tables import ARCHETYPE_QUALITY, ARCHETYPES, CHURN_QUALITY


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
    end: date = AS_OF,
    seed: int = SEED,
) -> DataFrame:
    """Predict each customer's churn probability, where churn means no purchases from ``cutoff`` through ``end``."""
    lines = feature_lines(spark, data_dir, end)
    customers = ltv.build_labelled_rows(
        compute_period_features(lines, **ltv.training_periods(cutoff, end))
    )
    dataset = materialize(
        with_holdout(
            customers.select("customer_id", *SPEND_FEATURES, "churned"), seed=seed
        )
    )
    scored = with_predicted_probability(
        dataset,
        dataset.filter("NOT is_test"),
        SPEND_FEATURES,
        "churned",
        "churn_probability",
    )
    metrics = area_under_roc(scored.filter("is_test"), "churned", "churn_probability")
    CHURN_QUALITY.write(metrics, resolve_output_dir(spark, out_dir))
    return scored.select("customer_id", "is_test", "churned", "churn_probability")


def archetype_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    seed: int = SEED,
) -> DataFrame:
    """Train a classifier on labelled customers and predict every customer's archetype from behavioural features."""
    features = compute_model_features(feature_lines(spark, data_dir), as_of)
    customers = features.join(ARCHETYPES.read(spark, data_dir), "customer_id", "left")
    dataset = materialize(with_holdout(customers, seed=seed))
    train = dataset.filter("archetype IS NOT NULL AND NOT is_test")
    scored = with_predicted_class(
        dataset, train, SEGMENT_FEATURES, "archetype", "predicted_archetype", seed
    )
    metrics = accuracy(
        scored.filter("archetype IS NOT NULL AND is_test"),
        "archetype",
        "predicted_archetype",
    )
    ARCHETYPE_QUALITY.write(metrics, resolve_output_dir(spark, out_dir))
    return scored.select("customer_id", "archetype", "is_test", "predicted_archetype")

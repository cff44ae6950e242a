"""Classifiers that predict churn and customer archetype from customer features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.defaults import SEED
from tillwise.functions.literals import array_literal
from tillwise.functions.vectors import to_vector
from tillwise.operators.learning import MAX_BINS, repartition_for_training
from tillwise.operators.ranking import with_preceding_weight
from tillwise.runtime import collect_at_most, materialize

MAX_CLASSES = 100

# The L2 penalty is divided by the training row count, so it stabilises small fits and is negligible in large ones.
_TOTAL_REGULARIZATION = 10.0

_TREE_DEPTH = 8

# Minimum fraction of the training rows per leaf, for robustness to label noise.
_MIN_LEAF_FRACTION = 0.002


def with_predicted_probability(
    df: DataFrame,
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    output_col: str,
) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and add the probability of the boolean ``label`` to ``df``.

    The model uses log-scaled (asinh) features and their squares, so large accounts don't dominate the fit.
    """
    row_count = train_df.count()
    if not row_count:
        raise ValueError(f"There are no customers to learn {label} from.")
    log_features = [F.asinh(feature) for feature in features]
    terms = [
        *log_features,
        *[log_feature * log_feature for log_feature in log_features],
    ]
    assembled_df = train_df.select(to_vector(terms), F.col(label).cast("double")).toDF(
        "features", "label"
    )
    # Newton's method converges in about 6 passes here, versus 80 for LogisticRegression's gradient-based solver.
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=_TOTAL_REGULARIZATION / row_count, tol=1e-4
    )
    model = estimator.fit(materialize(assembled_df))
    weights = model.coefficients.toArray().tolist()
    log_odds = sum(
        (term * weight for term, weight in zip(terms, weights)), model.intercept
    )
    return df.withColumn(output_col, 1 / (1 + F.exp(-log_odds)))


def with_predicted_class(
    df: DataFrame,
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    output_col: str,
    seed: int = SEED,
) -> DataFrame:
    """Fit a decision tree on ``train_df`` and add the predicted class of the string ``label`` to ``df``."""
    classes = sorted(
        row[0]
        for row in collect_at_most(
            train_df.select(label).distinct(), MAX_CLASSES, "the classes"
        )
    )
    if not classes:
        raise ValueError(f"There are no customers to learn {label} from.")
    class_names = array_literal(classes, "string")
    indexed_df = repartition_for_training(
        train_df.select(
            *features,
            (F.array_position(class_names, F.col(label)) - 1.0).alias("label"),
        )
    )
    estimator = DecisionTreeClassifier(
        maxDepth=_TREE_DEPTH,
        maxBins=MAX_BINS,
        minWeightFractionPerNode=_MIN_LEAF_FRACTION,
        seed=seed,
    )
    model = estimator.fit(indexed_df.withColumn("features", to_vector(features)))
    scored_df = model.transform(df.withColumn("features", to_vector(features)))
    return scored_df.select(
        *df.columns,
        F.get(class_names, F.col("prediction").cast("int")).alias(output_col),
    )


def area_under_roc(df: DataFrame, label: str, score_col: str) -> DataFrame:
    """Compute exact ROC AUC: the probability that a positive row outscores a negative one, counting ties as half."""
    score_counts_df = df.groupBy(score_col).agg(
        F.count_if(label).alias("positive"), F.count_if(~F.col(label)).alias("negative")
    )
    ranked_df, negative_count = with_preceding_weight(
        score_counts_df, [score_col], "negative"
    )
    u_statistic = F.sum(F.col("positive") * (F.col("before") + F.col("negative") / 2))
    return ranked_df.agg(
        F.coalesce(F.sum("positive") + negative_count, F.lit(0)).alias("n_test"),
        F.try_divide(u_statistic, F.sum("positive") * float(negative_count)).alias(
            "area_under_roc"
        ),
    )


def accuracy(df: DataFrame, label: str, prediction_col: str) -> DataFrame:
    """Compute the fraction of rows whose prediction matches the label."""
    is_correct = F.col(label) == F.col(prediction_col)
    return df.agg(
        F.count("*").alias("n_test"), F.avg(is_correct.cast("double")).alias("accuracy")
    )

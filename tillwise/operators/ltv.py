"""Lifetime value: predicting a customer's spend in the period after a cutoff from features as of that cutoff."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.defaults import SEED
from tillwise.functions.money import round_to_cents
from tillwise.functions.windows import summary_running_total, summary_total
from tillwise.operators.boosting import TREES, BoostedModel, fit_boosted_trees
from tillwise.operators.features import (
    SPEND_FEATURES,
    Period,
    select_period,
    compute_period_features,
)
from tillwise.operators.holdout import with_holdout
from tillwise.operators.ranking import with_row_index
from tillwise.operators.regression import (
    LinearModel,
    fit_linear,
    fit_linear_by_group,
    predict_by_group,
    r_squared,
    rmse,
)
from tillwise.operators.timeline import build_snapshots
from tillwise.runtime import materialize, create_local_df

SpendModel = LinearModel | BoostedModel

LABEL = "future_spend"
TRAINING_COLUMNS = ("customer_id", *SPEND_FEATURES, LABEL)

# Model names used in reports. Ties between candidates go to the one listed first.
LINEAR = "Linear Regression"
BOOSTED = "Gradient Boosting"
LAST_PERIOD = "Last Period"
CANDIDATES = (LINEAR, BOOSTED)

# Relative rank error of the approximate quantiles used as tier boundaries.
TIER_RANK_ERROR = 0.001


class Evaluation(NamedTuple):
    """Evaluation metrics for one model on the holdout set."""

    model: str
    n_train: int
    n_test: int
    rmse: float | None
    r2: float | None
    is_best: bool


def history_period(as_of: date, features: Sequence[str] = SPEND_FEATURES) -> Period:
    """Return the period covering all history up to and including ``as_of``, with recency relative to that date."""
    return Period(as_of=as_of, through=as_of, features=features)


def training_periods(
    cutoff: date, end: date, features: Sequence[str] = SPEND_FEATURES
) -> dict[str, Period]:
    """Return the ``history`` period through ``cutoff`` and the ``target`` period from the next day through ``end``."""
    if end <= cutoff:
        raise ValueError(
            f"The target period must end after the cutoff {cutoff}, not on {end}."
        )
    target = Period(
        as_of=end, after=cutoff, through=end, features=("frequency", "monetary")
    )
    return {"history": history_period(cutoff, features), "target": target}


def build_labelled_rows(customers: DataFrame) -> DataFrame:
    """Return the customers known at the cutoff, with their history features and target-period labels."""
    labels = {
        LABEL: F.col("target.monetary"),
        "churned": F.col("target.frequency") == 0,
    }
    return select_period(customers, "history").withColumns(labels)


def build_training_table(lines: DataFrame, cutoff: date, end: date) -> DataFrame:
    """Build the features and label in one scan. Lines after the cutoff never leak into the features."""
    return build_labelled_rows(
        compute_period_features(lines, **training_periods(cutoff, end))
    ).select(*TRAINING_COLUMNS)


def fit_spend_model(
    training_df: DataFrame,
    model_name: str = LINEAR,
    seed: int = SEED,
    trees: int = TREES,
) -> SpendModel:
    """Fit the named model on all rows of a training table."""
    if model_name == LINEAR:
        return fit_linear(training_df, SPEND_FEATURES, LABEL)
    if model_name == BOOSTED:
        return fit_boosted_trees(training_df, SPEND_FEATURES, LABEL, seed, trees)
    raise ValueError(f"Unknown spend model: {model_name}")


def compare_models(
    labelled_df: DataFrame,
    model_names: Sequence[str] = CANDIDATES,
    seed: int = SEED,
    trees: int = TREES,
) -> list[Evaluation]:
    """Fit each model on the training split and evaluate all of them on the same test split."""
    split_df = with_holdout(labelled_df, seed=seed)
    train_df = split_df.filter("NOT is_test")
    test_df = split_df.filter("is_test")
    for name in model_names:
        test_df = fit_spend_model(train_df, name, seed, trees).score(test_df, name)
    metrics = [
        F.struct(rmse(LABEL, name), r_squared(LABEL, name)).alias(name)
        for name in model_names
    ]
    result = test_df.agg(F.count("*").alias("n_test"), *metrics).first()
    n_train = train_df.count()
    best_model = min(model_names, key=lambda name: result[name].rmse or 0.0)
    return [
        Evaluation(name, n_train, result.n_test, *result[name], name == best_model)
        for name in model_names
    ]


def backtest(
    lines: DataFrame, last_cutoff: date, horizon_days: int, n_cutoffs: int
) -> DataFrame:
    """Backtest the linear model at ``n_cutoffs`` successive cutoffs, each time fitted one period earlier.

    The baseline predicts that each customer spends the same as in the previous period. All cutoffs share
    one aggregation of the lines.
    """
    dates = [
        last_cutoff + timedelta(days=horizon_days * step)
        for step in range(-n_cutoffs, 2)
    ]
    customer_window = Window.partitionBy("customer_id").orderBy("snapshot_date")
    snapshots = build_snapshots(lines, dates, SPEND_FEATURES).withColumns(
        {
            LABEL: F.lead("monetary").over(customer_window) - F.col("monetary"),
            LAST_PERIOD: F.col("monetary")
            - F.lag("monetary", default=0.0).over(customer_window),
        }
    )
    snapshots = materialize(
        snapshots.filter(F.col("snapshot_date") <= last_cutoff).drop("customer_id")
    )
    fitted_models = fit_linear_by_group(
        snapshots, "snapshot_date", SPEND_FEATURES, LABEL
    )
    models_by_cutoff = {
        day + timedelta(days=horizon_days): model
        for day, model in fitted_models.items()
    }
    model_names = (LINEAR, LAST_PERIOD)
    metrics = [
        F.struct(F.count("*"), rmse(LABEL, name), r_squared(LABEL, name)).alias(name)
        for name in model_names
    ]
    scored = snapshots.withColumn(
        LINEAR, predict_by_group("snapshot_date", models_by_cutoff)
    )
    results = {
        row.snapshot_date: row
        for row in scored.groupBy("snapshot_date").agg(*metrics).collect()
    }
    rows = [
        (
            cutoff,
            name,
            *(results[cutoff][name] if cutoff in results else (0, None, None)),
        )
        for cutoff in dates[1:-1]
        for name in model_names
    ]
    schema = "cutoff date, model string, n_customers bigint, rmse double, r2 double"
    return create_local_df(lines.sparkSession, rows, schema)


def compute_decile_gains(scored: DataFrame) -> DataFrame:
    """Bucket customers into deciles by descending prediction and compute the cumulative share of actual spend."""
    rounded = scored.select(
        "customer_id",
        "predicted_ltv",
        LABEL,
        round_to_cents("predicted_ltv").alias("cents"),
    )
    ranked, n_customers = with_row_index(rounded, [F.desc("cents"), "customer_id"])
    deciles = ranked.groupBy(
        F.expr(f"int(1 + 10 * position div {n_customers})").alias("decile")
    ).agg(
        F.count("*").alias("n_customers"),
        F.avg("predicted_ltv").alias("avg_predicted"),
        F.avg(LABEL).alias("avg_actual"),
        F.sum(LABEL).alias("actual"),
    )
    cumulative_share = F.try_divide(
        summary_running_total("actual", "decile"), summary_total("actual")
    )
    return deciles.withColumn("cumulative_share", cumulative_share).drop("actual")


def with_tier(scored: DataFrame, n_tiers: int) -> DataFrame:
    """Add a ``tier`` from 1 (lowest predicted value) to ``n_tiers`` (highest). Equal predictions share a tier."""
    bounds = scored.approxQuantile(
        "predicted_ltv", [tier / n_tiers for tier in range(1, n_tiers)], TIER_RANK_ERROR
    )
    return scored.withColumn(
        "tier",
        sum(
            ((F.col("predicted_ltv") > bound).cast("int") for bound in bounds), F.lit(1)
        ),
    )

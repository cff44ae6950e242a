"""Save and load the fitted spend models in a data directory."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from tillwise.operators.boosting import BoostedModel
from tillwise.operators.features import SPEND_FEATURES
from tillwise.operators.ltv import BOOSTED, LINEAR, SpendModel
from tillwise.operators.regression import LinearModel
from tillwise.sources import files
from tillwise.sources.tables import SPEND_MODEL, InputError

_BOOSTED_FOLDER = "ltv_boosted_model"

# Nested in the GBT model's directory, so that a retrained model is never loaded with stale bins.
_BINS_FOLDER = f"{_BOOSTED_FOLDER}/bins"

# The best model has a dedicated directory that no other job writes to.
_BEST_MODEL_FOLDER = "ltv_best_model"


def save_spend_model(spark: SparkSession, model: SpendModel, base_dir: str) -> None:
    """Save a linear model as a coefficient report, or a boosted model in MLlib's format."""
    if isinstance(model, LinearModel):
        SPEND_MODEL.write(model.to_table(spark), base_dir)
    else:
        model.trees.write().overwrite().save(f"{base_dir}/{_BOOSTED_FOLDER}")
        if model.bins:
            model.bins.save(f"{base_dir}/{_BINS_FOLDER}")


def load_spend_model(
    spark: SparkSession, base_dir: str, model_type: str = LINEAR
) -> SpendModel:
    """Load the saved model of the given type."""
    if model_type == LINEAR:
        return LinearModel.from_table(SPEND_MODEL.read(spark, base_dir))
    bins = (
        Bucketizer.load(f"{base_dir}/{_BINS_FOLDER}")
        if files.exists(spark, f"{base_dir}/{_BINS_FOLDER}")
        else None
    )
    return BoostedModel(
        SPEND_FEATURES, GBTRegressionModel.load(f"{base_dir}/{_BOOSTED_FOLDER}"), bins
    )


def save_best_model(
    spark: SparkSession, name: str, model: SpendModel, base_dir: str
) -> None:
    """Save the best model and its name. The name is cleared first, so a partially written model is never loaded."""
    files.write_text(spark, f"{base_dir}/{_BEST_MODEL_FOLDER}/name", "")
    save_spend_model(spark, model, f"{base_dir}/{_BEST_MODEL_FOLDER}")
    files.write_text(spark, f"{base_dir}/{_BEST_MODEL_FOLDER}/name", name)


def load_best_model(spark: SparkSession, base_dir: str) -> tuple[str, SpendModel]:
    """Load the best model, linear or boosted, and return ``(name, model)``."""
    name = files.read_text(spark, f"{base_dir}/{_BEST_MODEL_FOLDER}/name")
    if name not in (LINEAR, BOOSTED):
        raise InputError(
            f"The best spend model is missing in {base_dir}: run predict_ltv first"
        )
    return name, load_spend_model(spark, f"{base_dir}/{_BEST_MODEL_FOLDER}", name)

"""Test the churn and archetype classifiers on held-out customers."""

import numpy as np
import pandas as pd
import pytest

from tests import shop
from tests.support import assert_rows_equal, index_by_customer, query
from tillwise.operators.classification import (
    with_predicted_class,
    with_predicted_probability,
)
from tillwise.plans import spend_sql
from tillwise.plans.classifiers import archetype_classifier, churn_prediction
from tillwise.plans.customers_sql import CUSTOMER_RFM
from tillwise.runtime import create_local_df
from tillwise.sources.tables import ARCHETYPE_QUALITY, ARCHETYPES, CHURN_QUALITY

FUTURE_BUYERS_SQL = "SELECT customer_id FROM purchase_lines WHERE purchase_date BETWEEN '2020-07-01' AND '2020-09-22'"


def area_under_roc(scores, labels):
    return float(
        np.mean(
            (
                np.sign(
                    np.subtract.outer(
                        scores[labels].to_numpy(), scores[~labels].to_numpy()
                    )
                )
                + 1
            )
            / 2
        )
    )


def test_churn_labels_calibration_and_reported_auc(spark, data_dir, tmp_path):
    scored = index_by_customer(churn_prediction(spark, data_dir, out_dir=str(tmp_path)))
    pd.testing.assert_series_equal(
        scored.is_test,
        index_by_customer(query(spend_sql.HOLDOUT_SPLIT, data_dir)).is_test,
    )
    assert (
        scored.churned
        != scored.index.isin(query(FUTURE_BUYERS_SQL, data_dir).customer_id.dropna())
    ).all()

    train = scored[~scored.is_test]
    test = scored[scored.is_test]
    assert scored.churn_probability.between(0, 1).all()
    assert train.churn_probability.mean() == pytest.approx(
        train.churned.mean(), abs=0.005
    )
    auc = area_under_roc(test.churn_probability, test.churned)
    assert auc > 0.88
    assert_rows_equal(CHURN_QUALITY.read(spark, str(tmp_path)), [(len(test), auc)])


def test_churn_model_auc_beats_recency_baseline(spark, medium_dir):
    test = index_by_customer(churn_prediction(spark, medium_dir)).query("is_test")
    recency = index_by_customer(
        query(spend_sql.LTV_TRAINING_TABLE, medium_dir)
    ).recency[test.index]
    assert area_under_roc(test.churn_probability, test.churned) > area_under_roc(
        recency, test.churned
    )


def test_archetype_accuracy_beats_majority_class_baseline(spark, data_dir, tmp_path):
    scored = index_by_customer(
        archetype_classifier(spark, data_dir, out_dir=str(tmp_path))
    )
    assert scored.index.equals(index_by_customer(query(CUSTOMER_RFM, data_dir)).index)
    assert set(scored.predicted_archetype) == set(scored.archetype.dropna())
    test = scored[scored.is_test & scored.archetype.notna()]
    accuracy = float((test.archetype == test.predicted_archetype).mean())
    assert accuracy > test.archetype.value_counts(normalize=True).max() + 0.3
    assert_rows_equal(
        ARCHETYPE_QUALITY.read(spark, str(tmp_path)), [(len(test), accuracy)]
    )


def test_holdout_labels_do_not_leak_into_archetype_model(spark, odd_dir, tmp_path):
    original_df = archetype_classifier(spark, odd_dir)
    holdout_ids = {row.customer_id for row in original_df.where("is_test").collect()}
    dataset = shop.generate_edge_case_tables()
    dataset[ARCHETYPES] = [
        (key, "a new label" if key in holdout_ids else label)
        for key, label in dataset[ARCHETYPES]
    ]
    assert_rows_equal(
        archetype_classifier(spark, shop.write(tmp_path, dataset)).drop("archetype"),
        original_df.drop("archetype"),
    )


@pytest.mark.parametrize("outcome", [True, False])
def test_single_class_training_data_gives_constant_predictions(spark, outcome):
    df = create_local_df(
        spark,
        [(x, outcome, "only") for x in range(4)],
        "x int, churned boolean, kind string",
    )
    scored_df = with_predicted_class(
        with_predicted_probability(df, df, ["x"], "churned", "chance"),
        df,
        ["x"],
        "kind",
        "guess",
    )
    assert_rows_equal(
        scored_df.select("chance", "guess"), [(float(outcome), "only")] * 4
    )

"""Test the subword classifier on held-out documents, and its features against a manual count."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillwise.llm.quality import (
    Features,
    TrainingConfig,
    fit_classifier,
    filter_by_score,
)
from tillwise.llm.queries import quality_scores
from tillwise.runtime import create_local_df

FAST_CONFIG = TrainingConfig(buckets=2**14, shards=2, epochs=2, steps=150)


def labelled_corpus(spark):
    """Return documents and labels, with clean prose at even ids and deliberately corrupted prose at odd ids."""
    texts = [
        generate_text(n, 40).replace(" ", "$$$ ") if n % 2 else generate_text(n, 40)
        for n in range(80)
    ]
    edge_case_labels = [(0, 1), (None, 0), (70, None), (72, 5), (999, 0)]
    labels = create_local_df(
        spark,
        [(n, 1 - n % 2) for n in range(60)] + edge_case_labels,
        "doc_id long, good int",
    )
    return documents(spark, texts), labels


@pytest.fixture(scope="module")
def model(spark):
    return fit_classifier(
        *labelled_corpus(spark), "good", max_examples=50, settings=FAST_CONFIG
    )


def test_meets_minimum_recall_on_held_out_documents(spark, medium_dir):
    labels = read_column_by_id(medium_dir, "labels", "quality")
    rows = quality_scores(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        read_column_by_id(medium_dir, "documents", "text")
    )
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for label, min_recall in [(0, 0.8), (1, 0.98)]:
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_features_include_unigram_bigram_and_character_ngrams():
    (feature_ids, weights), (blank_feature_ids, _) = Features.of(
        pa.array(["añb", " "]), TrainingConfig(buckets=2**30)
    ).bags()
    char_ngrams = ["<a", "añ", "ñb", "b>", "<añ", "añb", "ñb>", "<añb", "añb>"]
    assert len(feature_ids) == len(char_ngrams) + 2 and np.allclose(
        weights, 1 / len(feature_ids)
    )
    assert len(blank_feature_ids) == 0


def test_score_is_softmax_of_mean_embedding_regardless_of_other_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, "a a a b", "a a a b", generate_text(1, 30_000)]
    for row in model.score(
        with_conflicting_columns(documents(spark, texts, [None] * len(texts)))
    ).collect():
        [(feature_ids, weights)] = Features.of(
            pa.array([row.text or ""]), FAST_CONFIG
        ).bags()
        exp_logits = np.exp(
            np.append(weights @ model.vectors[feature_ids], 1) @ model.output
        )
        assert row.score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-4)


def test_filtering_keeps_unseen_prose_unchanged(spark, model):
    docs = with_conflicting_columns(labelled_corpus(spark)[0].filter("doc_id >= 60"))
    assert sorted(filter_by_score(docs, model, 0.5).collect()) == sorted(
        docs.filter("doc_id % 2 = 0").collect()
    )


def test_training_is_invariant_to_partitioning_and_duplicate_rows(spark, model):
    docs, labels = labelled_corpus(spark)
    retrained = fit_classifier(
        docs.union(docs).repartition(5),
        labels,
        "good",
        max_examples=50,
        settings=FAST_CONFIG,
    )
    assert np.array_equal(retrained.vectors, model.vectors)


def test_empty_training_set_gives_equal_class_probabilities(spark):
    docs, labels = labelled_corpus(spark)
    untrained = fit_classifier(
        documents(spark, []), labels, "good", settings=FAST_CONFIG
    )
    assert {row.score for row in untrained.score(docs).collect()} == {0.5}
    assert untrained.score(documents(spark, [])).collect() == []

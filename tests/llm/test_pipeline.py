"""Test each pipeline stage on a corpus with injected duplicates and low-quality text."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    documents,
    replace_random_words,
    write_test_tables,
    with_conflicting_columns,
)
from tests.llm.test_bpe import compute_reference_digests
from tests.support import assert_rows_equal
from tillwise.llm.queries import DOCUMENTS, LABELS
from tillwise.runtime import materialize


def test_each_stage_consumes_previous_stage_output(spark, medium_dir, tmp_path):
    texts = read_column_by_id(medium_dir, "documents", "text")
    labels = read_column_by_id(medium_dir, "labels", "quality")
    high_quality_ids = {doc_id for doc_id, label in labels.items() if label}
    # Synthetic documents: clean prose, an exact duplicate, a near duplicate and a deliberately corrupted version.
    clean_text = " ".join(
        max((texts[doc_id] for doc_id in high_quality_ids), key=len).split()[300::-1]
    )
    synthetic_docs = documents(
        spark,
        [
            clean_text,
            clean_text,
            replace_random_words(clean_text, 1, 2),
            clean_text.replace(" ", "### "),
        ],
        range(-4, 0),
    )
    corpus = DOCUMENTS.read(spark, medium_dir).union(synthetic_docs)
    input_dir = write_test_tables(
        tmp_path, documents=corpus, labels=LABELS.read(spark, medium_dir)
    )

    result = corpus_pipeline.run(spark, input_dir, f"{input_dir}/out")
    outputs = [
        spark.read.parquet(f"{input_dir}/out/{name}.parquet")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(output.dtypes == corpus.dtypes for output in outputs)
    filtered, exact_deduped, near_deduped, mixed = (
        Counter(output.collect()) for output in outputs
    )
    assert (
        set(corpus.collect())
        > set(filtered)
        > set(exact_deduped)
        > set(near_deduped)
        >= set(mixed)
    )
    remaining_ids = [
        sorted(row.doc_id for row in rows if row.doc_id < 0)
        for rows in (filtered, exact_deduped, near_deduped)
    ]
    assert remaining_ids == [[-4, -3, -2], [-3, -2], [-3]]
    assert len(high_quality_ids - {row.doc_id for row in filtered}) <= 0.01 * len(
        high_quality_ids
    )

    n_words_before, n_words_after = (
        sum(len(row.text.split()) for row in rows.elements())
        for rows in (near_deduped, mixed)
    )
    assert (
        n_words_after == pytest.approx(1.5 * n_words_before, rel=0.02)
        and max(mixed.values()) == 2
    )
    rows = list(mixed.elements())
    expected = [
        (row.doc_id, *digests)
        for row, digests in zip(
            rows, compute_reference_digests(row.text for row in rows)
        )
    ]
    assert_rows_equal(result.drop("ids"), expected)


@pytest.mark.parametrize(
    "texts", [[], EDGE_CASE_TEXTS * 2], ids=["empty table", "odd rows"]
)
def test_stages_handle_edge_cases_and_return_only_input_rows(spark, small_dir, texts):
    ids = [None, *range(len(EDGE_CASE_TEXTS) - 1)] * 2
    docs = materialize(
        with_conflicting_columns(
            documents(spark, texts, ids, [None, "web"] * len(EDGE_CASE_TEXTS))
        )
    )
    *filters, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filters:
        result = stage(spark, docs, small_dir)
        assert result.dtypes == docs.dtypes
        assert set(result.collect()) <= set(docs.collect())
    assert len(encode(spark, docs, small_dir).collect()) == len(texts)

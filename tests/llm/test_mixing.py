"""Test apportionment against sequential seat allocation, and source mixes against their targets."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from tillwise.llm.apportionment import allocate_capped_shares, sainte_lague
from tillwise.llm.mixing import apply_mix, plan_mix
from tillwise.llm.queries import source_mix, plan_training_mix


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(0, 30)), min_size=1, max_size=6),
    st.integers(0, 100),
)
def test_sainte_lague_allocates_seats_by_highest_quotient(parties, seats):
    priorities = [
        (-Fraction(votes, 2 * seat + 1), party)
        for party, (votes, cap) in enumerate(parties)
        for seat in range(cap)
    ]
    expected_seats = Counter(
        party for priority, party in sorted(priorities)[:seats] if priority
    )
    weights, caps = np.array(parties).T
    assert sainte_lague(weights.astype(float), caps, seats).tolist() == [
        expected_seats[party] for party in range(len(parties))
    ]


def test_capped_allocation_redistributes_excess():
    weights = np.array([3.0, 1, 2, 0])
    caps = np.array([10, 100, 30, 50])
    assert allocate_capped_shares(weights, caps, 72).tolist() == [10, 32, 30, 0]
    assert allocate_capped_shares(weights, caps, 500).tolist() == [10, 100, 30, 0]


def test_job_meets_source_targets_within_tolerance(spark, medium_dir):
    rows = (
        source_mix(spark, medium_dir)
        .toPandas()
        .set_index("doc_id", verify_integrity=True)
    )
    texts = read_column_by_id(medium_dir, "documents", "text")
    assert rows["size"].to_dict() == {
        doc_id: len(text.encode().split()) for doc_id, text in texts.items()
    }
    assert rows.taken.between(0, 2 * rows["size"]).all()
    aggregations = {
        "size": "sum",
        "taken": "sum",
        "source_size": "max",
        "target": "max",
    }
    sources = rows.groupby(read_column_by_id(medium_dir, "documents", "source")).agg(
        aggregations
    )
    assert sources["size"].equals(sources.source_size)
    assert sources.target.sum() == pytest.approx(1.5 * rows["size"].sum())
    weights = np.resize([3, 1, 2], len(sources))
    assert np.allclose(
        sources.target,
        np.minimum((sources.target / weights).max() * weights, 2 * sources["size"]),
    )
    assert np.allclose(sources.taken, sources.target, rtol=0.01)


def test_assigns_weights_in_code_point_order_nulls_last_regardless_of_partitioning(
    spark, many_partitions
):
    sources = ["a", None, "Z", "é"] * 10
    docs = documents(
        spark, [generate_text(seed, 10) for seed in range(40)], sources=sources
    )
    planned = plan_training_mix(docs).documents
    # Weights: Z=3, a=1, é=2, null=3. Each unit of weight gets 1/9 of the 600-word budget.
    sampled_totals = planned.groupBy(planned.key.id % 4, "target").sum("taken")
    assert_rows_equal(
        sampled_totals,
        [(0, 600 / 9, 67), (1, 200.0, 200), (2, 200.0, 200), (3, 1200 / 9, 133)],
    )
    assert_rows_equal(
        plan_training_mix(docs.orderBy("text").coalesce(1)).documents, planned
    )


def test_shards_get_integer_quotas_with_no_duplicate_blocks_per_epoch(spark):
    docs = documents(
        spark,
        [generate_text(seed, 25) for seed in range(24)],
        sources=["big"] * 20 + ["small"] * 2 + ["out"] * 2,
    )
    mix = plan_mix(docs, {"big": 3, "small": 1}, budget_share=0.8, shard_blocks=80)
    quotas = [
        (shard, *quota) for shard in range(5) for quota in [("big", 60), ("small", 20)]
    ] + [(5, "big", 80)]
    assert_rows_equal(mix.quotas, quotas)
    spans = mix.spans.collect()
    words = [
        (span.shard, span.epoch, span.key.id, word)
        for span in spans
        for word in range(span.start, span.end)
    ]
    assert Counter(word[0] for word in words) == dict.fromkeys(range(6), 80)
    assert len({word[1:] for word in words}) == 480
    assert (
        plan_mix(
            docs, {"big": 3, "small": 1}, budget_share=0.8, shard_blocks=80, seed=1
        ).spans.collect()
        != spans
    )


def test_upsamples_edge_case_rows_and_drops_those_without_words(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 30_000), "again", "again"]
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts), [None] * len(texts))
    )
    non_blank_docs = docs.where("text RLIKE '[^ \t\r\n]'")
    assert_rows_equal(
        apply_mix(docs, plan_mix(docs, [1], budget_share=2)),
        non_blank_docs.union(non_blank_docs),
    )


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no words"])
def test_handles_empty_input(spark, texts):
    assert_rows_equal(
        plan_training_mix(documents(spark, texts)).documents.drop("key"),
        [(0, 0, 0.0, 0, 0)] * len(texts),
    )

"""Test near-duplicate groups against an all-pairs SQL comparison, and sketches against their error bounds."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    write_test_tables,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal, query
from tillwise.llm import hyperminhash, near_dedup
from tillwise.llm.hyperminhash import REGISTERS, SimilarityConfig
from tillwise.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tillwise.llm.queries import near_copies
from tillwise.llm.queries_sql import NEAR_COPIES

STRICT_SIMILARITY = SimilarityConfig(words=3, threshold=0.85)


def make_sketch_pairs(n_pairs, n_shared, n_unique):
    hashes = np.random.default_rng(0).integers(
        0, 2**64, (n_pairs, n_shared + 2 * n_unique), np.uint64
    )
    return [
        hyperminhash.fill_registers(list(hash_sets))
        for hash_sets in (hashes[:, n_unique:], hashes[:, :-n_unique])
    ]


def test_job_matches_all_pairs_sql(spark, medium_dir):
    assert_matches_sql(near_copies(spark, medium_dir), NEAR_COPIES, medium_dir)


def test_groups_spanning_many_blocks_stay_connected(spark, tmp_path, no_broadcast):
    # The group's lowest id shares buckets with the rest but matches none, and many other pairs are near the threshold.
    variants = [
        replace_random_words(generate_text(1, 200), seed, 8 if seed == 0 else seed % 7)
        for seed in range(150)
    ]
    close_variants = [
        replace_random_words(generate_text(2, 200), seed, seed % 8)
        for seed in range(60)
    ]
    words = generate_text(3, 200).split()
    sliding_windows = [
        " ".join(words[start : start + 100]) for start in range(0, 100, 5)
    ]
    at_and_below_threshold = [
        " ".join(generate_text(4, 22).split()[:size]) for size in (22, 19, 16)
    ]
    long_pair = [
        generate_text(5, 20_000),
        replace_random_words(generate_text(5, 20_000), 0, 100),
    ]
    edge_cases = [*EDGE_CASE_TEXTS * 2, "TWO\nwords", "É", "é"]
    docs = documents(
        spark,
        [
            *variants,
            *close_variants,
            *sliding_windows,
            *at_and_below_threshold,
            *long_pair,
            *edge_cases,
        ],
    )
    expected = query(NEAR_COPIES, write_test_tables(tmp_path, documents=docs)).drop(
        columns="kept"
    )
    assert expected.set_index("doc_id").component_id[[229, 230, 231, 232]].tolist() == [
        210,
        230,
        230,
        232,
    ]
    assert_rows_equal(
        find_near_duplicate_groups(docs, STRICT_SIMILARITY, block_texts=6),
        expected.itertuples(index=False),
    )


def test_skewed_buckets_produce_correct_groups_with_bounded_shuffle(
    spark, tmp_path, monkeypatch
):
    # Pages that share a template and add 1 to 60 unique words, plus variants of one text whose lowest id is an outlier.
    pages = [
        f"{generate_text(0, 150)} {generate_text(seed, 1 + seed % 60)}"
        for seed in range(1, 181)
    ]
    variants = [
        replace_random_words(
            generate_text(500, 200), seed, 10 if seed == 0 else seed % 4
        )
        for seed in range(120)
    ]
    docs = documents(spark, [*pages, *variants])
    original_link_tiles = near_dedup._link_tiles
    shuffled_row_counts = []

    def link_tiles_spy(tiles, similarity):
        shuffled_row_counts.append(tiles.count())
        return original_link_tiles(tiles, similarity)

    monkeypatch.setattr(near_dedup, "_link_tiles", link_tiles_spy)
    expected = query(NEAR_COPIES, write_test_tables(tmp_path, documents=docs)).drop(
        columns="kept"
    )
    assert_rows_equal(
        find_near_duplicate_groups(docs, STRICT_SIMILARITY, block_texts=16),
        expected.itertuples(index=False),
    )
    assert sum(shuffled_row_counts) < 2 * docs.count(), shuffled_row_counts


def test_links_text_whose_only_match_shares_a_band_with_a_lower_id(spark):
    def has_shared_band(*texts):
        first, second = STRICT_SIMILARITY.sketches(pa.array(texts))
        return (first.bands == second.bands).any()

    base_text = generate_text(1, 200)
    near_duplicate = replace_random_words(base_text, 1, 4)
    dissimilar_texts = (
        replace_random_words(base_text, seed, 20) for seed in range(2, 500)
    )
    false_positive = next(
        text
        for text in dissimilar_texts
        if has_shared_band(text, base_text)
        and not has_shared_band(text, near_duplicate)
    )
    groups = find_near_duplicate_groups(
        documents(spark, [false_positive, near_duplicate, base_text]), STRICT_SIMILARITY
    )
    assert_rows_equal(groups.select("id", "component_id"), [(0, 0), (1, 1), (2, 1)])


def test_keeps_all_rows_and_columns_of_one_id_per_group(spark):
    text = generate_text(1, 100)
    docs = documents(
        spark,
        [
            text,
            text,
            replace_random_words(text, 1, 1),
            text,
            None,
            "",
            generate_text(2, 9),
        ],
        [1, 1, 2, None, 3, 4, 5],
    )
    docs = with_conflicting_columns(docs)
    assert_rows_equal(
        drop_near_duplicates(docs), docs.filter("doc_id IS DISTINCT FROM 2")
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    [registers] = hyperminhash.fill_registers(
        [np.array([3 << 56 | 0b00011 << 47, 3 << 56 | 1 << 51], np.uint64)]
    )
    assert np.flatnonzero(registers).tolist() == [3]
    assert divmod(int(registers[3]), 2**10) == (4, 0b1000000000)


@pytest.mark.parametrize(("common", "own"), [(12, 1), (34, 3), (340, 30), (3_400, 300)])
def test_pairs_at_threshold_share_a_band_and_pass_jaccard_prefilter(common, own):
    left, right = make_sketch_pairs(1_000, common, own)
    bands = [
        hyperminhash.compute_band_keys(registers, STRICT_SIMILARITY.band_width)
        for registers in (left, right)
    ]
    assert (bands[0] == bands[1]).any(axis=1).all()
    size = np.array([common + own])
    results = [
        hyperminhash.estimate_jaccard(a, size[0], b[None], size)
        for a, b in zip(left, right)
    ]
    estimates, n_filled = np.concatenate(results, axis=1)
    assert estimates.mean() == pytest.approx(common / (common + 2 * own), abs=0.005)
    assert STRICT_SIMILARITY.worth_verifying(estimates, n_filled).all()


def test_expected_collisions_match_observed_for_disjoint_sets():
    left, right = make_sketch_pairs(200, 0, 5_000)
    collisions = (left[:, None] == right).mean() * REGISTERS
    assert collisions == pytest.approx(
        hyperminhash.expected_collisions(5_000, np.array([5_000]))[0], rel=0.1
    )


def test_sketch_is_independent_of_other_texts_in_batch():
    texts = ["a b", "", "c d e f", "g"]
    for text, batched_sketch in zip(texts, STRICT_SIMILARITY.sketches(pa.array(texts))):
        [single_sketch] = STRICT_SIMILARITY.sketches(pa.array([text]))
        assert all(map(np.array_equal, single_sketch, batched_sketch))

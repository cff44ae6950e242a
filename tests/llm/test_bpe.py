"""Test trie encoding against naive pairwise merging, and full-text encoding against the tokenizers library."""

import json
import os
from functools import cache
from hashlib import sha256
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    documents,
    generate_text,
    write_test_tables,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from tillwise.llm import bpe
from tillwise.llm.bpe_trie import N_SYMBOLS, MergeTable, encode_words
from tillwise.llm.queries import TOKENIZER_FILE, token_digests
from tillwise.runtime import create_local_df

LOSSLESS_TOKENIZER_FILE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [*" \n\t'\u00a0\u2003\u0085\x1c\u0301ΣİⅧ²ß🙂", "  ", "'s", "'LL"]
EDGE_CASE_FRAGMENTS += ["aaaa", "42", "<|endoftext|>", "<|ENDOFTEXT|>"]


@cache
def both(file_name):
    path = Path(os.environ["TOKENIZER_DIR"], file_name)
    return bpe.Tokenizer.load(file_name), tokenizers.Tokenizer.from_file(str(path))


def compute_reference_digests(texts):
    _, reference = both(TOKENIZER_FILE)
    for encoding in reference.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    ):
        digest_inputs = " ".join(map(str, encoding.ids)), reference.decode(
            encoding.ids, skip_special_tokens=False
        )
        yield len(encoding.ids), *[
            sha256(text.encode()).hexdigest() for text in digest_inputs
        ]


@settings(max_examples=60, deadline=None)
@given(st.randoms())
def test_trie_encoding_matches_naive_bpe(rng):
    merges = {}
    for _ in range(14):
        merges.setdefault(
            tuple(rng.choices([*b"ab", *merges.values()], k=2)), N_SYMBOLS + len(merges)
        )
    words = [
        bytes(letters)
        for size in range(1, 9)
        for letters in product(b"ab", repeat=size)
    ]
    encoded = dict(encode_words(words, MergeTable.of(list(merges)), marks_ends=False))
    for word in words:
        tokens = list(word)
        while candidates := [
            (merges[pair], pos)
            for pos, pair in enumerate(pairwise(tokens))
            if pair in merges
        ]:
            token, pos = min(candidates)
            tokens[pos : pos + 2] = [token]
        assert encoded[word] == tokens


@pytest.mark.parametrize("file_name", [TOKENIZER_FILE, LOSSLESS_TOKENIZER_FILE])
@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        min_size=1,
        max_size=3,
    )
)
def test_encode_and_decode_match_reference_tokenizer(file_name, texts):
    tokenizer, reference = both(file_name)
    ids = bpe.encode_texts(pa.array(texts), tokenizer, {})
    assert ids.to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    decoded = bpe.decode_ids(ids, pa.array(tokenizer.spellings), tokenizer.separator)
    assert decoded.to_pylist() == reference.decode_batch(
        ids.to_pylist(), skip_special_tokens=False
    )


def test_job_matches_reference_digests(spark, medium_dir, tmp_path):
    texts = [
        *read_column_by_id(medium_dir, "documents", "text").values(),
        *EDGE_CASE_TEXTS,
        "a<|startoftext|>b",
    ]
    input_dir = write_test_tables(
        tmp_path, documents=documents(spark, texts).coalesce(1)
    )
    assert_rows_equal(
        token_digests(spark, input_dir),
        [(n, *digests) for n, digests in enumerate(compute_reference_digests(texts))],
    )


def test_edge_case_rows_round_trip_losslessly(spark):
    tokenizer, _ = both(LOSSLESS_TOKENIZER_FILE)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(1, 30_000)]
    docs = with_conflicting_columns(documents(spark, texts, [None] * len(texts)))
    result = bpe.decode(bpe.encode(docs, tokenizer, name="key"), tokenizer, "key")
    assert_rows_equal(
        result.select("text", "decoded"), [(text, text or "") for text in texts]
    )
    assert_rows_equal(
        bpe.decode(bpe.encode(documents(spark, []), tokenizer), tokenizer), []
    )


def test_decode_skips_null_and_unknown_ids_and_replaces_incomplete_utf8(spark):
    tokenizer, reference = both(LOSSLESS_TOKENIZER_FILE)
    ids = create_local_df(
        spark,
        [(None,), ([0, None, -1, 10**6],), (reference.encode("🫠").ids[:1],)],
        "ids array<int>",
    )
    assert_rows_equal(
        bpe.decode(ids, tokenizer).select("decoded"), [("",), ("!",), ("\ufffd",)]
    )


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(both(LOSSLESS_TOKENIZER_FILE)[1].to_str())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="Only byte-level"):
        bpe.Tokenizer.load("other.json", str(tmp_path))

"""Byte-pair encoding (BPE) and decoding using a JSON tokenizer file from the ``tokenizers`` library.

Output matches that library's, without added special tokens, truncation or padding. Its normalizer and pre-tokenizer
determine word boundaries, so Unicode handling is identical; merges are applied in ``bpe_trie``. Texts are split into
segments at spaces and punctuation, and each task encodes only its distinct segments. No shuffle is required.
"""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from collections.abc import Container, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.bpe_trie import N_SYMBOLS, MergeTable, encode_words
from tillwise.llm.chunks import CHUNK_BYTES, chunk_slices, map_texts
from tillwise.llm.words import (
    TokenisedTexts,
    to_list_array,
    sizes_to_offsets,
    dictionary_encode_slices,
    row_sums,
    utf8_bytes,
)

# Approximate per-task cache limit for short segments. There is no eviction, as frequent segments appear early.
MAX_CACHED_SEGMENTS = 300_000
_MAX_CACHED_SEGMENT_LENGTH = 32

_ID_BYTES = np.dtype(np.intc).itemsize

# In UTF-8, every whitespace character begins with one of these bytes.
_WHITESPACE_LEAD_BYTES = {*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3}

# Fast path: most segments are a single word of Latin letters, which supported tokenizers at most lowercase.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# Pre-tokenizer patterns whose matches never cross a segment boundary.
_WORD_PATTERNS = (
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
)

# Tokenizer files map each byte to one character: printable bytes to themselves, the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = [
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
]
_UNICODE_TO_BYTE = {ord(char): byte for byte, char in enumerate(_BYTE_TO_UNICODE)}


class Tokenizer(NamedTuple):
    """Tokenizer state needed by tasks, stored as plain Python values. Its size scales with the vocabulary."""

    word_rules: str
    merges: tuple
    ids_by_age: list[int]
    marks_ends: bool
    special_ids: dict[str, int]
    spellings: list[bytes]
    separator: bytes

    @classmethod
    def load(cls, file_name: str, directory: str | None = None) -> Tokenizer:
        """Load a tokenizer file from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        spec = json.loads(
            Path(directory or os.environ["TOKENIZER_DIR"], file_name).read_text(
                encoding="utf-8"
            )
        )
        _validate_tokenizer_spec(spec)
        vocabulary = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        tokens_by_rank = [
            *_BYTE_TO_UNICODE,
            *[char + suffix for char in _BYTE_TO_UNICODE],
            *map("".join, pairs),
        ]
        ranks = {
            token: rank for rank, token in reversed(list(enumerate(tokens_by_rank)))
        }
        merges = [(ranks[left], ranks[right]) for left, right in pairs]
        if any(
            max(pair) >= rank or ranks[tokens_by_rank[rank]] != rank
            for rank, pair in enumerate(merges, N_SYMBOLS)
        ):
            raise ValueError("Every token must come from one merge of older tokens.")

        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        to_bytes = _token_to_bytes if spec["decoder"] else str.encode
        bytes_by_id = {
            token_id: to_bytes(token) for token, token_id in vocabulary.items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        rules = {name: spec[name] for name in ("normalizer", "pre_tokenizer")}
        return cls(
            word_rules=json.dumps(
                {**rules, "model": {"type": "BPE", "vocab": {}, "merges": []}}
            ),
            merges=tuple(MergeTable.of(merges)),
            ids_by_age=[vocabulary[token] for token in tokens_by_rank],
            marks_ends=bool(suffix),
            special_ids=special_ids,
            spellings=[
                bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 1)
            ],
            separator=b"" if spec["decoder"] else b" ",
        )


def encode(
    docs_df: DataFrame, tokenizer: Tokenizer, text_col: str = "text", name: str = "ids"
) -> DataFrame:
    """Add or replace the column ``name`` with the token ids of each row's full text.

    Null or empty text yields an empty array. Special tokens in the text map to their ids. Rows are independent.
    """
    broadcast = docs_df.sparkSession.sparkContext.broadcast(tuple(tokenizer))
    cache: dict[str, bytes] = {}

    def encode_chunk(texts: pa.Array) -> pa.Array:
        return encode_texts(texts, Tokenizer(*broadcast.value), cache)

    return docs_df.withColumn(name, map_texts(encode_chunk, "array<int>", text_col))


def decode(
    docs_df: DataFrame,
    tokenizer: Tokenizer,
    ids_col: str = "ids",
    name: str = "decoded",
) -> DataFrame:
    """Add or replace the column ``name`` with the text decoded from ``ids_col``, including special tokens.

    If the tokenizer has no decoder, its raw vocabulary tokens are joined with spaces. Null and unknown ids are
    skipped, a null array yields an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast = docs_df.sparkSession.sparkContext.broadcast(
        pa.array(tokenizer.spellings, pa.binary())
    )
    separator = tokenizer.separator

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for row_slice in chunk_slices(
                pc.list_value_length(ids).to_numpy() * _ID_BYTES, CHUNK_BYTES
            ):
                yield decode_ids(ids[row_slice], broadcast.value, separator)

    return docs_df.withColumn(
        name, F.arrow_udf(decode_batches, "string")(F.coalesce(ids_col, F.array()))
    )


def round_trip(
    docs_df: DataFrame,
    tokenizer: Tokenizer,
    text_col: str = "text",
    name: str = "tokens",
) -> DataFrame:
    """Add a struct with the ``ids`` from :func:`encode` and their ``decoded`` text, using one Python worker per task."""
    broadcast = docs_df.sparkSession.sparkContext.broadcast(
        (tuple(tokenizer), pa.array(tokenizer.spellings, pa.binary()))
    )
    cache: dict[str, bytes] = {}

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        task_tokenizer = Tokenizer(*broadcast.value[0])
        bytes_by_id = broadcast.value[1]
        ids = encode_texts(texts, task_tokenizer, cache)
        return pa.StructArray.from_arrays(
            [ids, decode_ids(ids, bytes_by_id, task_tokenizer.separator)],
            ["ids", "decoded"],
        )

    return docs_df.withColumn(
        name, map_texts(encode_and_decode, "ids array<int>, decoded string", text_col)
    )


def encode_texts(
    texts: pa.Array, tokenizer: Tokenizer, cache: dict[str, bytes]
) -> pa.Array:
    """Encode non-null texts. ``cache`` maps segments to packed token ids and is updated in place."""
    segments = _split_segments(texts, tokenizer)
    distinct_segments = segments.vocabulary.to_numpy(zero_copy_only=False)
    new_ids = _encode_segments(
        [seg for seg in distinct_segments if seg not in cache], tokenizer
    )
    packed_ids = pa.array(
        [new_ids[seg] if seg in new_ids else cache[seg] for seg in distinct_segments],
        pa.large_binary(),
    )
    if len(cache) < MAX_CACHED_SEGMENTS:
        cache.update(
            (seg, ids)
            for seg, ids in new_ids.items()
            if len(seg) <= _MAX_CACHED_SEGMENT_LENGTH
        )
    ids, offsets = utf8_bytes(packed_ids.take(segments.codes))
    return to_list_array(
        np.frombuffer(ids, np.intc), offsets[segments.bounds] // _ID_BYTES
    )


def decode_ids(ids: pa.Array, bytes_by_id: pa.Array, separator: bytes) -> pa.Array:
    """Decode each non-null list of token ids by joining the tokens' bytes with ``separator``."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    tokens = bytes_by_id.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(bytes_by_id)))
    )
    sizes = row_sums(
        tokens.is_valid().to_numpy(zero_copy_only=False),
        sizes_to_offsets(pc.list_value_length(ids).to_numpy()),
    )
    joined = pc.binary_join(
        to_list_array(tokens.drop_null(), sizes_to_offsets(sizes)), separator
    )
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )


def _split_segments(texts: pa.Array, tokenizer: Tokenizer) -> TokenisedTexts:
    """Split before the last space in a run and between a letter and punctuation, except around special tokens."""
    data, text_offsets = utf8_bytes(texts)

    def match_bytes(values: Container[int]) -> np.ndarray:
        return np.frombuffer(
            data.translate(bytes(byte in values for byte in range(256))), bool
        )

    special_tokens = [token.encode() for token in tokenizer.special_ids]
    splits_after_space = ~match_bytes(
        _WHITESPACE_LEAD_BYTES | {token[0] for token in special_tokens}
    )
    splits_after_letter = match_bytes(
        set(string.punctuation.encode()).difference(*special_tokens)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        match_bytes(string.ascii_letters.encode())[:-1] & splits_after_letter[1:]
    )
    is_boundary[:-2] |= match_bytes(b" ")[:-1] & splits_after_space[1:]
    is_boundary[text_offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    return dictionary_encode_slices(
        data, segment_offsets, np.searchsorted(segment_offsets, text_offsets)
    )


def _encode_segments(segments: Sequence[str], tokenizer: Tokenizer) -> dict[str, bytes]:
    rules = tokenizers.Tokenizer.from_str(tokenizer.word_rules)
    normalize = rules.normalizer.normalize_str if rules.normalizer else str
    split = rules.pre_tokenizer.pre_tokenize_str
    special_tokens = sorted(tokenizer.special_ids, key=len, reverse=True)
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
    )

    def pre_tokenize(segment: str) -> Iterator[bytes | str]:
        """Yield words as bytes and special tokens as strings."""
        for i, part in enumerate(special_pattern.split(segment)):
            yield from (
                [part]
                if i % 2
                else [_token_to_bytes(word) for word, _ in split(normalize(part))]
            )

    [probe] = pre_tokenize(" A")
    fold_case = str.lower if probe.islower() else str
    strip_chars = "" if probe.startswith(b" ") else " "
    segment_pieces = [
        (
            (fold_case(seg.lstrip(strip_chars)).encode(),)
            if _PLAIN_WORD.fullmatch(seg)
            else (*pre_tokenize(seg),)
        )
        for seg in segments
    ]
    words = {piece for pieces in segment_pieces for piece in pieces}.difference(
        tokenizer.special_ids
    )
    rank_to_id = tokenizer.ids_by_age.__getitem__
    encoded_words = encode_words(
        words, MergeTable(*tokenizer.merges), tokenizer.marks_ends
    )
    packed_ids = {
        word: array("i", map(rank_to_id, tokens)).tobytes()
        for word, tokens in encoded_words
    }
    packed_ids |= {
        token: array("i", [token_id]).tobytes()
        for token, token_id in tokenizer.special_ids.items()
    }
    return {
        seg: b"".join(map(packed_ids.__getitem__, pieces))
        for seg, pieces in zip(segments, segment_pieces)
    }


def _token_to_bytes(spelled: str) -> bytes:
    return spelled.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {"type": None}
    *split_steps, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    unsupported_flags = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in spec["added_tokens"]:
        unsupported_flags += [
            token["single_word"],
            token["lstrip"],
            token["rstrip"],
            " " in token["content"],
        ]
        unsupported_flags += [token["normalized"] and spec["normalizer"]]
    patterns_supported = all(
        step.get("pattern", {}).get("Regex") in _WORD_PATTERNS for step in split_steps
    )
    if normalizer := spec["normalizer"]:
        unsupported_flags += [
            step not in _NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        ]
    is_byte_level = (
        last_step["type"] == "ByteLevel" and not last_step["add_prefix_space"]
    )
    decoder_supported = not spec["decoder"] or spec["decoder"]["type"] == "ByteLevel"
    if (
        model["type"] != "BPE"
        or any(unsupported_flags)
        or not (patterns_supported and is_byte_level and decoder_supported)
    ):
        raise ValueError(
            "Only byte-level BPE tokenizers with the usual word patterns and no further options are read."
        )

"""Vectorised word tokenisation and helpers for ragged arrays.

Variable-length rows are stored as one flat array plus offsets; row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

# Word separator bytes. All are ASCII, so multi-byte UTF-8 characters are never split.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOWER_CASE = bytes(range(256)).lower()


@dataclass(frozen=True)
class TokenisedTexts:
    """Dictionary-encoded texts: a ``vocabulary``, each word's index in it (``codes``) and row offsets (``bounds``)."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word, deterministic across tasks."""
        words = self.vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
) -> TokenisedTexts:
    """Split non-null texts on runs of ``separators``, lowercasing ASCII letters if ``lower`` is set."""
    data, text_offsets = utf8_bytes(texts)
    starts, ends = _find_word_spans(data, text_offsets, separators)
    word_bytes = data.translate(_LOWER_CASE if lower else None, separators)
    return dictionary_encode_slices(
        word_bytes,
        sizes_to_offsets(ends - starts),
        np.searchsorted(starts, text_offsets),
    )


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the whitespace-separated words in each non-null text."""
    data, text_offsets = utf8_bytes(texts)
    return np.diff(
        np.searchsorted(
            _find_word_spans(data, text_offsets, WHITE_SPACE)[0], text_offsets
        )
    )


def dictionary_encode_slices(
    data: bytes, byte_offsets: np.ndarray, row_offsets: np.ndarray
) -> TokenisedTexts:
    """Dictionary-encode the slices between consecutive ``byte_offsets`` as words."""
    words = pa.StringArray.from_buffers(
        len(byte_offsets) - 1,
        pa.py_buffer(byte_offsets.astype(np.int32)),
        pa.py_buffer(data),
    )
    encoded = words.dictionary_encode()
    return TokenisedTexts(encoded.dictionary, encoded.indices.to_numpy(), row_offsets)


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and their byte offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data_buffer[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to row offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + sizes[i])``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each row. Empty rows sum to 0, and sums of hashes wrap around on overflow."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values."""
    sorted_values = np.sort(values)
    return np.delete(
        sorted_values, np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Wrap flat values and row offsets as an Arrow list array."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that distributes unsigned 64-bit integers uniformly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _find_word_spans(
    data: bytes, text_offsets: np.ndarray, separators: bytes
) -> tuple[np.ndarray, np.ndarray]:
    in_word = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )

"""HyperMinHash sketches of word shingles (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

The high bits of a shingle's hash select a register. Each register stores its minimum hash in a 16-bit floating-point
encoding: the leading-zero count, as in HyperLogLog, followed by a 10-bit mantissa. 0 denotes an empty register.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillwise.llm.words import (
    sizes_to_offsets,
    distinct,
    offsets_to_row_indices,
    mix64,
    split_words,
)

_REGISTER_BITS = 8
_MANTISSA_BITS = 10
_FRACTION_BITS = 52
REGISTERS = 2**_REGISTER_BITS

# Target probability that a pair exactly at the threshold shares no LSH band. It drops quickly as similarity rises.
MISS_RATE = 1e-5

# Prune candidate pairs whose estimate is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 6

# The probe order used to fill empty registers during densification, and a salt for each register.
_DENSIFICATION_ORDER = np.argsort(
    mix64(np.arange(REGISTERS**2, dtype=np.uint64)).reshape(REGISTERS, -1), axis=0
).astype(np.uint8)
_SALTS = mix64(np.arange(1, REGISTERS + 1, dtype=np.uint64))


class Sketch(NamedTuple):
    """The sorted, distinct 64-bit shingle hashes, registers and LSH band keys of one text."""

    shingles: np.ndarray
    registers: np.ndarray
    bands: np.ndarray


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: a Jaccard similarity of at least ``threshold`` over ``words``-word shingles."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1."
            )

    @property
    def band_width(self) -> int:
        """The maximum number of registers per band that keeps the false negative rate within ``MISS_RATE``."""
        widths = range(1, REGISTERS + 1)
        return max(
            (
                n
                for n in widths
                if (1 - self.threshold**n) ** (REGISTERS // n) <= MISS_RATE
            ),
            default=1,
        )

    @property
    def n_bands(self) -> int:
        """The number of band keys in a sketch."""
        return REGISTERS // self.band_width

    def sketches(self, texts: pa.Array) -> list[Sketch]:
        """Build sketches for non-null texts, splitting on ASCII whitespace and lowercasing ASCII letters."""
        shingle_sets = hash_shingles(texts, self.words)
        registers = fill_registers(shingle_sets)
        return list(
            map(
                Sketch,
                shingle_sets,
                registers,
                compute_band_keys(registers, self.band_width),
            )
        )

    def worth_verifying(
        self, estimates: np.ndarray, n_filled: np.ndarray
    ) -> np.ndarray:
        """Return a mask of :func:`estimate_jaccard` results that meet the threshold within the error margin."""
        std_error = np.sqrt(
            (self.threshold * (1 - self.threshold) + 1 / REGISTERS) / n_filled
        )
        return estimates >= self.threshold - _STANDARD_ERRORS * std_error

    def verify(self, shingles: np.ndarray, other: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity meets the threshold. Both shingle sets must be non-empty."""
        n_common = np.count_nonzero(
            other.take(np.searchsorted(other, shingles), mode="clip") == shingles
        )
        return n_common / (len(shingles) + len(other) - n_common) >= self.threshold


def hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Hash each text's distinct ``width``-word shingles. A shorter text yields one, or none if it has no words."""
    words = split_words(texts, lower=True)
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that one with fewer than `width` words still forms a full shingle.
    starts = sizes_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[
        np.arange(len(words.codes)) + offsets_to_row_indices(words.bounds) * width
    ] = words.hashes()[words.codes]
    hashes = padded
    for offset in range(1, width):
        hashes = mix64(hashes[:-1]) + padded[offset:]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        distinct(hashes[start : start + count])
        for start, count in zip(starts.tolist(), shingle_counts.tolist())
    ]


def fill_registers(hash_sets: list[np.ndarray]) -> np.ndarray:
    """Return one row of registers for each set of hashes."""
    hashes = np.concatenate(hash_sets)
    rows = offsets_to_row_indices(
        sizes_to_offsets(np.array([len(s) for s in hash_sets]))
    )
    register_indices = rows * REGISTERS + (
        hashes >> np.uint64(64 - _REGISTER_BITS)
    ).astype(np.int64)
    minima = np.ones(len(hash_sets) * REGISTERS)
    np.minimum.at(
        minima,
        register_indices,
        ((hashes & np.uint64(2**_FRACTION_BITS - 1)) + 0.5) / 2**_FRACTION_BITS,
    )
    significand, exponent = np.frexp(minima)
    mantissa = ((2 * significand - 1) * 2**_MANTISSA_BITS).astype(np.int32)
    return (
        (((1 - exponent) << _MANTISSA_BITS) | mantissa)
        .astype(np.uint16)
        .reshape(len(hash_sets), REGISTERS)
    )


def compute_band_keys(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Hash each band of ``band_width`` registers to an LSH key, salted by position.

    Short texts leave registers empty and would all collide in those bands. To avoid this, each empty register is
    first filled from a non-empty one, using the same probe order for every text (Shrivastava, "Optimal
    densification", 2017).
    """
    densified = registers.astype(np.uint64)
    empty_rows, empty_cols = np.nonzero(
        (registers == 0) & registers.any(axis=1, keepdims=True)
    )
    for probe_cols in _DENSIFICATION_ORDER:
        fill_values = registers[empty_rows, probe_cols[empty_cols]]
        densified[empty_rows, empty_cols] = fill_values
        empty_rows = empty_rows[fill_values == 0]
        empty_cols = empty_cols[fill_values == 0]
    salted = mix64(densified + _SALTS)[:, : REGISTERS // band_width * band_width]
    return salted.reshape(len(registers), -1, band_width).sum(axis=2).view(np.int64)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate one set's Jaccard similarity to several others. Also return the register count used per estimate."""
    n_matches = np.count_nonzero(
        (other_registers == registers) & (registers > 0), axis=1
    )
    n_filled = np.count_nonzero(other_registers | registers, axis=1)
    return (n_matches - expected_collisions(size, other_sizes)) / n_filled, n_filled


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected register collisions caused by mantissa truncation for disjoint sets of the given sizes.

    A register's minimum hash is exponentially distributed. For each leading-zero count, the product of the two
    densities is integrated and multiplied by the mantissa step size.
    """
    rate = size / REGISTERS
    other_rates = other_sizes[:, None] / REGISTERS
    lower_bounds = 0.5 ** np.arange(1, _FRACTION_BITS + 1)
    tail_probs = np.exp(-(rate + other_rates) * lower_bounds)
    integrals = rate * other_rates / (rate + other_rates) * (tail_probs - tail_probs**2)
    return REGISTERS * (integrals @ lower_bounds) / 2**_MANTISSA_BITS

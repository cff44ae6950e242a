"""Weighted apportionment of a budget, subject to per-party caps."""

from __future__ import annotations

import heapq

import numpy as np

_BISECTION_STEPS = 64

# Relative safety margin on the divisor search, so that rounding error cannot break ties between equal quotients.
_MARGIN = 1e-13


def allocate_capped_shares(
    weights: np.ndarray, caps: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate ``budget`` in proportion to ``weights``, redistributing any excess over a cap. Zero weights get 0."""
    is_capped = np.zeros(len(weights), bool)
    while weights[~is_capped].any():
        shares = np.where(
            is_capped,
            caps,
            (budget - caps[is_capped].sum()) * weights / weights[~is_capped].sum(),
        )
        if not (shares > caps).any():
            return shares
        is_capped |= shares > caps
    return np.where(is_capped, caps, 0.0)


def sainte_lague(weights: np.ndarray, caps: np.ndarray, seats: int) -> np.ndarray:
    """Allocate each seat to the highest quotient ``weight / (2 * allocated + 1)``, breaking ties by lowest index.

    No party exceeds its cap. Allocations are monotonic in ``seats``, so the results for two totals can be subtracted.
    Every quotient above some divisor gets a seat, so bisecting for that divisor allocates all but the last few in bulk.
    """
    caps = np.where(weights > 0, caps, 0)
    if seats >= caps.sum():
        return caps

    def allocate_at_scale(scale: float) -> np.ndarray:
        return np.minimum(np.floor(weights * scale + 0.5), caps).astype(np.int64)

    low, high = 0.0, 1 / weights.max()
    while allocate_at_scale(high).sum() <= seats:
        high *= 2
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if allocate_at_scale(middle).sum() <= seats
            else (low, middle)
        )
    allocated = allocate_at_scale(low * (1 - _MARGIN))

    def make_heap_entry(party: int) -> tuple[float, int]:
        return -weights[party] / (2 * allocated[party] + 1), party

    heap = sorted(map(make_heap_entry, np.flatnonzero(allocated < caps)))
    for _ in range(seats - allocated.sum()):
        _, party = heapq.heappop(heap)
        allocated[party] += 1
        if allocated[party] < caps[party]:
            heapq.heappush(heap, make_heap_entry(party))
    return allocated

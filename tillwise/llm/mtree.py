"""An M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search over one block of vectors.

The inner product is not a metric. Adding one coordinate maps all vectors onto a sphere, where the Euclidean distance
to a query decreases as the inner product increases (Bachrach et al., 2014). The tree indexes these augmented vectors.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass
from itertools import count

import numpy as np

PAGE_ENTRIES = 64

# Pruning bounds are relaxed by this fraction of the vector norms, well above any rounding error in a distance.
_PRUNING_TOLERANCE = 1e-6

_INT64 = np.iinfo(np.int64)


@dataclass(frozen=True)
class Page:
    """A tree node. Each entry is a vector with its distance to the page's routing vector in the parent node.

    Each entry of an internal page points to a child whose vectors all lie within the entry's covering radius.
    """

    rows: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: list[Page]


class MTree:
    """A bulk-loaded M-tree over the rows of an integer or float matrix. ``distances_computed`` tracks search cost."""

    def __init__(self, vectors: np.ndarray, page_entries: int = PAGE_ENTRIES) -> None:
        if page_entries < 2:
            raise ValueError("A page must hold at least two entries.")
        self._vectors = vectors
        self._page_entries = page_entries
        squared_norms = np.square(vectors, dtype=float).sum(axis=1)
        self._sphere = squared_norms.max()
        self._points = np.column_stack([vectors, np.sqrt(self._sphere - squared_norms)])
        self.root = self._load(np.arange(len(vectors)), np.zeros(len(vectors)))
        self.distances_computed = 0

    def search(
        self, queries: np.ndarray, k: int, excluded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` row indices (padded with -1) and their scores. Ties go to the lower index.

        Query ``i`` skips rows ``excluded[i, 0]`` to ``excluded[i, 1]`` (exclusive). Pages are visited from a priority
        queue ordered by their distance lower bound. Queries share the queue so that page reads are batched; each
        query descends through its nearest entries first, which tightens its search radius early.
        """
        top_k = _TopK(len(queries), k, self._vectors.dtype)
        points = np.column_stack([queries, np.zeros(len(queries))])
        squared_norms = np.square(points).sum(axis=1)
        tolerance = _PRUNING_TOLERANCE * np.sqrt(squared_norms + self._sphere)
        tiebreaker = count()
        zeros = np.zeros(len(queries))
        queue = [
            (
                False,
                0.0,
                next(tiebreaker),
                self.root,
                np.arange(len(queries)),
                zeros,
                zeros,
            )
        ]
        while queue:
            is_backtracking, _, _, page, query_ids, dist_to_parent, lower_bounds = (
                heapq.heappop(queue)
            )
            search_radii = (top_k.radii[query_ids] + tolerance[query_ids])[:, None]
            # Prune entries using stored distances and the triangle inequality, without reading their vectors.
            is_candidate = (
                np.abs(dist_to_parent[:, None] - page.parent_distances)
                <= search_radii + page.radii
            )
            is_candidate &= lower_bounds[:, None] <= search_radii
            active = np.flatnonzero(is_candidate.any(axis=1))
            entries = np.flatnonzero(is_candidate.any(axis=0))
            if not len(active):
                continue
            query_ids = query_ids[active]
            rows = page.rows[entries]
            distances = self._distances(
                points[query_ids], squared_norms[query_ids, None], rows
            )
            self.distances_computed += distances.size
            bounds = distances - page.radii[entries]
            in_range = bounds <= search_radii[active]
            if not page.children:
                hits, cols = np.nonzero(
                    in_range
                    & (
                        (rows < excluded[query_ids, :1])
                        | (rows >= excluded[query_ids, 1:])
                    )
                )
                scores = inner_products(
                    queries[query_ids[hits]], self._vectors[rows[cols]]
                )
                top_k.offer(query_ids[hits], rows[cols], scores, distances[hits, cols])
                continue
            nearest = distances.argmin(axis=1)
            for col, entry in enumerate(entries):
                should_defer = (nearest != col) | is_backtracking
                for deferred in (False, True):
                    if len(
                        hits := np.flatnonzero(
                            in_range[:, col] & (should_defer == deferred)
                        )
                    ):
                        queue_item = (
                            page.children[entry],
                            query_ids[hits],
                            distances[hits, col],
                            bounds[hits, col],
                        )
                        heapq.heappush(
                            queue,
                            (
                                deferred,
                                bounds[hits, col].min(),
                                next(tiebreaker),
                                *queue_item,
                            ),
                        )
        return top_k.rows, top_k.scores

    def _distances(
        self, points: np.ndarray, squared_norms: np.ndarray | float, rows: np.ndarray
    ) -> np.ndarray:
        return np.sqrt(
            np.maximum(
                squared_norms + self._sphere - 2 * points @ self._points[rows].T, 0
            )
        )

    def _load(self, rows: np.ndarray, parent_distances: np.ndarray) -> Page:
        if len(rows) <= self._page_entries:
            return Page(rows, parent_distances, np.zeros(len(rows)), [])
        pivots, radii, children = [], [], []
        for partition in self._divide(
            rows, np.arange(len(rows)), self._fan_out(len(rows))
        ):
            points = self._points[rows[partition]]
            pivot = (points @ points.sum(axis=0)).argmax()
            distances = self._distances(points[pivot], self._sphere, rows[partition])
            pivots.append(partition[pivot])
            radii.append(distances.max())
            children.append(self._load(rows[partition], distances))
        return Page(rows[pivots], parent_distances[pivots], np.array(radii), children)

    def _fan_out(self, n_rows: int) -> int:
        """Return the number of children that keeps every descendant page nearly full."""
        while n_rows > self._page_entries:
            n_rows = math.ceil(n_rows / self._page_entries)
        return n_rows

    def _divide(
        self, rows: np.ndarray, indices: np.ndarray, n_parts: int
    ) -> list[np.ndarray]:
        """Recursively bisect along the axis between two distant vectors. Parts stay balanced even with duplicates."""
        if n_parts == 1:
            return [indices]
        points = self._points[rows[indices]]
        pivot_a = points[(points @ points[0]).argmin()]
        pivot_b = points[(points @ pivot_a).argmin()]
        half = n_parts // 2
        left, right = np.split(
            indices[np.argsort(points @ (pivot_a - pivot_b))],
            [len(indices) * half // n_parts],
        )
        return self._divide(rows, left, half) + self._divide(
            rows, right, n_parts - half
        )


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products. Integer results are exact and saturate at the int64 limits on overflow."""
    products = (left * right).sum(axis=1)
    if products.dtype.kind == "f":
        return products
    approx = np.multiply(left, right, dtype=float).sum(axis=1)
    return np.where(
        np.abs(approx - products) < 2.0**62,
        products,
        np.where(approx > 0, _INT64.max, _INT64.min),
    )


class _TopK:
    """The running top ``k`` rows per query, best first. A query's radius is the distance to its k-th result, if any."""

    def __init__(self, n_queries: int, k: int, kind: np.dtype) -> None:
        self.rows = np.full((n_queries, k), -1)
        self.scores = np.zeros((n_queries, k), kind)
        self._distances = np.full((n_queries, k), np.inf)
        self.radii = self._distances[:, -1]

    def offer(
        self,
        query_ids: np.ndarray,
        rows: np.ndarray,
        scores: np.ndarray,
        distances: np.ndarray,
    ) -> None:
        """Merge new candidates into the top-k results of the given queries."""
        unique_ids = np.unique(query_ids)
        k = self.rows.shape[1]
        query_ids = np.concatenate([np.repeat(unique_ids, k), query_ids])
        stored = (self.rows, self.scores, self._distances)
        merged = [
            np.concatenate([old[unique_ids].ravel(), new])
            for old, new in zip(stored, (rows, scores, distances))
        ]
        order = np.lexsort((-merged[0], merged[1], merged[0] >= 0, query_ids))
        top_indices = order[
            np.searchsorted(query_ids[order], unique_ids, side="right")[:, None]
            - np.arange(1, k + 1)
        ]
        for old, values in zip(stored, merged):
            old[unique_ids] = values[top_indices]

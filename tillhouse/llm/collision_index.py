"""Per-shard index for query-aware LSH with collision counting (QALSH; Huang et al., VLDB 2015).

Each hash function is a single random projection, stored as a sorted array. A vector collides with a query when it
falls in the window centred on the query's projection. Candidates with enough collisions are scored exactly.
Virtual rehashing widens all windows, without rebuilding the index, until the k-th best result is within the search
radius. An extra coordinate (Neyshabur and Srebro, 2015) reduces maximum inner product to nearest neighbour search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, zip_longest

import numpy as np

# Half-width of the query window, as a multiple of the search radius.
_SEARCH_RADIUS_FACTOR = 1.3
# Sorted arrays are read in pages of this many entries.
_PAGE_SIZE = 32
_QUERY_BATCH_SIZE = 96
_INITIAL_GROWTH_FACTOR = 1.08


@dataclass(frozen=True)
class HashFamily:
    """LSH parameters. More projections mean fewer candidates to verify; ``miss_chance`` caps the false negative rate."""

    projections: int = 192
    miss_chance: float = 0.05
    seed: int = 0

    def threshold(self) -> int:
        """Return the highest collision threshold that satisfies ``miss_chance`` for vectors within the radius."""
        m = self.projections
        p = math.erf(_SEARCH_RADIUS_FACTOR / math.sqrt(2))
        binomial_pmf = (math.comb(m, n) * p**n * (1 - p) ** (m - n) for n in range(m))
        return sum(cdf <= self.miss_chance for cdf in accumulate(binomial_pmf))


class CollisionIndex:
    """An LSH index over finite, non-zero ``vectors``. ``ids`` must be sorted in ascending order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, family: HashFamily):
        self._ids = ids
        self._vectors = vectors
        self._threshold = family.threshold()
        scaled = vectors / np.abs(vectors).max()
        self._points = scaled / np.linalg.norm(scaled, axis=1).max()
        extra_coordinate = np.sqrt(
            np.maximum(0, 1 - np.square(self._points).sum(axis=1))
        )
        self._directions = np.random.default_rng(family.seed).normal(
            size=(family.projections, vectors.shape[1] + 1)
        )

        # For each projection and page, store a bitset of the vectors on earlier pages. A window is the XOR of two.
        n_pages = math.ceil(len(ids) / _PAGE_SIZE)
        projected = (
            self._directions @ np.column_stack([self._points, extra_coordinate]).T
        )
        self._before = np.zeros(
            (family.projections, n_pages + 1, math.ceil(len(ids) / 64)), "<u8"
        )
        for values, prefix_bitsets in zip(projected, self._before):
            order = np.argsort(values)
            values[:] = values[order]
            bits = np.uint64(1) << (order % 64).astype(np.uint64)
            np.add.at(
                prefix_bitsets.ravel(),
                (np.arange(len(ids)) // _PAGE_SIZE + 1) * prefix_bitsets.shape[1]
                + order // 64,
                bits,
            )
            np.bitwise_or.accumulate(prefix_bitsets, axis=0, out=prefix_bitsets)
        self._page_firsts = projected[:, ::_PAGE_SIZE].copy()
        self._page_lasts = np.maximum.reduceat(
            projected, np.arange(0, len(ids), _PAGE_SIZE), axis=1
        )
        self.n_verified = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query id, vector id and inner product of up to ``k`` neighbours per query, best first."""
        results = []
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            results += self._search_few(query_ids[batch], queries[batch], k)
        rows, scores = zip(*results)
        return (
            np.repeat(query_ids, list(map(len, rows))),
            self._ids[np.concatenate(rows)],
            np.concatenate(scores),
        )

    def _search_few(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        unit_queries = queries / np.abs(queries).max(axis=1, keepdims=True)
        unit_queries /= np.linalg.norm(unit_queries, axis=1, keepdims=True)
        centres = self._directions[:, :-1] @ unit_queries.T
        seen = query_ids[:, None] == self._ids
        results = [(np.zeros(0, np.int64), np.zeros(0))] * len(queries)
        radii = self._first_radii(unit_queries, k)
        growth_factor = _INITIAL_GROWTH_FACTOR
        active_queries = list(range(len(queries)))

        while active_queries:
            is_candidate = (
                self._collisions(centres[:, active_queries], radii[active_queries])
                >= self._threshold
            )
            # All points lie on the unit sphere, so a radius of 2 covers every remaining vector.
            is_candidate[radii[active_queries] >= 2] = True
            for query_idx, candidates in zip(tuple(active_queries), is_candidate):
                rows, _ = results[query_idx] = self._verify(
                    queries[query_idx],
                    candidates & ~seen[query_idx],
                    results[query_idx],
                    k,
                )
                seen[query_idx] |= candidates
                kth_distance = (
                    _cosine_to_euclidean(
                        self._points[rows[-1]] @ unit_queries[query_idx]
                    )
                    if len(rows) == k
                    else math.inf
                )
                if kth_distance <= radii[query_idx] or radii[query_idx] >= 2:
                    active_queries.remove(query_idx)
                radii[query_idx] = min(kth_distance, radii[query_idx] * growth_factor)
            growth_factor = min(growth_factor**2, 2)
        return results

    def _first_radii(self, unit_queries: np.ndarray, k: int) -> np.ndarray:
        """Estimate initial radii that skip empty windows: the nearest in a 1-in-k sample is about the k-th nearest."""
        sample = self._points[:: max(k, _PAGE_SIZE)]
        return np.maximum(
            _cosine_to_euclidean((unit_queries @ sample.T).max(axis=1))
            / _INITIAL_GROWTH_FACTOR,
            1e-4,
        )

    def _collisions(self, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """For each query and vector, count the projections in which the vector falls within the query's window."""
        windows = (
            prefix_bitsets[page_maxes.searchsorted(low, "left")]
            ^ prefix_bitsets[page_mins.searchsorted(high, "right")]
            for prefix_bitsets, page_mins, page_maxes, low, high in zip(
                self._before,
                self._page_firsts,
                self._page_lasts,
                centres - _SEARCH_RADIUS_FACTOR * radii,
                centres + _SEARCH_RADIUS_FACTOR * radii,
            )
        )
        counts = np.zeros(
            (len(radii), len(self._ids)), np.min_scalar_type(len(centres))
        )
        for bit_plane in reversed(_sum_bitsets(windows)):
            counts += counts
            counts += np.unpackbits(
                bit_plane.view(np.uint8),
                axis=1,
                count=len(self._ids),
                bitorder="little",
            )
        return counts

    def _verify(
        self,
        query: np.ndarray,
        candidates: np.ndarray,
        top_k: tuple[np.ndarray, np.ndarray],
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        candidate_rows = np.flatnonzero(candidates)
        self.n_verified += len(candidate_rows)
        rows = np.concatenate([top_k[0], candidate_rows])
        scores = np.concatenate(
            [
                top_k[1],
                np.einsum("ij,j->i", self._vectors.take(candidate_rows, axis=0), query),
            ]
        )
        if len(rows) > k:
            in_top_k = ~(scores < np.partition(scores, -k)[-k])
            rows, scores = rows[in_top_k], scores[in_top_k]
        order = np.lexsort((rows, -scores))[:k]
        return rows[order], scores[order]


def _sum_bitsets(bitsets: Iterator[np.ndarray]) -> list[np.ndarray]:
    """Sum bitsets per bit position with a carry-save adder and return the bit planes, least significant first."""
    total, carries = next(bitsets), []
    for first, second in zip_longest(bitsets, bitsets, fillvalue=np.uint64(0)):
        half_sum = first ^ second
        carries.append(first & second | half_sum & total)
        total ^= half_sum
    return [total, *(_sum_bitsets(iter(carries)) if carries else ())]


def _cosine_to_euclidean(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))

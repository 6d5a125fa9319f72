"""Exact top-k document search for a block of queries (seeds) over a stream of index shards.

Rare terms are scored from their posting lists. Common terms account for most matches, so a matrix product of
rounded-up weights first gives a tight upper bound. Their exact scores are computed only for the few pairs whose upper
bound reaches the lowest score in the seed's top k.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import iter_bounded_ranges, lengths_to_offsets, expand_ranges

# Performance tuning only; these do not affect results.
_COMMON_TERM_FRACTION = 1 / 24
_MARKS_PER_POSTING = 8
_MIN_COMMON_TERMS = 24
_MAX_CELLS_PER_BATCH = 1 << 23
_TILE_CELLS = 1 << 16
_MIN_GROUP_SIZE = 1024
_SPLIT_CANDIDATE_TERMS = 256

# A float32 can pack two integers below this exactly, in its integer and fractional parts (lanes), one for each seed.
_LANE = 1 << 12
_LANE_SCALES = np.array([[1], [_LANE]], np.float32)
# A document's common terms are quantized in bands of at most this size, each scaled so that its sum fits in a lane.
_BAND_SIZE = 256
# Smaller than any nonzero weight, so a top-k list that is not yet full accepts any document with a positive score.
_MIN_SCORE_THRESHOLD = 2.0**-64


class Shard(NamedTuple):
    """An inverted index over the documents in ``keys``.

    ``terms`` is sorted, ``holders`` is each term's document frequency, and ``rows`` is the concatenated posting lists.
    """

    keys: np.ndarray
    terms: np.ndarray
    holders: np.ndarray
    rows: np.ndarray

    def only(self, doc_mask: np.ndarray) -> Shard:
        """Return a shard containing only the documents selected by ``doc_mask``."""
        posting_mask = doc_mask[self.rows]
        doc_freqs = np.diff(
            lengths_to_offsets(posting_mask)[lengths_to_offsets(self.holders)]
        ).astype(self.holders.dtype)
        rows = lengths_to_offsets(doc_mask).astype(self.rows.dtype)[
            self.rows[posting_mask]
        ]
        return Shard(
            self.keys[doc_mask],
            self.terms[doc_freqs > 0],
            doc_freqs[doc_freqs > 0],
            rows,
        )


class SeedBlock:
    """Uses the documents of the given shards as queries and tracks the top ``k`` neighbours of each so far."""

    def __init__(self, shards: Sequence[Shard], k: int):
        self._terms = _build_vocabulary(shards)
        shards = [
            shard._replace(
                terms=np.searchsorted(self._terms, shard.terms).astype(np.int32)
            )
            for shard in shards
        ]
        self._groups = [
            _SeedGroup(group, len(self._terms), k)
            for group in _partition_by_vocabulary(shards, len(self._terms))
        ]

    def search(self, shard: Shard, weights: np.ndarray) -> None:
        """Update every seed's top k with the documents of ``shard``. ``weights`` has one float32 per posting."""
        order = np.argsort(shard.rows, kind="stable")
        vocab_indices = np.searchsorted(self._terms, shard.terms)
        vocab_indices[self._terms[vocab_indices] != shard.terms] = len(self._terms) - 1
        bounds = lengths_to_offsets(np.bincount(shard.rows, minlength=len(shard.keys)))
        postings = _PostingRuns(
            bounds,
            np.repeat(np.arange(len(vocab_indices)), shard.holders).take(order),
            weights.take(order),
        )
        for group in self._groups:
            group.search(shard.keys, vocab_indices, postings)

    def found(self) -> Iterator[pa.RecordBatch]:
        """Yield ``(key, neighbour, score)`` batches with ``k`` rows per seed. A score of 0 marks an empty slot."""
        for group in self._groups:
            keys = np.repeat(group.keys, group.scores.shape[1])
            yield pa.record_batch(
                {
                    "key": keys,
                    "neighbour": group.neighbours.ravel(),
                    "score": group.scores.ravel(),
                }
            )


def _build_vocabulary(shards: Sequence[Shard]) -> np.ndarray:
    """Return the sorted distinct terms, followed by a sentinel for out-of-vocabulary terms."""
    terms = np.concatenate(
        [*(shard.terms for shard in shards), [np.iinfo(np.int64).max]]
    )
    terms.sort()
    return terms[np.append(True, terms[1:] != terms[:-1])]


def _document_frequencies(shards: Sequence[Shard], n_terms: int) -> np.ndarray:
    """Count the documents containing each term. The shards' terms must be vocabulary indices."""
    doc_freqs = np.zeros(n_terms, np.int32)
    for shard in shards:
        doc_freqs[shard.terms] += shard.holders
    return doc_freqs


def _partition_by_vocabulary(
    shards: Sequence[Shard], n_terms: int
) -> Iterator[Sequence[Shard]]:
    """Recursively partition seeds by their common terms (e.g. by language), so each term is scored for fewer seeds."""
    split_mask = _find_best_split(shards, n_terms)
    if split_mask is None:
        yield shards
        return
    shard_ends = np.cumsum([len(shard.keys) for shard in shards])
    for side_mask in (split_mask, ~split_mask):
        yield from _partition_by_vocabulary(
            list(map(Shard.only, shards, np.split(side_mask, shard_ends))), n_terms
        )


def _find_best_split(shards: Sequence[Shard], n_terms: int) -> np.ndarray | None:
    """Return a mask of the seeds similar to those containing the split term with the lowest estimated cost.

    Return None if no split reduces the cost by more than 20%.
    """
    *shard_starts, n_seeds = lengths_to_offsets([len(shard.keys) for shard in shards])
    if n_seeds < 2 * _MIN_GROUP_SIZE or not any(len(shard.rows) for shard in shards):
        return None
    top_terms = np.argsort(-_document_frequencies(shards, n_terms))[
        :_SPLIT_CANDIDATE_TERMS
    ].copy()
    term_ranks = np.full(n_terms, len(top_terms), np.uint16)
    term_ranks[top_terms] = np.arange(len(top_terms))
    incidence = np.zeros((len(top_terms) + 1, n_seeds), np.float32)
    for shard, shard_start in zip(shards, shard_starts):
        incidence[
            np.repeat(term_ranks[shard.terms], shard.holders), shard.rows + shard_start
        ] = 1
    incidence = incidence[:-1]
    doc_freqs = incidence.sum(axis=1)
    cooccurrence = incidence @ incidence.T
    cost_with_term = np.minimum(
        cooccurrence / _COMMON_TERM_FRACTION, doc_freqs[:, None]
    )
    cost_without_term = np.minimum(
        (doc_freqs - cooccurrence) / _COMMON_TERM_FRACTION, n_seeds - doc_freqs[:, None]
    )
    cost_ratio = (
        (cost_with_term + cost_without_term)
        @ doc_freqs
        / (np.minimum(doc_freqs / _COMMON_TERM_FRACTION, n_seeds) @ doc_freqs)
    )
    cost_ratio[np.minimum(doc_freqs, n_seeds - doc_freqs) < _MIN_GROUP_SIZE] = 1
    if cost_ratio.min() >= 0.8:
        return None
    # Short texts often lack the split term, so assign each seed to the side where its terms are more frequent.
    term = cost_ratio.argmin()
    is_similar = (
        cooccurrence[term] / doc_freqs[term]
        - (doc_freqs - cooccurrence[term]) / (n_seeds - doc_freqs[term])
    ) @ incidence > 0
    return (
        is_similar
        if _MIN_GROUP_SIZE <= is_similar.sum() <= n_seeds - _MIN_GROUP_SIZE
        else incidence[term] > 0
    )


class _SeedGroup:
    """Seeds that share a set of common terms, with each seed's top-k list and the score threshold for entering it."""

    def __init__(self, shards: Sequence[Shard], n_terms: int, k: int):
        keys = np.concatenate([shard.keys for shard in shards])
        self.keys = keys
        self.neighbours = np.zeros((len(keys), k), np.int64)
        self.scores = np.zeros((len(keys), k))
        # Seeds are packed in pairs, so an odd count is padded with a seed that has no terms.
        n_pairs = (len(keys) + 1) // 2
        self._bars = np.full(2 * n_pairs, _MIN_SCORE_THRESHOLD)

        # Common terms get codes from 1 upwards and rare terms from -1 downwards. Code 0 means no seed has the term.
        doc_freqs = _document_frequencies(shards, n_terms)
        common = np.flatnonzero(doc_freqs > _COMMON_TERM_FRACTION * len(keys))
        common = common[
            np.argsort(-doc_freqs[common])[
                : _MARKS_PER_POSTING * doc_freqs.sum() // len(keys)
            ]
        ]
        doc_freqs[common] = 0
        self._codes = -np.cumsum(doc_freqs > 0, dtype=np.int32) * (doc_freqs > 0)
        self._codes[common] = np.arange(1, len(common) + 1)

        # `_askers` is an inverted index from rare terms to seeds. `_marks` is a packed indicator matrix for common
        # terms, with a 1 in the lane of each seed that contains the term.
        self._askers = _PackedIntLists(
            np.append(0, doc_freqs[doc_freqs > 0]), len(keys)
        )
        self._marks = np.zeros((len(common) + 1, n_pairs), np.float32)
        write_offsets = self._askers.bounds()
        n_common = []
        common_terms = []
        for shard, shard_start in zip(
            shards, lengths_to_offsets([len(shard.keys) for shard in shards])
        ):
            codes = self._codes[shard.terms]
            rare = -codes[codes < 0]
            lengths = shard.holders[codes < 0].astype(np.int64)
            codes = np.repeat(codes, shard.holders)
            self._askers.items[expand_ranges(write_offsets[rare], lengths)] = (
                shard.rows[codes < 0] + shard_start
            )
            write_offsets[rare] += lengths
            codes, rows = codes[codes > 0], shard.rows[codes > 0]
            lanes, columns = np.divmod(rows + shard_start, n_pairs)
            np.add.at(
                self._marks.ravel(),
                codes * np.int64(n_pairs) + columns,
                1 / _LANE_SCALES.take(lanes),
            )
            n_common.append(np.bincount(rows, minlength=len(shard.keys)))
            common_terms.append(codes[np.argsort(rows, kind="stable")])
        self._common_terms = _PackedIntLists(np.concatenate(n_common), len(common))
        np.concatenate(common_terms, out=self._common_terms.items, casting="unsafe")

    def search(
        self, keys: np.ndarray, vocab_indices: np.ndarray, postings: _PostingRuns
    ) -> None:
        """Update the top-k lists with a shard's documents. ``vocab_indices`` maps its terms to the block vocabulary."""
        postings = postings._replace(
            terms=self._codes.take(vocab_indices).take(postings.terms)
        )
        rare = np.flatnonzero(postings.terms < 0)
        common = np.flatnonzero(postings.terms > 0)
        # Documents with many common terms go first because they raise the thresholds fastest. Those with few (e.g. in
        # other languages) need only a few rows of the indicator matrix.
        order = np.argsort(-np.diff(np.searchsorted(common, postings.bounds)))
        keys = keys[order]
        rare = postings.pick(rare, order)
        common = postings.pick(common, order)
        hits = self._askers.lengths(rare.terms)
        cell_offsets = (
            lengths_to_offsets(common.n_bands)
            * (len(self._bars) + 4 * len(self._marks))
            + lengths_to_offsets(hits)[rare.bounds]
        )
        for start, end in _bounded_ranges_by_kind(
            common.lengths > _MIN_COMMON_TERMS, cell_offsets, _MAX_CELLS_PER_BATCH
        ):
            batch_common = common.part(start, end)
            batch_hits = hits[rare.bounds[start] : rare.bounds[end]]
            weight_matrix = batch_common.table(len(self._marks))
            for rows, seeds, rare_scores in self._candidates(
                batch_common, rare.part(start, end), batch_hits
            ):
                self._offer(
                    seeds,
                    keys[start + rows],
                    rare_scores + self._common_scores(weight_matrix, rows, seeds),
                )

    def _candidates(
        self, common: _PostingRuns, rare: _PostingRuns, hits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``(row, seed, exact rare-term score)`` for the pairs whose upper bound reaches the seed's threshold.

        ``hits`` is the number of seeds matching each rare posting. Documents are processed in tiles that fit the CPU
        cache. Candidates are flushed once they outnumber the seeds, so later tiles are pruned with updated thresholds.
        """
        width, n_bands = len(self._bars), common.n_bands
        band_offsets, (packed, step_sizes) = lengths_to_offsets(
            n_bands
        ), self._rounded_sums(common.in_bands())
        hit_seeds = self._askers.join(rare.terms)
        hit_offsets = lengths_to_offsets(hits)[rare.bounds]
        row_hits = np.diff(hit_offsets)
        row_starts = np.arange(len(rare.bounds)) * width
        # The margin covers all float32 rounding error.
        margin = (1 - 2.0**-22) ** (n_bands.max() + 2)
        thresholds = (margin * self._bars).astype(np.float32)
        pending = []
        n_pending = 0
        for start, end in _bounded_ranges_by_kind(
            n_bands, band_offsets * width + hit_offsets, _TILE_CELLS
        ):
            tile = slice(rare.bounds[start], rare.bounds[end])
            flat_indices = row_starts[: end - start].repeat(row_hits[start:end])
            flat_indices += hit_seeds[hit_offsets[start] : hit_offsets[end]]
            rare_scores = np.bincount(
                flat_indices,
                rare.weights[tile].astype(float).repeat(hits[tile]),
                row_starts[end - start],
            )

            tile = slice(band_offsets[start], band_offsets[end])
            upper_bounds = _unpack(packed[tile], step_sizes[tile]).reshape(
                end - start, -1, width
            )
            upper_bounds = (
                upper_bounds.sum(axis=1) if n_bands[start] > 1 else upper_bounds[:, 0]
            )
            upper_bounds += rare_scores.astype(np.float32).reshape(-1, width)
            (candidates,) = (upper_bounds >= thresholds).ravel().nonzero()
            pending.append(
                (candidates + row_starts[start], rare_scores.take(candidates))
            )
            n_pending += len(candidates)
            if n_pending > width or end == len(n_bands):
                candidates, rare_scores = map(np.concatenate, zip(*pending))
                yield *np.divmod(candidates, width), rare_scores
                thresholds = (margin * self._bars).astype(np.float32)
                pending = []
                n_pending = 0

    def _rounded_sums(self, bands: _PostingRuns) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed sums of rounded-up weights (bands x seed pairs) and each band's step size in both lanes."""
        totals = np.bincount(bands.rows, bands.weights, len(bands.lengths))
        step_sizes = np.maximum(totals, _MIN_SCORE_THRESHOLD) / (
            _LANE - 1 - bands.lengths
        )
        bands = bands._replace(
            weights=np.ceil(bands.weights / step_sizes.repeat(bands.lengths))
        )
        indicators = self._marks
        is_used = np.bincount(bands.terms, minlength=len(indicators)) > 0
        if is_used.mean() < 0.5:
            bands = bands._replace(terms=lengths_to_offsets(is_used).take(bands.terms))
            indicators = indicators[is_used]
        return bands.table(len(indicators)) @ indicators, (
            step_sizes[:, None, None] * _LANE_SCALES
        ).astype(np.float32)

    def _common_scores(
        self, weight_matrix: np.ndarray, rows: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        """Compute the exact common-term score of each ``(row, seed)`` pair. The pairs must be sorted by row."""
        scores = np.zeros(len(rows))
        lookups = self._common_terms.lengths(seeds)
        # A document that is similar to many seeds, such as one of many duplicates, is scored against all seeds at once.
        lookups_per_seed = np.bincount(rows, lookups) / len(self.keys)
        for row in np.flatnonzero(lookups_per_seed > 1):
            terms = np.flatnonzero(weight_matrix[row])
            if 4 * lookups_per_seed[row] > len(terms):
                pairs = slice(*np.searchsorted(rows, [row, row + 1]))
                scores[pairs], lookups[pairs] = (
                    self._scores_of_all(terms, weight_matrix[row, terms])[seeds[pairs]],
                    0,
                )
        remaining = np.flatnonzero(lookups)
        for start, end in iter_bounded_ranges(
            lengths_to_offsets(lookups[remaining]), _TILE_CELLS
        ):
            pairs = remaining[start:end]
            flat_indices = np.repeat(
                rows[pairs] * weight_matrix.shape[1], lookups[pairs]
            )
            flat_indices += self._common_terms.join(seeds[pairs])
            scores[pairs] = np.add.reduceat(
                weight_matrix.take(flat_indices).astype(float),
                lengths_to_offsets(lookups[pairs])[:-1],
            )
        return scores

    def _scores_of_all(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute one document's exact common-term score against every seed."""
        scores = np.zeros(len(self._bars))
        chunk_size = _TILE_CELLS // len(self._bars) + 1
        for start in range(0, len(terms), chunk_size):
            indicators = _unpack(
                self._marks.take(terms[start : start + chunk_size], axis=0),
                _LANE_SCALES,
            )
            scores += weights[start : start + chunk_size].astype(
                float
            ) @ indicators.astype(float)
        return scores

    def _offer(self, seeds: np.ndarray, keys: np.ndarray, scores: np.ndarray) -> None:
        """Insert qualifying documents into their seeds' sorted top-k lists, one per seed in each iteration."""
        pending = np.flatnonzero(keys != self.keys[seeds])
        while True:
            thresholds = self._bars[seeds[pending]]
            last_keys = self.neighbours[seeds[pending], -1]
            pending = pending[
                (scores[pending] > thresholds)
                | (scores[pending] == thresholds) & (keys[pending] < last_keys)
            ]
            if not len(pending):
                return
            selected_by_seed = np.empty(len(self.keys), np.int64)
            selected_by_seed[seeds[pending]] = pending
            is_selected = selected_by_seed[seeds[pending]] == pending
            selected = pending[is_selected]
            pending = pending[~is_selected]
            seed = seeds[selected]
            key = keys[selected, None]
            score = scores[selected, None]
            top_keys = self.neighbours[seed]
            top_scores = self.scores[seed]
            is_unchanged = (top_scores > score) | (top_scores == score) & (
                top_keys < key
            )
            is_unchanged |= ((top_keys == key) & (top_scores > 0)).any(
                axis=1, keepdims=True
            )
            for target, old, new in (
                (self.neighbours, top_keys, key),
                (self.scores, top_scores, score),
            ):
                target[seed] = np.where(
                    is_unchanged,
                    old,
                    np.hstack([new, np.where(is_unchanged, new, old)[:, :-1]]),
                )
            self._bars[seed] = np.maximum(self._bars[seed], self.scores[seed, -1])


def _unpack(packed: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Unpack each row into its integer parts followed by its fractional parts, multiplied by per-lane ``scales``."""
    lanes = np.empty((len(packed), 2, packed.shape[1]), np.float32)
    np.floor(packed, out=lanes[:, 0])
    np.subtract(packed, lanes[:, 0], out=lanes[:, 1])
    lanes *= scales
    return lanes.reshape(len(packed), -1)


def _bounded_ranges_by_kind(
    kinds: np.ndarray, offsets: np.ndarray, limit: int
) -> list[tuple[int, int]]:
    """Return ranges as ``iter_bounded_ranges`` does, but also split wherever the value of ``kinds`` changes."""
    return [
        (group_start + start, group_start + end)
        for group_start, group_end in pairwise(
            [0, *(np.flatnonzero(np.diff(kinds)) + 1).tolist(), len(kinds)]
        )
        for start, end in iter_bounded_ranges(
            offsets[group_start : group_end + 1], limit
        )
    ]


class _PostingRuns(NamedTuple):
    """Postings in compressed sparse row (CSR) layout, with one run per document or per band."""

    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    @property
    def n_bands(self) -> np.ndarray:
        return np.maximum(-(-self.lengths // _BAND_SIZE), 1)

    def part(self, start_run: int, end_run: int) -> _PostingRuns:
        start = self.bounds[start_run]
        stop = self.bounds[end_run]
        return _PostingRuns(
            self.bounds[start_run : end_run + 1] - start,
            self.terms[start:stop],
            self.weights[start:stop],
        )

    def pick(self, positions: np.ndarray, order: np.ndarray) -> _PostingRuns:
        """Select the postings at ascending ``positions``, reorder runs by ``order`` and drop the term codes' signs."""
        bounds = np.searchsorted(positions, self.bounds)
        lengths = np.diff(bounds)[order]
        indices = positions.take(expand_ranges(bounds[order], lengths))
        return _PostingRuns(
            lengths_to_offsets(lengths),
            np.abs(self.terms.take(indices), dtype=np.int64),
            self.weights.take(indices),
        )

    def in_bands(self) -> _PostingRuns:
        band_indices = expand_ranges(np.zeros_like(self.n_bands), self.n_bands)
        starts = np.repeat(self.bounds[:-1], self.n_bands) + _BAND_SIZE * band_indices
        return self._replace(bounds=np.append(starts, self.bounds[-1]))

    def table(self, n_terms: int) -> np.ndarray:
        """Return the weights as a dense matrix (runs x terms)."""
        matrix = np.zeros((len(self.bounds) - 1, n_terms), np.float32)
        matrix.ravel()[self.rows * n_terms + self.terms] = self.weights
        return matrix


class _PackedIntLists:
    """Lists of integers up to ``max_value`` in one flat buffer. The caller fills ``items`` between the ``bounds``."""

    def __init__(self, lengths: np.ndarray, max_value: int):
        self.items = np.empty(lengths.sum(), np.min_scalar_type(max_value))
        self._offsets = lengths_to_offsets(lengths) * self.items.itemsize
        # Viewing the lists as Arrow binary values lets each be copied as one contiguous block.
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self.items)]
        self._values = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)

    def bounds(self) -> np.ndarray:
        return self._offsets // self.items.itemsize

    def lengths(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._offsets[1:].take(indices) - self._offsets.take(indices)
        ) // self.items.itemsize

    def join(self, indices: np.ndarray) -> np.ndarray:
        selected = pc.take(self._values, indices, memory_pool=pa.system_memory_pool())
        return np.frombuffer(selected.buffers()[2], self.items.dtype)

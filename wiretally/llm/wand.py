"""Inverted index with threshold search using block-max WAND (Ding and Suel, 2011).

Entries are grouped into blocks by id. The index stores each term's maximum weight overall and
per block, so most entries are pruned without reading their postings.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from operator import attrgetter

import numpy as np

from wiretally.llm.arrays import is_run_start, lengths_to_parent_indices, concat_ranges
from wiretally.llm.batches import chunk_slices

_BLOCK_SIZE = 16
# Screening uses a term's overall maximum instead of its block list above this many blocks.
_MAX_SCREENED_BLOCKS = 64
_SCREENED_CELLS = 1 << 20
_EXHAUSTED = 1 << 62
# Bounds and scores are summed in different orders; this keeps rounding error from pruning a match.
_ROUNDING_TOLERANCE = 1e-9


class InvertedIndex:
    """Posting lists for all terms, built from parallel arrays of terms, entries and weights."""

    def __init__(self, terms: np.ndarray, entries: np.ndarray, weights: np.ndarray):
        order = np.lexsort((entries, terms))
        terms = terms[order]
        self.entries = entries[order]
        self.weights = weights[order]
        blocks = self.entries // _BLOCK_SIZE
        term_starts = np.flatnonzero(is_run_start(terms))
        block_starts = np.flatnonzero(is_run_start(terms) | is_run_start(blocks))
        self.terms = terms[term_starts]
        self.term_maxima = np.maximum.reduceat(self.weights, term_starts)
        self.posting_offsets = np.append(term_starts, len(terms))
        self.blocks = blocks[block_starts]
        self.block_maxima = np.maximum.reduceat(self.weights, block_starts)
        self.block_offsets = block_starts.searchsorted(self.posting_offsets)

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (query, entry, score) where the shared terms' weights sum to at least `threshold`.

        `queries` and `terms` form distinct pairs, sorted by query; `terms` indexes `self.terms`.
        """
        query_starts = np.flatnonzero(is_run_start(queries))
        offsets = np.append(query_starts, len(queries))
        block_counts = np.diff(self.block_offsets)[terms]
        scan_counts = np.where(block_counts > _MAX_SCREENED_BLOCKS, 0, block_counts)
        for chunk in chunk_slices(
            np.add.reduceat(scan_counts, query_starts), _SCREENED_CELLS
        ):
            bounds = offsets[chunk.start : chunk.stop + 1]
            span = slice(bounds[0], bounds[-1])
            query_indices = lengths_to_parent_indices(np.diff(bounds))
            for query, start, stop in self._screen(
                query_indices, terms[span], scan_counts[span], threshold
            ):
                query_terms = terms[bounds[query] : bounds[query + 1]].tolist()
                for entry, score in self._traverse(query_terms, start, stop, threshold):
                    yield int(queries[bounds[query]]), entry, score

    def _screen(
        self,
        queries: np.ndarray,
        terms: np.ndarray,
        scan_counts: np.ndarray,
        threshold: float,
    ) -> Iterator[tuple[int, int, int]]:
        """Sum block maxima for a batch of queries and yield their candidate entry ranges."""
        unscanned_bounds = np.bincount(
            queries, self.term_maxima[terms] * (scan_counts == 0)
        )
        required = threshold - _ROUNDING_TOLERANCE - unscanned_bounds
        block_idx = concat_ranges(self.block_offsets[terms], scan_counts)
        keys = np.repeat(queries, scan_counts) << 32 | self.blocks[block_idx]
        keys, key_idx = np.unique(keys, return_inverse=True)
        candidates = keys[
            np.bincount(key_idx, self.block_maxima[block_idx]) >= required[keys >> 32]
        ]
        candidate_starts = (candidates & 0xFFFFFFFF) * _BLOCK_SIZE
        starts = np.where(required > 0, _EXHAUSTED, 0)
        stops = np.where(required > 0, 0, _EXHAUSTED)
        np.minimum.at(starts, candidates >> 32, candidate_starts)
        np.maximum.at(stops, candidates >> 32, candidate_starts + _BLOCK_SIZE)
        active_queries = np.flatnonzero(stops)
        return zip(
            active_queries.tolist(),
            starts[active_queries].tolist(),
            stops[active_queries].tolist(),
        )

    def _traverse(
        self, terms: Sequence[int], start: int, stop: int, threshold: float
    ) -> Iterator[tuple[int, float]]:
        cursors = [_PostingCursor(self, term, start) for term in terms]
        while (pivot := _find_pivot(cursors, threshold - _ROUNDING_TOLERANCE)) < stop:
            block = pivot // _BLOCK_SIZE
            leading = [cursor for cursor in cursors if cursor.entry <= pivot]
            if (
                sum(cursor.block_maximum(block) for cursor in leading)
                < threshold - _ROUNDING_TOLERANCE
            ):
                entries_after_pivot = (
                    cursor.entry for cursor in cursors[len(leading) :]
                )
                target = min(
                    (block + 1) * _BLOCK_SIZE, next(entries_after_pivot, _EXHAUSTED)
                )
            elif leading[0].entry < pivot:
                target = pivot
            else:
                score = sum(cursor.weight() for cursor in leading)
                if score >= threshold:
                    yield pivot, score
                target = pivot + 1
            for cursor in leading:
                cursor.advance(target)


class _PostingCursor:
    """Cursor over one term's posting list."""

    def __init__(self, index: InvertedIndex, term: int, start: int):
        postings = slice(*index.posting_offsets[term : term + 2].tolist())
        blocks = slice(*index.block_offsets[term : term + 2].tolist())
        self._entries = index.entries.data[postings]
        self._weights = index.weights.data[postings]
        self._blocks = index.blocks.data[blocks]
        self._maxima = index.block_maxima.data[blocks]
        self.maximum = float(index.term_maxima[term])
        self._at = 0
        self.advance(start)

    def advance(self, target: int) -> None:
        self._at = bisect_left(self._entries, target, self._at)
        self.entry = (
            self._entries[self._at] if self._at < len(self._entries) else _EXHAUSTED
        )

    def weight(self) -> float:
        return self._weights[self._at]

    def block_maximum(self, block: int) -> float:
        idx = bisect_left(self._blocks, block)
        return (
            self._maxima[idx]
            if idx < len(self._blocks) and self._blocks[idx] == block
            else 0.0
        )


def _find_pivot(cursors: list[_PostingCursor], threshold: float) -> int:
    """Sort cursors in place; return the first entry whose score upper bound reaches `threshold`."""
    cursors.sort(key=attrgetter("entry"))
    upper_bound = 0.0
    for cursor in cursors:
        upper_bound += cursor.maximum
        if upper_bound >= threshold:
            return cursor.entry
    return _EXHAUSTED

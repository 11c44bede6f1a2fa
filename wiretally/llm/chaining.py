"""Collinear chaining of seed matches between two texts, and alignment of the resulting chains.

Positions are word offsets: `start` in the text and `source_start` in its candidate source.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise
from math import inf
from typing import NamedTuple

import numpy as np

from wiretally.llm.arrays import is_run_start, argsort_rows

# Chaining penalty per word skipped in either text; a matched word scores 1.
_GAP_COST = 0.1
# Extension penalty per edit; each word consumed scores 1, so one match offsets an edit.
EDIT_COST = 2
# X-drop threshold: an extension stops once it falls this many edits below its best score.
X_DROP_EDITS = 5
# With at most this many words left, an extension bounds its remaining gain so it can stop early.
_NEAR_END = 512
# Floating-point tolerance, so alignments exactly at the identity threshold are not rejected.
EPSILON = 1e-6

# An extension that `may_extend` rejects on this many words covers at most `SHORT_EXTENSION_WORDS`.
PROBE_WORDS = 24
SHORT_EXTENSION_WORDS = PROBE_WORDS - EDIT_COST * X_DROP_EDITS // (EDIT_COST - 1) - 2


class Anchor(NamedTuple):
    """Seed matches on one diagonal; the last starts `length` words after the first."""

    start: int
    source_start: int
    length: int


class Alignment(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class _Run(NamedTuple):
    """An exact-match run, offset by `shift` in the source; `edits` is cumulative along its path."""

    start: int
    end: int
    shift: int
    edits: int


def chain_matches(
    pair_keys: Sequence[np.ndarray],
    starts: np.ndarray,
    source_starts: np.ndarray,
    max_distance: int,
    seed_words: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chain the seed matches of many text pairs, grouped by the `pair_keys` columns.

    Matches at most `max_distance` apart on one diagonal form an anchor. Returns each anchor's
    first match index and length, ordered by chain, and the chain offsets into those arrays.
    """
    diagonals = starts - source_starts
    order = argsort_rows(*pair_keys, diagonals, starts)
    is_new_pair = np.any([is_run_start(column[order]) for column in pair_keys], axis=0)
    exceeds_distance = np.diff(starts[order], prepend=0) > max_distance
    is_anchor_start = is_new_pair | is_run_start(diagonals[order]) | exceeds_distance
    first_matches = order[is_anchor_start]
    pairs = np.cumsum(is_new_pair[is_anchor_start])
    lengths = starts[order[np.roll(is_anchor_start, -1)]] - starts[first_matches]
    order = argsort_rows(pairs, starts[first_matches], source_starts[first_matches])
    first_matches = first_matches[order]
    lengths = lengths[order]

    anchors = np.column_stack(
        [starts[first_matches], source_starts[first_matches], lengths]
    )
    is_chain_start = _mark_chain_breaks(
        pairs, starts[first_matches], lengths, seed_words
    )
    offsets = np.append(np.flatnonzero(is_chain_start), len(first_matches))
    multi_anchor, order = np.flatnonzero(np.diff(offsets) > 1), np.arange(
        len(first_matches)
    )
    for first, end in zip(
        offsets[multi_anchor].tolist(), offsets[multi_anchor + 1].tolist()
    ):
        anchor_to_index = {
            Anchor(*row): i for i, row in enumerate(anchors[first:end].tolist(), first)
        }
        for chain in chain_anchors(list(anchor_to_index), seed_words):
            is_chain_start[first] = True
            order[first : first + len(chain)] = [
                anchor_to_index[anchor] for anchor in chain
            ]
            first += len(chain)
    return (
        first_matches[order],
        lengths[order],
        np.append(np.flatnonzero(is_chain_start), len(first_matches)),
    )


def _mark_chain_breaks(
    pairs: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed_words: int
) -> np.ndarray:
    """Flag the sorted anchors that follow a text gap too costly for any chain in their pair.

    Each anchor extends a chain's range by its own length plus the gap that its score can offset.
    """
    max_spans = lengths + np.ceil((lengths + seed_words) / _GAP_COST).astype(np.int64)
    pair_offsets = pairs * (starts.max(initial=0) + max_spans.sum())
    excess_gaps = pair_offsets + starts - (np.cumsum(max_spans) - max_spans)
    return excess_gaps == np.maximum.accumulate(excess_gaps)


def chain_anchors(anchors: Sequence[Anchor], seed_words: int) -> list[list[Anchor]]:
    """Partition anchors into collinear chains, highest score first, in O(n log n).

    The gap cost is a sum of one term per endpoint. The best predecessor is therefore a prefix
    maximum over the source positions of anchors that have ended, computed with a Fenwick tree.
    """
    if len(anchors) == 1:
        return [list(anchors)]
    source_ends = sorted({anchor.source_start + anchor.length for anchor in anchors})
    tree = _MaxFenwickTree(len(source_ends))
    scores = [0.0] * len(anchors)
    parents = [-1] * len(anchors)
    events = sorted(
        (anchor.start + anchor.length * is_end, is_end, index)
        for index, anchor in enumerate(anchors)
        for is_end in (False, True)
    )
    for _, is_end, index in events:
        start, source_start, length = anchors[index]
        if is_end:
            adjusted_score = scores[index] + _GAP_COST * (
                start + source_start + 2 * length
            )
            tree.offer(
                bisect_right(source_ends, source_start + length),
                (adjusted_score, index),
            )
        else:
            adjusted_score, parent = tree.best(
                bisect_right(source_ends, source_start - 1)
            )
            gain = adjusted_score - _GAP_COST * (start + source_start)
            scores[index] = length + seed_words + max(gain, 0)
            parents[index] = parent if gain > 0 else -1

    chains, visited = [], {-1}
    for index in sorted(range(len(anchors)), key=lambda i: -scores[i]):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(anchors[index])
            index = parents[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def align_chain(
    text: list[int],
    source: list[int],
    anchors: Iterable[tuple[int, int]],
    min_identity: float,
    max_gap: int,
    min_exact_run: float = inf,
) -> Iterator[Alignment]:
    """Yield the maximal alignments around the anchors that meet `min_identity`.

    Alignments start and end on matching words. Exact-match runs of at least `min_exact_run` words
    within an inexact alignment are also yielded separately.
    """
    max_edit_rate = 1 - min_identity

    def build_alignment(first: _Run, last: _Run) -> Alignment:
        source_span = first.start + first.shift, last.end + last.shift
        return Alignment(first.start, last.end, *source_span, last.edits - first.edits)

    for path in _build_alignment_paths(text, source, anchors, max_gap):
        # A span meets `min_identity` if its excess edits are no higher at its end than its start.
        excess = [run.edits - max_edit_rate * run.end for run in path]
        suffix_min = list(accumulate(excess[::-1], min))[::-1]
        last_covered = -1
        for run in path:
            last = (
                bisect_right(
                    suffix_min, run.edits - max_edit_rate * run.start + EPSILON
                )
                - 1
            )
            if last > last_covered:
                last_covered = last
                yield build_alignment(run, path[last])
                if path[last] is run:
                    continue
            if run.end - run.start >= min_exact_run:
                yield build_alignment(run, run)


def may_extend(texts: np.ndarray, sources: np.ndarray) -> np.ndarray:
    """Flag the rows where an extension could consume all `PROBE_WORDS` words of either text.

    Uses the same scoring as `_extend`, which stops one edit after crossing the X-drop threshold.
    """
    gap_cost = 2 * EDIT_COST - 1
    mismatch_cost = 2 * EDIT_COST
    sources = sources.T.copy()
    scores = np.repeat(
        -gap_cost * np.arange(PROBE_WORDS + 1, dtype=np.int8)[:, None], len(texts), 1
    )
    end_scores = scores[-1].copy()
    for word in texts.T.copy():
        diagonal_scores = (
            scores[:-1]
            + (sources == word).view(np.int8) * mismatch_cost
            + (2 - mismatch_cost)
        )
        scores -= gap_cost
        np.maximum(scores[1:], diagonal_scores, out=scores[1:])
        for prev_cell, cell in pairwise(scores):
            np.maximum(cell, prev_cell - gap_cost, out=cell)
        np.maximum(end_scores, scores[-1], out=end_scores)
    return (
        np.maximum(end_scores, scores.max(axis=0))
        >= -mismatch_cost * X_DROP_EDITS - gap_cost
    )


def _build_alignment_paths(
    text: list[int], source: list[int], anchors: Iterable[tuple[int, int]], max_gap: int
) -> Iterator[list[_Run]]:
    """Run X-drop extension both ways from each anchor, merging paths at most `max_gap` apart."""
    path: list[_Run] = []
    for start, source_start in anchors:
        path_end = path[-1].end if path else 0
        if start < path_end:
            continue
        reversed_text = text[path_end:start][::-1]
        reversed_source = source[
            max(source_start - 2 * len(reversed_text), 0) : source_start
        ][::-1]
        runs = [
            _Run(
                start - run.end,
                start - run.start,
                source_start - start - run.shift,
                -run.edits,
            )
            for run in _extend(reversed_text, reversed_source, 0, 0)
        ]
        runs += _extend(text, source, start, source_start)[::-1]
        if not runs:
            continue
        if path:
            text_gap = runs[0].start - path_end
            gap = max(text_gap, abs(text_gap + runs[0].shift - path[-1].shift))
            if gap <= max_gap:
                edit_offset = path[-1].edits + gap - runs[0].edits
                path += [run._replace(edits=edit_offset + run.edits) for run in runs]
                continue
            yield path
        path = runs
    if path:
        yield path


def _extend(
    text: list[int], source: list[int], start: int, source_start: int
) -> list[_Run]:
    """Return the runs of the best alignment from the two start positions, in reverse order.

    For each edit count, the wavefront keeps only each diagonal's furthest point and its traceback.
    """
    best_score = start + source_start
    best_trace = None
    wavefront = {source_start - start: (start, None)}
    edits = 0
    text_len = len(text)
    source_len = len(source)
    max_gain = None
    while wavefront:
        next_wavefront: dict[int, tuple[int, tuple | None]] = {}
        wavefront_score = -inf
        for shift, (run_start, trace) in wavefront.items():
            pos = run_start
            limit = text_len if text_len + shift < source_len else source_len - shift
            while pos < limit and text[pos] == source[pos + shift]:
                pos += 1
            score = 2 * pos + shift - 2 * EDIT_COST * edits
            if pos > run_start:
                trace = (run_start, pos, shift, edits), trace
                if score >= best_score:
                    best_score = score
                    best_trace = trace
                    max_gain = None
            if pos < limit and score >= best_score - 2 * EDIT_COST * X_DROP_EDITS:
                if score > wavefront_score:
                    wavefront_score = score
                for next_shift, next_pos in (
                    (shift, pos + 1),
                    (shift - 1, pos + 1),
                    (shift + 1, pos),
                ):
                    if (
                        next_shift not in next_wavefront
                        or next_wavefront[next_shift][0] < next_pos
                    ):
                        next_wavefront[next_shift] = next_pos, trace
        if next_wavefront and wavefront_score < best_score:
            max_gain = (
                _gain_upper_bound(text, source, next_wavefront)
                if max_gain is None
                else max_gain
            )
            if wavefront_score + max_gain < best_score:
                break
        wavefront, edits = next_wavefront, edits + 1
    runs = []
    while best_trace:
        run, best_trace = best_trace
        runs.append(_Run(*run))
    return runs


def _gain_upper_bound(
    text: list[int], source: list[int], wavefront: dict[int, tuple]
) -> float:
    """Return an upper bound on the score an extension can gain beyond this wavefront.

    The first word of a run only offsets the preceding edit, so any gain requires shared bigrams.
    """
    start = min([pos for pos, _ in wavefront.values()])
    source_start = min([pos + shift for shift, (pos, _) in wavefront.items()])
    if len(text) - start + len(source) - source_start > _NEAR_END:
        return inf
    source_bigrams = set(pairwise(source[source_start:]))
    return 2 * sum(map(source_bigrams.__contains__, pairwise(text[start:])))


class _MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over positions 1 to `size`."""

    def __init__(self, size: int):
        self._nodes = [(float("-inf"), -1)] * (size + 1)

    def offer(self, position: int, value: tuple[float, int]) -> None:
        while position < len(self._nodes):
            self._nodes[position] = max(self._nodes[position], value)
            position += position & -position

    def best(self, position: int) -> tuple[float, int]:
        """Return the maximum value at or before `position`."""
        prefix_max = self._nodes[0]
        while position:
            prefix_max = max(prefix_max, self._nodes[position])
            position -= position & -position
        return prefix_max

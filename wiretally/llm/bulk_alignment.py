"""Vectorized alignment of a batch of chains, equivalent to calling `align_chain` on each.

Most alignment time is spent exploring non-matching diagonals before an extension terminates. One
vectorized step evaluates these for all chains, where a Python loop would visit them one at a time.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wiretally.llm.arrays import is_run_start, lengths_to_offsets, argsort_rows
from wiretally.llm.chaining import X_DROP_EDITS, EDIT_COST, EPSILON, align_chain

# With fewer active diagonals than this, a vectorized step is slower than a Python loop.
_MAX_DIAGONALS = 32
# Words are compared in blocks that grow up to this length.
_MAX_BLOCK_WORDS = 1_024


class Sequences(NamedTuple):
    """A ragged array with one sequence per chain; chain `i` spans `offsets[i]:offsets[i + 1]`."""

    values: np.ndarray
    offsets: np.ndarray

    def of(self, chain_id: int) -> list:
        return self.values[self.offsets[chain_id] : self.offsets[chain_id + 1]].tolist()


def align_chains(
    texts: Sequences,
    sources: Sequences,
    anchors: Sequences,
    min_identity: float,
    max_gap: int,
    min_exact_run: float,
) -> np.ndarray:
    """Return rows of a chain index followed by the `Alignment` fields, ordered by chain.

    Each chain has one or more `anchors`: (start, source start) rows in ascending order. The first
    anchors are extended in one batch. Chains that this leaves unfinished fall back to `align_chain`.
    """
    first_anchors = anchors.values[anchors.offsets[:-1]]
    last_anchors = anchors.values[anchors.offsets[1:] - 1]
    runs = _extend_anchors(texts, sources, *first_anchors.T)
    chain_ids, _, ends, _, _ = runs
    is_finished = np.zeros(len(first_anchors), bool)
    is_finished[chain_ids[ends > last_anchors[chain_ids, 0]]] = True
    fallback_rows = [
        (chain_id, *alignment)
        for chain_id in np.flatnonzero(~is_finished).tolist()
        for alignment in align_chain(
            texts.of(chain_id),
            sources.of(chain_id),
            anchors.of(chain_id),
            min_identity,
            max_gap,
            min_exact_run,
        )
    ]
    batch_rows = _extract_alignments(
        runs[:, is_finished[chain_ids]], min_identity, min_exact_run
    )
    alignments = np.vstack(
        [batch_rows, np.array(fallback_rows, np.int64).reshape(-1, batch_rows.shape[1])]
    )
    return alignments[np.argsort(alignments[:, 0], kind="stable")]


def _extend_anchors(
    texts: Sequences, sources: Sequences, starts: np.ndarray, source_starts: np.ndarray
) -> np.ndarray:
    """Extend each anchor in both directions and return its exact-match runs.

    Runs are (chain, start, end, shift, edits), sorted by chain and start. A chain is omitted if
    either of its two extensions is unfinished.
    """

    def build_bidirectional_view(
        words: Sequences, positions: np.ndarray, lookback: np.ndarray
    ) -> tuple:
        values = np.concatenate([words.values, words.values[::-1]])
        windows = sliding_window_view(
            np.pad(values, (0, _MAX_BLOCK_WORDS)), _MAX_BLOCK_WORDS
        )
        forward = words.offsets[:-1] + positions
        backward = len(values) - forward
        return (
            windows,
            np.append(forward, backward),
            np.append(words.offsets[1:], backward + lookback),
        )

    (extension_ids, run_starts, run_ends, shifts, edits), unfinished = _extend_all(
        *build_bidirectional_view(texts, starts, starts),
        *build_bidirectional_view(
            sources, source_starts, np.minimum(source_starts, 2 * starts)
        ),
    )
    is_backward, chain_ids = np.divmod(extension_ids, len(starts))
    signs = 1 - 2 * is_backward
    bounds = starts[chain_ids] + np.where(
        is_backward, [-run_ends, -run_starts], [run_starts, run_ends]
    )
    shifts = (source_starts - starts)[chain_ids] + signs * shifts
    runs = np.array([chain_ids, *bounds, shifts, signs * edits])[
        :, argsort_rows(chain_ids, bounds[0])
    ]
    return runs[:, ~np.isin(runs[0], unfinished % len(starts))]


def _extend_all(
    text: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    source: np.ndarray,
    source_starts: np.ndarray,
    source_ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the runs of the best alignment from each pair of starts, and the unfinished pairs.

    Runs are (pair index, start, end, shift, edits), with positions relative to the pair's starts.
    `text` and `source` are sliding-window views with one block of words per position.
    """
    pairs, text_pos, source_pos = np.arange(len(starts)), starts, source_starts
    backpointers, best_runs = np.full((2, len(starts)), -1)
    # Offset each pair's scores above those of earlier pairs, so one running maximum works for all.
    score_offsets = lengths_to_offsets(ends - starts + source_ends - source_starts + 1)[
        :-1
    ]
    best_scores = score_offsets.copy()
    base_scores = score_offsets - starts - source_starts
    run_batches = [np.empty((6, 0), np.int64)]
    num_runs = 0
    edits = 0
    while len(pairs) >= _MAX_DIAGONALS:
        max_lengths = np.minimum(
            ends[pairs] - text_pos, source_ends[pairs] - source_pos
        )
        lengths = _common_prefix_lengths(
            text, text_pos, source, source_pos, max_lengths
        )
        text_pos, source_pos, matched = (
            text_pos + lengths,
            source_pos + lengths,
            np.flatnonzero(lengths),
        )
        new_runs = [
            field[matched]
            for field in (pairs, text_pos, source_pos, lengths, backpointers)
        ]
        run_batches.append(np.array([*new_runs, np.full(len(matched), edits)]))
        backpointers[matched] = np.arange(num_runs, num_runs + len(matched))

        scores = base_scores[pairs] + text_pos + source_pos - 2 * EDIT_COST * edits
        running_max = best_scores[pairs]
        running_max[matched] = np.maximum(running_max[matched], scores[matched])
        np.maximum.accumulate(running_max, out=running_max)
        new_best = matched[scores[matched] == running_max[matched]]
        np.maximum.at(best_scores, pairs[new_best], scores[new_best])
        np.maximum.at(best_runs, pairs[new_best], backpointers[new_best])

        active = np.flatnonzero(
            (lengths < max_lengths)
            & (scores >= running_max - 2 * EDIT_COST * X_DROP_EDITS)
        )
        parents, text_pos, source_pos = _advance_wavefront(
            pairs[active], text_pos[active], source_pos[active]
        )
        parents = active[parents]
        pairs, backpointers = pairs[parents], backpointers[parents]
        num_runs = num_runs + len(matched)
        edits = edits + 1

    runs = np.hstack(run_batches)
    is_on_path = np.zeros(num_runs, bool)
    while len(best_runs := best_runs[best_runs >= 0]):
        is_on_path[best_runs] = True
        best_runs = runs[4, best_runs]
    run_pairs, text_pos, source_pos, lengths, _, edits = runs[:, is_on_path]
    text_pos, source_pos = (
        text_pos - starts[run_pairs],
        source_pos - source_starts[run_pairs],
    )
    return (
        np.array(
            [run_pairs, text_pos - lengths, text_pos, source_pos - text_pos, edits]
        ),
        pairs,
    )


def _common_prefix_lengths(
    text: np.ndarray,
    text_pos: np.ndarray,
    source: np.ndarray,
    source_pos: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length in words at each pair of positions, up to `max_lengths`."""
    lengths = np.zeros(len(text_pos), np.int64)
    width = 16
    active = np.flatnonzero(text[:, 0][text_pos] == source[:, 0][source_pos])
    while len(active):
        num_matched = lengths[active]
        differs = (
            text[text_pos[active] + num_matched, :width]
            != source[source_pos[active] + num_matched, :width]
        )
        has_mismatch = differs.any(axis=1)
        lengths[active] = num_matched = num_matched + np.where(
            has_mismatch, differs.argmax(axis=1), width
        )
        active = active[~has_mismatch & (num_matched < max_lengths[active])]
        width = min(4 * width, _MAX_BLOCK_WORDS)
    return np.minimum(lengths, max_lengths)


def _advance_wavefront(
    pairs: np.ndarray, text_pos: np.ndarray, source_pos: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Advance by one edit; return the parent index and positions of each diagonal's furthest point.

    Diagonals are returned in the order they are first reached. Ties go to the earliest move.
    """
    shifts = source_pos - text_pos
    group_starts = np.flatnonzero(is_run_start(pairs))
    min_shifts = np.minimum.reduceat(shifts, group_starts) - 1
    offsets = lengths_to_offsets(
        np.maximum.reduceat(shifts, group_starts) + 2 - min_shifts
    )
    diagonals = shifts + np.repeat(
        offsets[:-1] - min_shifts, np.diff(group_starts, append=len(pairs))
    )

    # Each point has three moves: substitute a word (0), or skip one in the text (1) or source (2).
    moves = 4 * np.arange(len(pairs))
    no_move = 4 * len(pairs)
    earliest = np.full(offsets[-1], no_move)
    furthest = np.zeros(offsets[-1], np.int64)
    packed_keys = text_pos << 32 | 0xFFFFFFFF - moves
    for move, (shift_delta, text_delta) in enumerate([(0, 1), (-1, 1), (1, 0)]):
        next_diagonals = diagonals + shift_delta
        np.minimum.at(earliest, next_diagonals, moves + move)
        np.maximum.at(
            furthest, next_diagonals, packed_keys + ((text_delta << 32) - move)
        )
    ordered_keys = np.zeros(no_move + 1, np.int64)
    ordered_keys[earliest] = furthest
    packed_keys = ordered_keys[np.flatnonzero(ordered_keys > 0)]
    text_pos = packed_keys >> 32
    moves = ~packed_keys & 0xFFFFFFFF
    parents = moves >> 2
    return (
        parents,
        text_pos,
        text_pos + shifts[parents] + np.array([0, -1, 1])[moves & 3],
    )


def _extract_alignments(
    runs: np.ndarray, min_identity: float, min_exact_run: float
) -> np.ndarray:
    """Return each path's maximal alignments that meet `min_identity`, and its long exact runs."""
    chain_ids, starts, ends, shifts, edits = runs
    max_edit_rate = 1 - min_identity
    excess = np.append(
        edits - max_edit_rate * ends, edits - max_edit_rate * starts + EPSILON
    )
    end_ranks, start_ranks = np.unique(excess, return_inverse=True)[1].reshape(
        2, -1
    ) + chain_ids * len(excess)
    last_runs = (
        np.minimum.accumulate(end_ranks[::-1])[::-1].searchsorted(start_ranks, "right")
        - 1
    )
    is_maximal = is_run_start(np.maximum.accumulate(last_runs))
    run_ids = np.arange(len(chain_ids))
    is_long_run = (ends - starts >= min_exact_run) & ~(
        is_maximal & (last_runs == run_ids)
    )
    first, is_single_run = np.nonzero(np.column_stack([is_maximal, is_long_run]))
    last = np.where(is_single_run, first, last_runs[first])
    text_spans = starts[first], ends[last]
    source_spans = starts[first] + shifts[first], ends[last] + shifts[last]
    return np.column_stack(
        [chain_ids[first], *text_spans, *source_spans, edits[last] - edits[first]]
    )

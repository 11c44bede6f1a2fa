"""A priority queue over a fixed range of ranks, with constant-time minimum lookup."""

import numpy as np

from wiretally.llm.arrays import is_run_start

_WORD_BITS = 64


class RankQueue:
    """A bucket queue of positions keyed by rank and indexed by a hierarchical bitmap.

    A set bit at the lowest level marks a non-empty bucket; at higher levels it marks a non-zero
    word in the level below. One find-first-set per level gives the lowest rank.
    """

    def __init__(self, size: int):
        self._buckets: dict[int, bytearray] = {}
        self._levels: list[list[int]] = []
        while size > 1 or not self._levels:
            size = -(-size // _WORD_BITS)
            self._levels.append([0] * size)

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank. Positions must be below 2^31."""
        if not len(ranks):
            return
        entries = np.sort(ranks.astype(np.int64) << 32 | positions)
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = np.flatnonzero(is_run_start(ranks)).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._buckets:
                self._buckets[rank] = bytearray()
                self._mark(rank)
            self._buckets[rank] += positions[start:stop].tobytes()

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-rank bucket and return its rank and positions in ascending order."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        self._unmark(rank)
        return rank, np.sort(np.frombuffer(self._buckets.pop(rank), np.int32)).astype(
            np.int64
        )

    def _mark(self, index: int) -> None:
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] |= 1 << bit

    def _unmark(self, index: int) -> None:
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] ^= 1 << bit
            if level[index]:
                return

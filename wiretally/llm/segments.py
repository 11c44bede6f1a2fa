"""All maximal scoring segments of a sequence, in linear time (Ruzzo and Tompa, 1999)."""

from collections.abc import Iterable
from typing import NamedTuple


class Segment(NamedTuple):
    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    lower: int


def find_maximal_segments(
    hits: Iterable[tuple[int, float]], miss_score: float
) -> list[Segment]:
    """Return the top-scoring segment and, recursively, those to its left and right, in text order.

    `hits` holds the (position, score) of each positive element, sorted by position. Every other
    element scores `miss_score`, which is negative. Each candidate links to the nearest earlier
    one that starts at a lower cumulative score, so no candidate is skipped over twice.
    """
    candidates: list[_Candidate] = []
    total, end = 0.0, 0
    for position, score in hits:
        start = position
        total_before = total + miss_score * (position - end)
        total, end = total_before + score, position + 1
        lower = len(candidates) - 1
        while True:
            while lower >= 0 and candidates[lower].total_before >= total_before:
                lower = candidates[lower].lower
            if lower < 0 or candidates[lower].total_after >= total:
                break
            merged = candidates[lower]
            del candidates[lower:]
            start = merged.start
            total_before = merged.total_before
            lower = merged.lower
        candidates.append(_Candidate(start, end, total_before, total, lower))
    return [Segment(c.start, c.end, c.total_after - c.total_before) for c in candidates]

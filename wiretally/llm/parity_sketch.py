"""Parity sketches of shingle sets, and the bounds used to prune dissimilar pairs.

Each shingle hash selects one part of the sketch and flips one bit in it. Shared shingles cancel
out, so the Hamming distance of two sketches is at most the size of the sets' symmetric difference.
By the pigeonhole principle, if there are more parts than the maximum difference allowed by the
threshold, similar sets have at least one part with identical shingles.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from wiretally.llm.arrays import is_run_start, lengths_to_parent_indices, splitmix64
from wiretally.llm.words import split_words, hash_ngrams

# Extra parts beyond the required minimum let a set drop its highest-frequency join keys.
_SPARE_SHARE, _SPARE_PARTS = 0.3, 16


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text.

    A text with at least one but fewer than `width` words has a single shingle.
    """
    words = split_words(texts)
    hashes = words.hashes()
    shingles = hash_ngrams(hashes, width)
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= width:
            sorted_shingles = np.sort(shingles[start : end - width + 1])
            yield sorted_shingles[is_run_start(sorted_shingles)]
        else:
            yield hash_ngrams(hashes[start:end], max(end - start, 1))


@dataclass(frozen=True)
class SketchScheme:
    """Sketch parameters for one Jaccard threshold. Band `b` covers set sizes in `[2^b, 2^(b+1))`.

    A pair is compared in the band of its smaller set, so a set may also appear in lower bands.
    """

    threshold: Fraction

    def max_difference(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of this size and a linked set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size * (denominator - numerator) // numerator

    def bands(self, size: int) -> range:
        """Return the bands of equal or smaller sets that could link to a set of this size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return range(
            (-(-size * numerator // denominator)).bit_length() - 1, size.bit_length()
        )

    def parts(self, band: int) -> int:
        return int(self.max_difference(2 << band) * (1 + _SPARE_SHARE)) + _SPARE_PARTS

    def links(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        """Return whether pairs meet the threshold, given their intersection and summed sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return denominator * overlap >= numerator * (total_size - overlap)

    def may_link(self, distance: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        """Return whether pairs could meet the threshold, given their sketch Hamming distance."""
        return self.links((total_size - distance) // 2, total_size)

    def sketch(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return the sketch packed into 64-bit words, with one byte per part."""
        part_ids, starts = self._filled_parts(shingles, band)
        bits = np.zeros(-(-self.parts(band) // 8) * 8, np.uint8)
        bits[part_ids] = np.bitwise_xor.reduceat(1 << (shingles & 7), starts)
        return bits.view(np.uint64)

    def part_keys(self, shingles: np.ndarray, band: int) -> tuple[np.ndarray, int]:
        """Return the parts' join keys and the number of spare keys that can be dropped.

        A key is the XOR of the full hashes in a part, which avoids false matches from collisions
        in its few sketch bits. Two linked sets still share a key after each drops its spare keys,
        provided all sets drop from the end of the same global ordering. Empty parts sort last in
        that ordering and are included only as needed.
        """
        part_ids, starts = self._filled_parts(shingles, band)
        keys = np.bitwise_xor.reduceat(shingles, starts)
        num_spare = len(keys) - self.max_difference(min(len(shingles), 2 << band)) - 1
        if num_spare < 0:
            empty_parts = np.setdiff1d(
                np.arange(self.parts(band), dtype=np.uint64), part_ids
            )
            keys = np.concatenate([keys, splitmix64(empty_parts[:-num_spare] + 1)])
        return keys + band, max(num_spare, 0)

    def _filled_parts(
        self, shingles: np.ndarray, band: int
    ) -> tuple[np.ndarray, np.ndarray]:
        part_ids = (shingles >> 32) * self.parts(band) >> 32
        starts = np.flatnonzero(is_run_start(part_ids))
        return part_ids[starts], starts


def build_membership_bitsets(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one bitset per set; the popcount of two ANDed rows is the exact intersection size."""
    _, columns, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    mask = is_shared[columns]
    rows = lengths_to_parent_indices([len(s) for s in sets])[mask]
    columns = (np.cumsum(is_shared) - 1)[columns[mask]]
    bits = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bits, (rows, columns >> 6), np.uint64(1) << (columns & 63).astype(np.uint64)
    )
    return bits


def count_bits(bitsets: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitsets).sum(axis=1, dtype=np.int64)

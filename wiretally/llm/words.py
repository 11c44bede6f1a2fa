"""Tokenize batches of texts without allocating a Python object per word."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wiretally.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack_sequences,
    splitmix64,
)
from wiretally.llm.xxh3 import hash_slices

_WHITESPACE_BYTES = b" \t\n\v\f\r"
_IS_WORD_BYTE = bytes(byte not in _WHITESPACE_BYTES for byte in range(256))
_IS_TERM_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
# UTF-8 encodings of Latin-1, general and CJK punctuation: (lead byte, max second byte, length).
_MULTIBYTE_PUNCTUATION = ((0xC2, 0xBF, 2), (0xE2, 0x81, 3), (0xE3, 0x80, 3))


@dataclass(frozen=True)
class TokenizedTexts:
    """Tokens of a batch of texts; text `i` spans the tokens `offsets[i]:offsets[i + 1]`.

    `ids` index into `vocabulary`. `starts` and `ends` are byte offsets within each token's text.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return lengths_to_parent_indices(self.counts())

    def vocabulary_hashes(self) -> np.ndarray:
        token_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, token_bytes), np.uint64, len(token_bytes)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token that is stable across batches."""
        return self.vocabulary_hashes()[self.ids]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace and lowercase ASCII letters. Null texts produce no tokens."""
    data, text_offsets = _concat_lowercased(texts)
    return _cut(data, text_offsets, np.frombuffer(data.translate(_IS_WORD_BYTE), bool))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and offsets of `split_words` without building a vocabulary."""
    data, text_offsets = _concat_lowercased(texts)
    starts, ends = _token_boundaries(np.frombuffer(data.translate(_IS_WORD_BYTE), bool))
    return hash_slices(data, starts, ends), np.searchsorted(starts, text_offsets)


def word_starts(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each word in a single text."""
    token_mask = np.frombuffer((b" " + text).translate(_IS_WORD_BYTE), bool)
    return np.flatnonzero(token_mask[1:] > token_mask[:-1])


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Split on whitespace and punctuation, and apply Unicode lowercasing."""
    data, text_offsets = _concat_lowercased(texts)
    byte_values = np.frombuffer(data, np.uint8)
    token_mask = np.frombuffer(data.translate(_IS_TERM_BYTE), bool).copy()
    for lead_byte, max_second_byte, length in _MULTIBYTE_PUNCTUATION:
        idx = np.flatnonzero(byte_values == lead_byte)
        token_mask[
            idx[byte_values[idx + 1] <= max_second_byte, None] + np.arange(length)
        ] = False
    tokens = _cut(data, text_offsets, token_mask)
    lowered = pc.utf8_lower(tokens.vocabulary).dictionary_encode()
    return replace(
        tokens,
        vocabulary=lowered.dictionary,
        ids=lowered.indices.to_numpy()[tokens.ids],
    )


def lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is missing."""
    return pc.index_in(values, value_set.cast(values.type)).fill_null(-1).to_numpy()


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of each n-gram of `width` words, indexed by its start position."""
    num_ngrams = max(len(hashes) - width + 1, 0)
    combined = np.zeros(num_ngrams, np.uint64)
    for shift in range(width):
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += hashes[shift : shift + num_ngrams]
    return splitmix64(combined)


def _concat_lowercased(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return one buffer of ASCII-lowercased, space-terminated texts, and their byte offsets."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return b" ".join([*encoded, b""]).lower(), lengths_to_offsets(
        [len(text) + 1 for text in encoded]
    )


def _token_boundaries(token_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(token_mask, prepend=False))
    return boundaries[::2], boundaries[1::2]


def _cut(
    data: bytes, text_offsets: np.ndarray, token_mask: np.ndarray
) -> TokenizedTexts:
    starts, ends = _token_boundaries(token_mask)
    token_bytes = pack_sequences(
        np.frombuffer(data, np.uint8)[token_mask], lengths_to_offsets(ends - starts)
    )
    encoded = token_bytes.view(pa.large_string()).dictionary_encode()
    offsets = np.searchsorted(starts, text_offsets)
    text_starts = np.repeat(text_offsets[:-1], np.diff(offsets))
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets,
        starts - text_starts,
        ends - text_starts,
    )

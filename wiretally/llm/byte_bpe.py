"""Byte-level BPE encoding and decoding using the ranks from a `.tiktoken` file.

The distinct pre-tokens of a batch are concatenated into one linked list of tokens. Adjacent pairs
are bucketed by merge rank, and the lowest-ranked bucket is merged in one step. Runtime is nearly
linear in the input bytes, even for a multi-megabyte pre-token, and no shuffle is needed.
"""

import base64
import hashlib
import os
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame

from wiretally.llm.arrays import to_list_array, lengths_to_offsets, pack_sequences
from wiretally.llm.batches import Columns, map_column, map_texts
from wiretally.llm.corpus import select_id_and_text
from wiretally.llm.rank_queue import RankQueue

# The published pre-tokenization regex for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Larger chunks deduplicate more pre-tokens and bucket visits, but use 25x their size in memory.
_CHUNK_BYTES = 6 << 20
# Non-ASCII whitespace starts with one of four lead bytes in UTF-8.
_IS_VISIBLE_LEAD_BYTE = bytes(
    byte > 32 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)
)


class ByteBpe:
    """A byte-level BPE tokenizer in which a token's id is also its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        # Sentinel for pre-token boundaries and for the rank of a pair that cannot merge.
        self._none = max(ranks.values()) + 1
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._spellings = pa.array(map(id_to_token.get, range(self._none)), pa.binary())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        sentinel_merge = (np.iinfo(np.int64).max, self._none)
        self._pairs, self._pair_ranks = np.array(
            [*sorted(merges), sentinel_merge]
        ).T.copy()

    @classmethod
    def load(cls, path: str | None = None) -> "ByteBpe":
        """Load a rank file, defaulting to the 50k vocabulary in `TOKENIZER_DIR`."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        with open(path, "rb") as rank_file:
            entries = filter(None, map(bytes.split, rank_file))
            return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Encode texts as token ids, processing each distinct chunk and pre-token only once."""
        chunks, text_offsets = _split_into_chunks(texts)
        pre_tokenize = regex.compile(SPLIT_PATTERN).findall
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
        split_chunks = pa.array(
            map(pre_tokenize, distinct_chunks), pa.list_(pa.string())
        )
        pre_tokens = split_chunks.values.dictionary_encode()
        encoded = self._encode_pre_tokens(pre_tokens.dictionary.cast(pa.binary()))
        encoded = _concatenate(
            encoded.take(pre_tokens.indices), split_chunks.offsets.to_numpy()
        )
        return _concatenate(encoded.take(chunks.indices), text_offsets)

    def decode_batch(self, ids: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        flat_ids = ids.flatten()
        in_range = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, self._none))
        token_bytes = self._spellings.take(pc.if_else(in_range, flat_ids, None))
        return pc.binary_join(
            to_list_array(token_bytes, lengths_to_offsets(lengths)), b""
        )

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode pre-tokens; one in the vocabulary maps to its id even if no merges produce it."""
        vocab_ids = pc.index_in(pre_tokens, self._spellings)
        merged = self._merge(pre_tokens.to_numpy(zero_copy_only=False))
        candidates = pa.concat_arrays(
            [
                merged,
                to_list_array(vocab_ids.fill_null(0), np.arange(len(vocab_ids) + 1)),
            ]
        )
        return candidates.take(
            np.arange(len(vocab_ids)) + len(vocab_ids) * np.array(vocab_ids.is_valid())
        )

    def _rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pair_keys = np.int64(left) << 32 | right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._pair_ranks[indices], self._none
        )

    def _merge(self, pre_tokens: Sequence[bytes]) -> pa.Array:
        """Return the ids of each pre-token, applying merges lowest rank first, left to right."""
        sentinel = self._none
        boundaries = lengths_to_offsets(
            [len(pre_token) + 1 for pre_token in pre_tokens]
        )
        tokens = self._byte_ids[
            np.frombuffer(b" ".join([b"", *pre_tokens]) + b" ", np.uint8)
        ]
        tokens[boundaries] = sentinel
        indices = np.arange(len(tokens), dtype=np.int32)
        prev_pos, next_pos = indices - 1, indices + 1
        pending_ranks = np.full(len(tokens), sentinel, np.int32)
        queue = RankQueue(sentinel)

        def enqueue(ranks: np.ndarray, positions: np.ndarray) -> None:
            pending_ranks[positions] = ranks
            mergeable = ranks != sentinel
            queue.push(ranks[mergeable], positions[mergeable])

        enqueue(self._rank_of(tokens[:-1], tokens[1:]), indices[:-1])
        while queue:
            rank, candidates = queue.pop()
            candidates = candidates[pending_ranks[candidates] == rank]
            if not len(candidates):
                continue
            merge_pos = _drop_overlapping_pairs(candidates, next_pos)
            left_pos = prev_pos[merge_pos]
            right_pos = next_pos[next_pos[merge_pos]]
            left_tokens = tokens[left_pos]
            adjacent = np.flatnonzero(right_pos[:-1] == merge_pos[1:])
            left_pos[adjacent + 1], left_tokens[adjacent + 1] = (
                merge_pos[adjacent],
                rank,
            )
            left_ranks = self._rank_of(left_tokens, rank)
            right_ranks = self._rank_of(rank, tokens[right_pos])

            # A new pair with a lower rank must merge before the rest of this bucket. This never
            # happens with vocabularies produced by BPE training, but can with edited ones.
            preempting = np.flatnonzero(np.minimum(left_ranks, right_ranks) < rank)
            to_apply = slice(preempting[0] + 1 if len(preempting) else None)
            merge_pos, right_pos, removed_pos = (
                merge_pos[to_apply],
                right_pos[to_apply],
                next_pos[merge_pos[to_apply]],
            )
            if len(preempting):
                deferred = candidates[candidates > removed_pos[-1]]
                enqueue(pending_ranks[deferred], deferred)

            tokens[merge_pos], tokens[removed_pos], pending_ranks[removed_pos] = (
                rank,
                sentinel,
                sentinel,
            )
            next_pos[merge_pos], prev_pos[right_pos] = right_pos, merge_pos
            enqueue(right_ranks[to_apply], merge_pos)
            enqueue(left_ranks[to_apply], left_pos[to_apply])

        remaining = np.flatnonzero(tokens != sentinel)
        return to_list_array(tokens[remaining], remaining.searchsorted(boundaries))


def encode(text: Column, tokenizer: ByteBpe) -> Column:
    """Encode the full text as token ids; null or empty text yields an empty array.

    Special tokens are not recognized and are encoded as ordinary text. Rows are encoded
    independently, so duplicate rows, extra columns and empty input need no special handling.
    """
    return map_column(text, tokenizer.encode_batch, "array<int>", _CHUNK_BYTES)


def decode(ids: Column, tokenizer: ByteBpe) -> Column:
    """Decode token ids to bytes: empty for a null array, null if any id is unknown."""
    return map_column(ids, tokenizer.decode_batch, "binary")


def compute_round_trips(
    docs: DataFrame, tokenizer: ByteBpe, with_ids: bool = False
) -> DataFrame:
    """Encode and decode every row; return `doc_id`, `n_tokens` and SHA-256 digests of both forms.

    Ids are hashed as little-endian 32-bit integers; `with_ids` also returns them as
    `token_ids`. Null text is treated as empty.
    """

    def compute_digests(batch: pa.RecordBatch) -> Columns:
        ids = tokenizer.encode_batch(batch["text"])
        ids_per_doc = np.split(
            ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()[1:-1]
        )
        decoded = tokenizer.decode_batch(ids).to_pylist()
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": [len(token_ids) for token_ids in ids_per_doc],
            "ids_sha256": [
                hashlib.sha256(token_ids).hexdigest() for token_ids in ids_per_doc
            ],
            "decoded_sha256": [hashlib.sha256(text).hexdigest() for text in decoded],
            "token_ids": ids,
        }

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += ", token_ids array<int>" if with_ids else ""
    return map_texts(select_id_and_text(docs), compute_digests, schema, _CHUNK_BYTES)


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each space followed by a visible character, always a pre-token boundary.

    Returns the dictionary-encoded chunks and the offset of each text's first chunk.
    """
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = b"".join(encoded)
    text_offsets = lengths_to_offsets([len(text) for text in encoded])
    byte_values = np.frombuffer(data, np.uint8)
    is_visible = np.frombuffer(data.translate(_IS_VISIBLE_LEAD_BYTE), bool)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (byte_values[:-1] == ord(" ")) & is_visible[1:]
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = pack_sequences(byte_values, chunk_offsets).view(pa.large_string())
    return chunks.dictionary_encode(), chunk_offsets.searchsorted(text_offsets)


def _concatenate(lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the lists between each pair of consecutive offsets."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[offsets])


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep the first, third, etc. pair in each run of overlapping pairs, such as in `aaaa`."""
    overlaps = next_pos[positions[:-1]] == positions[1:]
    if not overlaps.any():
        return positions
    index = np.arange(len(positions))
    run_start = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, index))
    return positions[(index - run_start) % 2 == 0]

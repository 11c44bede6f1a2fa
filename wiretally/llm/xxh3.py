"""Vectorized 64-bit XXH3 for short strings, where per-call overhead exceeds the hashing cost."""

import numpy as np
import xxhash

# Prefix of the default secret from the XXH3 specification.
_SECRET = np.frombuffer(
    bytes.fromhex(
        "b8fe6c3923a44bbe 7c01812cf721ad1c ded46de9839097db 7240a4a4b7b3671f"
        "cb79e64eccc0e578 825ad07dccff7221 b8084674f743248e"
    ),
    "<u8",
)
_LOW_32_MASK = 0xFFFFFFFF


def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return `xxhash.xxh3_64_intdigest(data[start:end])` for each start and end."""
    hashes = np.empty(len(starts), np.uint64)
    lengths = ends - starts
    for min_len, max_len, hash_fn in (
        (1, 3, _hash_up_to_3_bytes),
        (4, 8, _hash_up_to_8_bytes),
        (9, 16, _hash_up_to_16_bytes),
    ):
        idx = np.flatnonzero((lengths >= min_len) & (lengths <= max_len))
        hashes[idx] = hash_fn(data, starts[idx], lengths[idx])
    idx = np.flatnonzero((lengths == 0) | (lengths > 16))
    fallback_slices = (
        data[start:end] for start, end in zip(starts[idx].tolist(), ends[idx].tolist())
    )
    hashes[idx] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, fallback_slices), np.uint64, len(idx)
    )
    return hashes


def _read_uints(data: bytes, offsets: np.ndarray, width: int) -> np.ndarray:
    values = np.ndarray(max(len(data) - width + 1, 0), f"<u{width}", data, strides=1)
    return values[offsets].astype(np.uint64, copy=False)


def _hash_up_to_3_bytes(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    first, middle, last = (
        _read_uints(data, starts + offset, 1)
        for offset in (0, lengths >> 1, lengths - 1)
    )
    state = middle << 24 | first << 16 | lengths.view(np.uint64) << 8 | last
    state ^= (_SECRET[0] ^ _SECRET[0] >> 32) & _LOW_32_MASK
    state *= 0xC2B2AE3D27D4EB4F
    state = (state ^ state >> 29) * 0x165667B19E3779F9
    return state ^ state >> 32


def _hash_up_to_8_bytes(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    state = _read_uints(data, starts, 4) << 32 | _read_uints(
        data, starts + lengths - 4, 4
    )
    state ^= _SECRET[1] ^ _SECRET[2]
    state ^= (state << 49 | state >> 15) ^ (state << 24 | state >> 40)
    state *= 0x9FB21C651E98DF25
    state ^= (state >> 35) + lengths.view(np.uint64)
    state *= 0x9FB21C651E98DF25
    return state ^ state >> 28


def _hash_up_to_16_bytes(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    head = _read_uints(data, starts, 8) ^ (_SECRET[3] ^ _SECRET[4])
    tail = _read_uints(data, starts + lengths - 8, 8) ^ (_SECRET[5] ^ _SECRET[6])
    folded = head * tail ^ _multiply_high_64(head, tail)
    state = lengths.view(np.uint64) + head.byteswap() + tail + folded
    state = (state ^ state >> 37) * 0x165667919E3779F9
    return state ^ state >> 32


def _multiply_high_64(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the upper 64 bits of 128-bit products."""
    (left_lo, left_hi), (right_lo, right_hi) = (
        (x & _LOW_32_MASK, x >> 32) for x in (left, right)
    )
    cross = left_hi * right_lo + (left_lo * right_lo >> 32)
    return (
        left_hi * right_hi
        + (cross >> 32)
        + (left_lo * right_hi + (cross & _LOW_32_MASK) >> 32)
    )

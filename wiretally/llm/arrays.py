"""NumPy helpers for many short sequences that lie end to end in one array."""

from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return where each sequence starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return for every element the number of its sequence."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return `start, start + 1, ...` for each start and length, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Mark the first value and those that differ from the one before."""
    marks = np.ones(len(values), bool)
    marks[1:] = values[1:] != values[:-1]
    return marks


def count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the different pairs of numbers below 2^31 in ascending order, and their counts."""
    pairs = np.sort(left.astype(np.int64) << 32 | right)
    firsts = np.flatnonzero(is_run_start(pairs))
    return (
        pairs[firsts] >> 32,
        pairs[firsts] & 0xFFFFFFFF,
        np.diff(firsts, append=len(pairs)),
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit numbers one to one, with the constants of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def xxhash64(values: np.ndarray) -> np.ndarray:
    """Hash signed 64-bit numbers as the column function of this name does."""

    def rotated(numbers: np.ndarray, bits: int) -> np.ndarray:
        return numbers << bits | numbers >> 64 - bits

    first = 0x9E3779B185EBCA87
    second = 0xC2B2AE3D27D4EB4F
    third = 0x165667B19E3779F9
    state = rotated(values.view(np.uint64) * second, 31) * first ^ 0x27D4EB2F165667F7
    state = rotated(state, 27) * first + 0x85EBCA77C2B2AE63
    state = (state ^ state >> 33) * second
    state = (state ^ state >> 29) * third
    return (state ^ state >> 32).view(np.int64)


def pack_sequences(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the bytes of each sequence as one binary value; `np.frombuffer` reads it back."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_sequences(sequences: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Return the values of `packed` sequences end to end, and the length of each sequence."""
    values = np.frombuffer(b"".join(sequences.to_numpy(zero_copy_only=False)), dtype)
    return values, pc.binary_length(sequences).to_numpy() // values.itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Return each sequence as one list value."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_tuples(lists: pa.Array) -> list[list[tuple]]:
    """Return lists of structs of numbers many times sooner than `to_pylist`; null is empty."""
    fields = lists.flatten().flatten()
    rows = zip(
        *(
            own.to_pylist() if own.null_count else own.to_numpy().tolist()
            for own in fields
        )
    )
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return [list(islice(rows, length)) for length in lengths.tolist()]


def argsort_rows(*columns: np.ndarray) -> np.ndarray:
    """Return the order that sorts rows of 64-bit integers; equal rows come in any order.

    The columns are merged into one number, which sorts several times faster than by `np.lexsort`.
    """

    def bits(values: np.ndarray) -> int:
        return int(values.max()).bit_length()

    def ranks(values: np.ndarray) -> np.ndarray:
        return np.unique(values, return_inverse=True)[1].view(np.uint64)

    merged = np.zeros(len(columns[0]), np.uint64)
    for column in columns if len(merged) else ():
        values = (column - column.min()).view(np.uint64)
        if bits(merged) + bits(values) > 64:
            merged = ranks(merged)
        if bits(merged) + bits(values) > 64:
            values = ranks(values)
        merged = merged << bits(values) | values
    return np.argsort(merged)

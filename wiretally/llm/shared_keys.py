"""Find hashes shared by multiple documents when nearly all hashes are unique.

One Spark row per hash would cost many times the hash's eight bytes. Hashes are therefore shuffled
in packed arrays, one per hash range, and only the shared ones are expanded into rows.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wiretally.llm.arrays import is_run_start, pack_sequences, splitmix64
from wiretally.llm.batches import Columns, map_texts

Entries = tuple[np.ndarray, np.ndarray, np.ndarray]

# A worker loads one range at a time, so it holds only a fraction of a shuffle partition.
_RANGES_PER_PARTITION = 8
_MARKER_TAG = -1


def find_shared_keys(
    docs: DataFrame, extract: Callable[[pa.RecordBatch], Entries]
) -> DataFrame:
    """Return the `key`, `owner` and `tag` of every entry whose key has two or more owners.

    `extract` returns these as three 64-bit arrays for a batch of `docs`; tags must be non-negative.
    Returned keys are rehashed, because minima and XORs of hashes would skew the ranges.

    A hot key is already shared within a batch. Its entries are then partitioned by owner and
    batch, and only a marker is sent to the key's range, so no single task receives them all.
    A retried task must see the same batches, which holds when `docs` is read from files.
    """
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = _RANGES_PER_PARTITION * num_partitions

    def partition_entries(batch: pa.RecordBatch) -> Columns:
        keys, owners, tags = extract(batch)
        entries, is_shared = _sort_and_mark_shared(
            np.stack([splitmix64(keys).view(np.int64), owners, tags])
        )
        shared = entries[:, is_shared]
        markers = shared[:, np.unique(shared[0], return_index=True)[1]]
        markers[2] = _MARKER_TAG
        unresolved = np.hstack([entries[:, ~is_shared], markers])
        range_ids = (unresolved[0].view(np.uint64) >> 32) * num_ranges >> 32
        owner_buckets = (
            splitmix64((shared[1] + owners.sum()).view(np.uint64)) % num_partitions
        )
        targets = np.concatenate(
            [range_ids.view(np.int64), -1 - owner_buckets.view(np.int64)]
        )
        order = np.argsort(targets, kind="stable")
        run_starts = np.flatnonzero(is_run_start(targets[order]))
        offsets = np.append(run_starts, len(order))
        columns = (
            pack_sequences(column[order], offsets)
            for column in np.hstack([unresolved, shared])
        )
        return {
            "range": targets[order[run_starts]],
            **dict(zip(("key", "owner", "tag"), columns)),
        }

    def filter_shared(group: pa.Table) -> pa.Table:
        names = ["key", "owner", "tag"]
        entries = np.stack(
            [np.frombuffer(b"".join(group[n].to_pylist()), np.int64) for n in names]
        )
        if group["range"][0].as_py() >= 0:
            entries, is_shared = _sort_and_mark_shared(entries)
            entries = entries[:, is_shared & (entries[2] != _MARKER_TAG)]
        return pa.table(list(entries), names)

    packed_df = map_texts(
        docs, partition_entries, "range long, key binary, owner binary, tag binary"
    )
    return packed_df.groupBy("range").applyInArrow(
        filter_shared, "key long, owner long, tag long"
    )


def _sort_and_mark_shared(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort entries by key and flag those whose key has a marker or multiple owners."""
    entries = entries.take(np.argsort(entries[0]), axis=1)
    keys, owners, tags = entries
    is_first = is_run_start(keys)
    run_ids = np.cumsum(is_first) - 1
    is_shared = np.zeros(len(keys), bool)
    is_shared[run_ids[(is_run_start(owners) & ~is_first) | (tags == _MARKER_TAG)]] = (
        True
    )
    return entries, is_shared[run_ids]

"""Match seed occurrences to earlier documents that contain the same seed.

Each occurrence is matched to up to two documents with a lower id. Matching only the first
document is not enough: if it contained half a passage, the full copies would never be compared.
Each document is paired with the first and the previous document in its salt bucket, and the
bucket leaders (the first document of each bucket) are paired with each other in the same way.

There can be one seed per word, each several times the size of the word. Seeds are therefore
shuffled in packed bundles, one subset of the keys per pass, and only the matches are stored.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wiretally.llm.arrays import (
    is_run_start,
    argsort_rows,
    concat_ranges,
    splitmix64,
    xxhash64,
)
from wiretally.llm.batches import Columns, map_texts, chunk_text_batches
from wiretally.llm.records import INT64_BOUNDS, BUNDLE_SCHEMA, Bounds, RecordLayout
from wiretally.llm.shared_keys import Entries
from wiretally.llm.steps import checkpoint_step
from wiretally.operators.combining import union_all

# Number of salt buckets that the documents sharing a seed are hashed into.
_NUM_SALT_BUCKETS = 4_096
# Chunk size for seed extraction, chosen to fit in the CPU cache.
_CHUNK_BYTES = 1 << 17
# Approximate number of seeds or matches a worker holds in memory at once.
_MAX_BUFFERED_RECORDS = 1 << 19
# Expected number of sample hits for a key right at the hot-key threshold.
_HOT_KEY_SAMPLE_HITS = 32


@dataclass(frozen=True)
class Seeds:
    """About `count` seeds; `extract` returns their keys, owners and tags for a batch of `rows`.

    Batches are sized by the `text` column. A tag identifies a position within its owner.
    """

    rows: DataFrame
    extract: Callable[[pa.RecordBatch], Entries]
    count: int
    owners: Bounds
    tags: Bounds


@dataclass(frozen=True)
class Matches:
    """Materialized (owner, tag, source owner, source tag) records, with one target per owner."""

    tables: list[DataFrame]
    layout: RecordLayout

    def map_owners(self, kernel: Callable[..., Columns], schema: str) -> DataFrame:
        """Apply `kernel` to the four fields of all matches in each bucket of owners."""
        layout = self.layout

        def apply_kernel(bundles: pa.Table) -> pa.Table:
            return pa.table(kernel(*layout.columns(bundles)))

        bundles = union_all(self.tables).filter(col("target") >= 0)
        return bundles.groupBy("target").applyInArrow(apply_kernel, schema)


def match_seeds(
    seeds: Seeds, turns: int, room: int, with_firsts: bool = False
) -> Matches:
    """Match all seeds, using enough passes that each shuffles about `room` bytes.

    A repeated seed cycles through its first `turns` source positions, so repetitive text chains.
    `with_firsts` adds a self-match for the first owner of a shared seed, so every owner appears.
    """
    entry_layout = RecordLayout([INT64_BOUNDS, seeds.owners, seeds.tags])
    match_layout = RecordLayout([seeds.owners, seeds.tags] * 2)
    num_partitions = int(
        seeds.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_passes = max(math.ceil(seeds.count * entry_layout.size / room), 1)
    num_key_buckets = max(
        math.ceil(seeds.count / num_passes / _MAX_BUFFERED_RECORDS), num_partitions
    )
    num_owner_buckets = max(
        math.ceil(seeds.count / _MAX_BUFFERED_RECORDS), num_partitions
    )
    extract = seeds.extract
    hot_keys = _estimate_hot_keys(seeds, 2 * num_passes * num_key_buckets)

    def partition_seeds(
        batches: Iterator[pa.RecordBatch], pass_index: int
    ) -> Iterator[pa.RecordBatch]:
        def extract_for_pass(chunk: pa.RecordBatch) -> Entries:
            keys, owners, tags = extract(chunk)
            indices = np.flatnonzero(
                (keys & 0xFFFFFFFF) * num_passes >> 32 == pass_index
            )
            return keys[indices].view(np.int64), owners[indices], tags[indices]

        for keys, owners, tags in _coalesce_entries(
            map(extract_for_pass, chunk_text_batches(batches, _CHUNK_BYTES))
        ):
            salted_keys = keys.copy()
            is_hot = _is_in(keys, hot_keys)
            salted_keys[is_hot] += xxhash64(owners[is_hot]) % _NUM_SALT_BUCKETS
            yield from entry_layout.bundle(
                _hash_bucket(salted_keys, num_key_buckets), keys, owners, tags
            ).to_batches()

    def match_bundles(bundles: DataFrame, deferred_keys: np.ndarray) -> DataFrame:
        """Checkpoint the matches, plus the leaders of `deferred_keys` under negative targets."""

        def match_group(group: pa.Table) -> pa.Table:
            keys, owners, tags = _filter_repeated_seeds(*entry_layout.columns(group))
            seed_idx, source_idx, deferred_idx = _pair_seeds(
                keys, owners, deferred_keys, turns, with_firsts
            )
            matches = (
                owners[seed_idx],
                tags[seed_idx],
                owners[source_idx],
                tags[source_idx],
            )
            deferred = keys[deferred_idx], owners[deferred_idx], tags[deferred_idx]
            return pa.concat_tables(
                [
                    match_layout.bundle(
                        _hash_bucket(owners[seed_idx], num_owner_buckets), *matches
                    ),
                    entry_layout.bundle(
                        -1 - _hash_bucket(keys[deferred_idx], num_key_buckets),
                        *deferred,
                    ),
                ]
            )

        return checkpoint_step(
            bundles.groupBy("target").applyInArrow(match_group, BUNDLE_SCHEMA)
        )

    def run_pass(pass_index: int) -> DataFrame:
        return match_bundles(
            seeds.rows.mapInArrow(
                lambda batches: partition_seeds(batches, pass_index), BUNDLE_SCHEMA
            ),
            hot_keys,
        )

    tables = [run_pass(pass_index) for pass_index in range(num_passes)]
    if len(hot_keys):
        tables.append(
            match_bundles(union_all(tables).filter(col("target") < 0), hot_keys[:0])
        )
    return Matches(tables, match_layout)


def _estimate_hot_keys(seeds: Seeds, inverse_frequency: int) -> np.ndarray:
    """Return the keys to salt: those with at least about 1 / `inverse_frequency` of all seeds.

    The estimate uses a systematic sample. It affects only partitioning, not the matches.
    """
    extract = seeds.extract
    step = max(seeds.count // (inverse_frequency * _HOT_KEY_SAMPLE_HITS), 1)

    def sample_keys(chunk: pa.RecordBatch) -> Columns:
        keys, owners, _ = extract(chunk)
        offset = int(splitmix64(owners[:1].view(np.uint64)).sum()) % step
        return {"key": keys[offset::step].astype(np.int64)}

    counts = (
        map_texts(seeds.rows, sample_keys, "key long", _CHUNK_BYTES)
        .groupBy("key")
        .count()
    )
    hot_key_rows = counts.filter(col("count") >= _HOT_KEY_SAMPLE_HITS).collect()
    return np.array([row.key for row in hot_key_rows], np.int64)


def _is_in(keys: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(keys, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _hash_bucket(values: np.ndarray, num_buckets: int) -> np.ndarray:
    return ((splitmix64(values.view(np.uint64)) >> 32) * num_buckets >> 32).view(
        np.int64
    )


def _coalesce_entries(chunks: Iterator[Entries]) -> Iterator[Entries]:
    """Concatenate small chunks to avoid producing tiny bundles."""
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += len(chunk[0])
        if count >= _MAX_BUFFERED_RECORDS:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, count = [], 0
    if count:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _filter_repeated_seeds(
    keys: np.ndarray, owners: np.ndarray, tags: np.ndarray
) -> Entries:
    """Return the seeds whose key occurs more than once, sorted by key, owner and tag."""
    order = np.argsort(keys)
    is_first = is_run_start(keys[order])
    repeats = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
    indices = order[repeats]
    indices = indices[
        argsort_rows(np.cumsum(is_first[repeats]), owners[indices], tags[indices])
    ]
    return keys[indices], owners[indices], tags[indices]


def _pair_seeds(
    keys: np.ndarray,
    owners: np.ndarray,
    deferred_keys: np.ndarray,
    turns: int,
    with_firsts: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair sorted seeds; return the indices of matched seeds, their sources and deferred seeds.

    A seed is deferred if its owner leads a salt bucket for one of the `deferred_keys`.
    """
    starts = np.flatnonzero(is_run_start(keys) | is_run_start(owners))
    sizes = np.diff(starts, append=len(keys))
    keys = keys[starts]
    run_ids = np.arange(len(starts))
    buckets = (
        np.cumsum(is_run_start(keys)) * _NUM_SALT_BUCKETS
        + xxhash64(owners[starts]) % _NUM_SALT_BUCKETS
    )
    by_bucket = argsort_rows(buckets, run_ids)
    leaders = np.sort(by_bucket[is_run_start(buckets[by_bucket])])
    is_deferred = _is_in(keys[leaders], deferred_keys)
    deferred = leaders[is_deferred]
    leaders = leaders[~is_deferred]
    pairs = np.hstack(
        [
            _pair_with_earlier_members(by_bucket, buckets[by_bucket]),
            _pair_with_earlier_members(leaders, keys[leaders]),
        ]
    )
    if with_firsts:
        is_first = np.zeros(len(starts), bool)
        is_first[pairs[1]], is_first[pairs[0]] = True, False
        pairs = np.hstack([pairs, [run_ids[is_first]] * 2])
    seed_runs, source_runs = np.repeat(pairs, sizes[pairs[0]], axis=1)
    seed_idx = concat_ranges(starts[pairs[0]], sizes[pairs[0]])
    source_idx = starts[source_runs] + (seed_idx - starts[seed_runs]) % np.minimum(
        sizes[source_runs], turns
    )
    return seed_idx, source_idx, concat_ranges(starts[deferred], sizes[deferred])


def _pair_with_earlier_members(members: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return a 2 x N array pairing each member with the previous and the first in its group."""
    is_first = is_run_start(groups)
    idx = np.flatnonzero(~is_first)
    first_idx = np.flatnonzero(is_first)[np.cumsum(is_first)[idx] - 1]
    is_distinct = first_idx != idx - 1
    return members[
        np.hstack([[idx, idx - 1], [idx[is_distinct], first_idx[is_distinct]]])
    ]

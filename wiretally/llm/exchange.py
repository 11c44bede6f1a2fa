"""Exchange clustering of words into the classes of a bigram model (Brown et al., 1992).

Each word is reassigned to the class that maximizes the class bigram likelihood. As in Uszkoreit
and Brants (2008), bigram counts are sharded by word and stay on the executors, each shard
reassigns its own words, and only a subset of words may move per step. Only the assignments and
class bigram counts are collected between steps. Words are integer IDs, most frequent first.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from wiretally.llm.arrays import count_pairs, is_run_start, pack_sequences
from wiretally.llm.batches import Columns, Record, map_groups, map_texts
from wiretally.llm.steps import checkpoint_step

_SHARDS = 64
# Pre-aggregate counts in groups of this many scan tasks so no shard reads every task's output.
_TASKS_PER_LANE = 256

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Clustering:
    """Word-to-class assignments (`classes`) and the class bigram count matrix (`pairs`)."""

    classes: np.ndarray
    pairs: np.ndarray

    def likelihood(self) -> float:
        """Return the class-dependent part of the corpus log-likelihood."""
        return float(
            _xlogx(self.pairs).sum() - 2 * _xlogx(self.pairs.sum(axis=1)).sum()
        )


def count_bigrams(
    docs: DataFrame, extract_bigrams: Callable[[pa.RecordBatch], Pairs], vocab_size: int
) -> DataFrame:
    """Count the pairs from `extract_bigrams`, storing each count in the shards of both words.

    A shard is a sparse matrix with one row per word in the shard. The first `vocab_size` columns
    count the word's successors and the rest its predecessors. `cells` holds flat matrix indices.
    """
    n_cols = 2 * vocab_size
    shard_size = -(-vocab_size // _SHARDS) * n_cols
    if shard_size >= 1 << 31:
        raise ValueError("Too many words for the shards")

    def locate_cells(word_ids: np.ndarray, columns: np.ndarray) -> Pairs:
        return word_ids % _SHARDS, word_ids // _SHARDS * n_cols + columns

    def count_batch(batch: pa.RecordBatch) -> Columns:
        return _pack_by_shard(*count_pairs(*locate_cells(*extract_bigrams(batch))))

    def sum_counts(
        records: Iterator[Record],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        totals = np.zeros(shard_size, np.int64)
        for record in records:
            cells, counts = _unpack(record)
            totals[cells] += counts
        cells = np.flatnonzero(totals)
        return np.full(len(cells), record["shard"]), cells, totals[cells]

    def emit_with_transpose(records: Iterator[Record]) -> Iterator[Record]:
        shards, cells, counts = sum_counts(records)
        yield from pa.table(_pack_by_shard(shards, cells, counts)).to_pylist()
        shards, cells = locate_cells(
            cells % n_cols, vocab_size + cells // n_cols * _SHARDS + shards
        )
        order = np.argsort(shards.astype(np.int16), kind="stable")
        yield from pa.table(
            _pack_by_shard(shards[order], cells[order], counts[order])
        ).to_pylist()

    def merge_counts(records: Iterator[Record]) -> list[Record]:
        return pa.table(_pack_by_shard(*sum_counts(records))).to_pylist()

    schema = "shard long, cells binary, counts binary"
    task_group = floor(spark_partition_id() / _TASKS_PER_LANE)
    partial_counts = map_texts(docs, count_batch, schema).withColumn("lane", task_group)
    context_counts = map_groups(
        partial_counts,
        ["shard", "lane"],
        emit_with_transpose,
        schema,
        rows_per_batch=_SHARDS,
    )
    return checkpoint_step(
        map_groups(context_counts, ["shard"], merge_counts, schema, rows_per_batch=4)
    )


def cluster_words(
    bigrams: DataFrame, vocab_size: int, classes: int, steps: int
) -> Clustering:
    """Return the best clustering found in `steps` iterations, each considering half the words.

    Initially, the most frequent words each have their own class and all others share the last one.
    """

    def build_clustering(assignments: np.ndarray) -> Clustering:
        shard_counts = _map_shards(
            bigrams, assignments, classes, lambda shard: shard.class_pairs().ravel()
        )
        return Clustering(
            assignments,
            sum(shard_counts, np.zeros(classes**2)).reshape(classes, classes),
        )

    def reassign_words(clustering: Clustering, turn: int) -> np.ndarray:
        assignments = clustering.classes.copy()
        exchange = partial(_ShardCounts.exchange, pairs=clustering.pairs, turn=turn)
        for moves in _map_shards(bigrams, clustering.classes, classes, exchange):
            assignments[moves[::2]] = moves[1::2]
        return assignments

    history = [build_clustering(np.minimum(np.arange(vocab_size), classes - 1))]
    for step in range(steps):
        history.append(build_clustering(reassign_words(history[-1], step % 2)))
    return max(history, key=Clustering.likelihood)


class _ShardCounts:
    """Successor-class, predecessor-class and self-bigram counts for each word in a shard."""

    def __init__(self, record: Record, assignments: np.ndarray, classes: int):
        cells, counts = _unpack(record)
        n_cols = 2 * len(assignments)
        self.words = np.arange(record["shard"], len(assignments), _SHARDS)
        self.classes = assignments[self.words]
        rows = cells // n_cols
        context = np.concatenate([assignments, assignments + classes])[
            cells - rows * n_cols
        ]
        flat_counts = np.bincount(
            rows * 2 * classes + context, counts, len(self.words) * 2 * classes
        )
        self.followers, self.leaders = flat_counts.reshape(-1, 2, classes).transpose(
            1, 0, 2
        )
        self_cells = np.arange(len(self.words)) * n_cols + self.words
        positions = np.minimum(
            cells.searchsorted(self_cells.astype(cells.dtype)), len(cells) - 1
        )
        self.doubles = np.where(cells[positions] == self_cells, counts[positions], 0)

    def class_pairs(self) -> np.ndarray:
        pairs = np.zeros((self.followers.shape[1],) * 2)
        np.add.at(pairs, self.classes, self.followers)
        return pairs

    def exchange(self, pairs: np.ndarray, turn: int) -> np.ndarray:
        """Move every second word to its best class; return interleaved word and new class IDs."""
        pairs, moves = pairs.copy(), []
        for row in range(turn, len(self.words), 2):
            class_id = self.classes[row]
            self_bigrams = self.doubles[row]
            successors = self.followers[row].copy()
            predecessors = self.leaders[row].copy()
            if not successors.any():
                continue
            successors[class_id] -= self_bigrams
            predecessors[class_id] -= self_bigrams
            _add_to_class(pairs, class_id, -successors, -predecessors, -self_bigrams)
            gains = _likelihood_gains(pairs, successors, predecessors, self_bigrams)
            if gains.max() > gains[class_id] + 1e-6:
                class_id = gains.argmax()
                moves += [self.words[row], class_id]
            _add_to_class(pairs, class_id, successors, predecessors, self_bigrams)
        return np.array(moves)


def _add_to_class(
    pairs: np.ndarray,
    class_id: int,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_bigrams: int,
):
    pairs[class_id] += successors
    pairs[:, class_id] += predecessors
    pairs[class_id, class_id] += self_bigrams


def _likelihood_gains(
    pairs: np.ndarray,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_bigrams: int,
) -> np.ndarray:
    """Return the change in log-likelihood from adding an unassigned word to each class."""

    def xlogx_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
        return _xlogx(counts + increments) - _xlogx(counts)

    is_successor = successors > 0
    is_predecessor = predecessors > 0
    diagonal = pairs.diagonal()
    gains = xlogx_delta(pairs[:, is_successor], successors[is_successor]).sum(axis=1)
    gains += xlogx_delta(pairs[is_predecessor].T, predecessors[is_predecessor]).sum(
        axis=1
    )
    gains += xlogx_delta(
        diagonal + successors, predecessors + self_bigrams
    ) - xlogx_delta(diagonal, predecessors)
    # Predecessor counts were removed from `pairs` but still contribute to their class totals.
    return gains - 2 * xlogx_delta(
        pairs.sum(axis=1) + predecessors, successors.sum() + self_bigrams
    )


def _map_shards(
    bigrams: DataFrame,
    assignments: np.ndarray,
    classes: int,
    func: Callable[[_ShardCounts], np.ndarray],
) -> list[np.ndarray]:
    """Apply `func` to each shard and collect the results as int64 arrays."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                result = func(
                    _ShardCounts(
                        batch.slice(row, 1).to_pylist()[0], assignments, classes
                    )
                )
                yield pa.record_batch({"result": [result.astype(np.int64).tobytes()]})

    results = bigrams.mapInArrow(process_partition, "result binary").collect()
    return [np.frombuffer(row.result, np.int64) for row in results]


def _pack_by_shard(
    shards: np.ndarray, cells: np.ndarray, counts: np.ndarray
) -> Columns:
    """Pack cells already sorted by shard, storing counts in the smallest dtype that fits."""
    shard_starts = np.flatnonzero(is_run_start(shards))
    offsets = np.append(shard_starts, len(shards))
    return {
        "shard": shards[shard_starts],
        "cells": pack_sequences(cells.astype(np.int32), offsets),
        "counts": pack_sequences(
            counts.astype(np.min_scalar_type(counts.max(initial=0))), offsets
        ),
    }


def _unpack(record: Record) -> Pairs:
    cells = np.frombuffer(record["cells"], np.int32)
    counts = np.frombuffer(record["counts"], f"u{len(record['counts']) // len(cells)}")
    return cells, counts.astype(np.int64)


def _xlogx(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))

"""Prune short matches between two texts using a few words of surrounding context.

Short runs of words recur by chance more often as a corpus grows. A probe sends one hash byte per
context word to the source's partition, an eighth of the excerpt size needed for an alignment.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from wiretally.llm.arrays import lengths_to_offsets, unpack_sequences, xxhash64
from wiretally.llm.batches import Columns
from wiretally.llm.chaining import PROBE_WORDS, may_extend
from wiretally.llm.records import INT64_BOUNDS, BUNDLE_SCHEMA, Bounds, RecordLayout
from wiretally.llm.steps import checkpoint_step

RUN_FIELDS = [
    "doc_id",
    "variant",
    "source_id",
    "source_variant",
    "start",
    "source_start",
    "words",
]

# Sized so that each batch of probe comparisons fits in the CPU cache.
_PROBE_BATCH_SIZE = 1 << 13


def probe_runs(
    runs: DataFrame,
    count: int,
    bounds: list[Bounds],
    texts: DataFrame,
    groups: int,
    room: int,
    kernel: Callable[..., Columns],
    schema: str,
) -> list[DataFrame]:
    """Apply `kernel` to runs that may extend by more than `SHORT_EXTENSION_WORDS` on either side.

    `runs` has `count` rows of `RUN_FIELDS` within `bounds`; `kernel` receives these as arrays.
    `texts` has word `hashes` and is split into `groups` buckets, which workers load one at a time.
    Each pass shuffles about `room` bytes and produces one checkpointed DataFrame.
    """
    layout = RecordLayout([*bounds, *[INT64_BOUNDS] * (2 * PROBE_WORDS // 8)])
    num_passes = math.ceil(count * layout.size / room)
    target = pmod(F.xxhash64("doc_id"), lit(groups)).alias("target")
    runs, texts = runs.select(target, *RUN_FIELDS), texts.select(
        "doc_id", "variant", "hashes"
    )

    def build_probes(bucket_runs: pa.Table, bucket_texts: pa.Table) -> pa.Table:
        fields = [bucket_runs[name].to_numpy() for name in RUN_FIELDS]
        doc_ids, variants, source_ids, _, starts, _, run_lengths = fields
        context = _get_context_bytes(
            bucket_texts, doc_ids, variants, starts, run_lengths
        )
        return layout.bundle(
            xxhash64(source_ids) % groups, *fields, *context.view(np.int64).T
        )

    def evaluate_probes(bundles: pa.Table, sources: pa.Table) -> pa.Table:
        columns = layout.columns(bundles)
        fields = columns[: len(RUN_FIELDS)]
        context_columns = columns[len(RUN_FIELDS) :]
        _, _, source_ids, variants, _, starts, run_lengths = fields
        doc_context = (
            np.column_stack(context_columns).view(np.uint8).reshape(-1, PROBE_WORDS)
        )
        source_context = _get_context_bytes(
            sources, source_ids, variants, starts, run_lengths
        ).reshape(-1, PROBE_WORDS)
        can_extend = np.zeros(len(doc_context), bool)
        for offset in range(0, len(doc_context), _PROBE_BATCH_SIZE):
            batch = slice(offset, offset + _PROBE_BATCH_SIZE)
            can_extend[batch] = may_extend(doc_context[batch], source_context[batch])
        return pa.table(
            kernel(*(field[can_extend[::2] | can_extend[1::2]] for field in fields))
        )

    def run_pass(pass_index: int) -> DataFrame:
        pass_runs, pass_texts = (
            df.filter(col("target") % num_passes == pass_index).groupBy("target")
            for df in (runs, texts.select(target, "*"))
        )
        probes = (
            pass_runs.cogroup(pass_texts)
            .applyInArrow(build_probes, BUNDLE_SCHEMA)
            .groupBy("target")
        )
        sources = texts.select(target, "*").groupBy("target")
        return checkpoint_step(
            probes.cogroup(sources).applyInArrow(evaluate_probes, schema)
        )

    return [run_pass(pass_index) for pass_index in range(num_passes)]


def _get_context_bytes(
    texts: pa.Table,
    doc_ids: np.ndarray,
    variants: np.ndarray,
    starts: np.ndarray,
    run_lengths: np.ndarray,
) -> np.ndarray:
    """Return a row per run: one hash byte per preceding word (nearest first), then following word.

    Bytes past the text boundaries are arbitrary, which can only cause false positives.
    """
    texts = texts.sort_by([("doc_id", "ascending"), ("variant", "ascending")])
    hashes, lengths = unpack_sequences(texts["hashes"], np.uint16)
    text_ids = texts["doc_id"].to_numpy()
    text_variants = texts["variant"].to_numpy()
    text_keys = text_ids.searchsorted(text_ids) << 32 | text_variants
    rows = text_keys.searchsorted(text_ids.searchsorted(doc_ids) << 32 | variants)
    offsets = lengths_to_offsets(lengths)[rows] + starts
    windows = sliding_window_view(
        np.pad(hashes.astype(np.uint8), PROBE_WORDS), PROBE_WORDS
    )
    return np.hstack(
        [windows[offsets, ::-1], windows[offsets + run_lengths + PROBE_WORDS]]
    )

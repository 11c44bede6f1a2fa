"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. Seeds are word n-grams, subsampled to the lowest hash in each window (minimizers).
2. Each seed occurrence is matched to the first and to a preceding document containing it, so the
   number of matches is linear, never quadratic, in the number of copies of a passage.
3. The matches of each document pair are chained. A single seed is enough for a chain, because
   with many edited copies each seed in a document may match a different source.
4. Only the words around a chain are fetched, as 16-bit hashes, and aligned.
5. Edits can break all of these sparse seeds, so steps 2 to 4 are repeated with dense seeds: all
   n-grams of a length that every passage must share. Only the interiors of the exact copies
   found so far are skipped, since their sources contain the same words. Most of these short
   seeds match by chance; probing the adjacent words filters them out before the fetch.
6. Both documents that a seed matches may contain only part of a passage. Where shared seeds are
   dense but nothing was found, steps 2 to 4 are repeated with all passage-length n-grams as seeds.
   A document with such a seed contains a whole passage, so a partial copy cannot mask a full one.

Seeds and the words around chains are many times larger than the texts. Both are processed in
passes, each freeing its disk space before the next. Results do not depend on the pass count.
"""

import math
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    row_number,
    shiftright,
    size,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)

from wiretally.llm.arrays import (
    as_tuples,
    is_run_start,
    to_list_array,
    lengths_to_offsets,
    argsort_rows,
    lengths_to_parent_indices,
    pack_sequences,
    concat_ranges,
    splitmix64,
    unpack_sequences,
)
from wiretally.llm.batches import Columns, Record, map_column, chunk_slices
from wiretally.llm.bulk_alignment import Sequences, align_chains
from wiretally.llm.chaining import SHORT_EXTENSION_WORDS, Alignment, chain_matches
from wiretally.llm.corpus import select_id_and_text
from wiretally.llm.probes import probe_runs
from wiretally.llm.records import Bounds
from wiretally.llm.seed_matches import Matches, Seeds, match_seeds
from wiretally.llm.shared_keys import Entries
from wiretally.llm.steps import (
    skew_aware_join,
    checkpoint_step,
    checkpoint_with_metrics,
)
from wiretally.llm.words import hash_words, hash_ngrams, word_starts
from wiretally.operators.combining import union_all
from wiretally.workspace import MaterializedData, release_scratch_tables

# Shuffle budget per pass, in bytes per corpus word, with a floor so small corpora need one pass.
_PASS_BYTES_PER_WORD = 4
_LEAST_PASS_BYTES = 128 << 20
# Approximate number of words a worker holds in memory at once.
_MAX_BUFFERED_WORDS = 1 << 20
# Batch size for text hashing, chosen to fit in the CPU cache.
_HASH_BATCH_BYTES = 1 << 20
# Excerpt batch size and hash table bits for the bigram filter, chosen to fit in the CPU cache.
_EXCERPT_BYTES, _SLOT_BITS = 1 << 15, 20
_TEXT_KEYS = ["doc_id", "version"]
_PAIR_KEYS = [*_TEXT_KEYS, "source_id", "source_version"]
# `variant` is a zero-based index over the versions of an id, so it takes almost no space.
_VARIANT = ["doc_id", "variant"]
_SOURCE_VARIANT = ["source_id", "source_variant"]
_SPAN_FIELDS = "start: int, end: int, source_start: int, source_end: int"
_REGIONS_TYPE = "array<struct<start: int, end: int>>"
_ANCHOR_FORMAT = "3i"
_CHAIN_FIELDS = [
    *_VARIANT,
    *_SOURCE_VARIANT,
    "start",
    "source_start",
    "end",
    "source_end",
]
_CHAIN_SCHEMA = ", ".join(
    [*(f"{name} long" for name in _CHAIN_FIELDS), "anchors binary"]
)


@dataclass(frozen=True)
class PassageRules:
    """Passage thresholds: at least `min_words` and `min_identity`, no gap over `max_gap` words.

    Texts that share `seed_words + window - 1` consecutive words always share a sparse seed.
    Sparse seeds find long copies cheaply; the dense seed length is derived from `min_identity`.
    """

    min_words: int = 50
    min_identity: float = 0.8
    max_gap: int = 16
    seed_words: int = 8
    window: int = 14

    def __post_init__(self) -> None:
        if self.seed_words + self.window - 1 > self.min_words:
            raise ValueError("A passage of min_words must hold a whole window of seeds")

    @property
    def margin(self) -> int:
        """Number of context words compared on each side of a chain."""
        return 2 * self.min_words

    @property
    def certain_run(self) -> int:
        """Length of the exact word match that every passage contains, wherever its edits fall."""

        def guaranteed_run_length(words: int) -> int:
            max_edits = int(words * (1 - self.min_identity) + 1e-6)
            return math.ceil((words - max_edits) / (max_edits + 1))

        return max(
            min(
                map(
                    guaranteed_run_length, range(self.min_words, 2 * self.min_words + 1)
                )
            ),
            1,
        )


@dataclass(frozen=True)
class _CorpusStats:
    """Corpus statistics. A seed's tag is encoded as `variant * stride + position`."""

    words: int
    ids: Bounds
    stride: int
    variants: int

    @property
    def pass_bytes(self) -> int:
        return max(_PASS_BYTES_PER_WORD * self.words, _LEAST_PASS_BYTES)

    def seeds(
        self, rows: DataFrame, extract: Callable[..., Entries], count: int
    ) -> Seeds:
        tag_bounds = 0, self.stride * self.variants
        return Seeds(
            rows, partial(extract, stride=self.stride), count, self.ids, tag_bounds
        )


def find_passages(docs: DataFrame, rules: PassageRules = PassageRules()) -> DataFrame:
    """Return the passages that also occur in a document with a lower id.

    Each row has a `doc_id`, the word range [`start`, `end`), the matching range in `source_id`,
    and the number of `edits` between them. Passages may overlap and have multiple sources. Words
    are split on ASCII whitespace, and A to Z match case-insensitively. Duplicates within one
    document are not reported. Outside the passages, no two documents share `min_words`
    consecutive words.

    Null or empty texts and null ids are skipped. Duplicate rows count once. Different texts with
    the same id are distinguished by `version` and are not compared with each other. Texts are
    never truncated, other columns are ignored, and empty input produces no passages.
    """
    hashed, stats = _hash_texts(docs, rules)
    sparse_passages, candidate_regions = _find_sparse_seed_passages(
        hashed, stats, rules
    )
    dense_regions = _stage_dense_regions(hashed, sparse_passages, rules)
    release_scratch_tables(hashed.rows)
    passages = sparse_passages.union(
        _find_dense_seed_passages(dense_regions, stats, rules.certain_run, rules)
    )
    uncovered_regions = _stage_uncovered_regions(
        dense_regions, candidate_regions, passages, rules
    )
    release_scratch_tables(candidate_regions, dense_regions.rows)
    missed_passages = _find_dense_seed_passages(
        uncovered_regions, stats, rules.min_words, rules
    )
    release_scratch_tables(uncovered_regions.rows)
    return passages.union(missed_passages).distinct()


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return every row with its passages removed from `text`, leaving the first occurrence.

    Adds or replaces `removed_words` and `removed_spans` (word positions in the original text,
    each with a `source_id`). Rows without passages, including null texts, keep their text.
    """
    text = col("row.text")
    version = _text_version(col("text")).alias("version")
    keyed_df = docs.select(F.struct("*").alias("row"), "doc_id", version)
    udf_input = F.struct(when(col("spans").isNotNull(), text).alias("text"), "spans")
    result_schema = "text string, words long, spans array<struct<start: int, end: int, source_id: long>>"
    deduped_df = keyed_df.join(_spans_by_text(passages), _TEXT_KEYS, "left").select(
        "row", map_column(udf_input, _cut, result_schema).alias("cut")
    )
    updates = {
        "text": coalesce("cut.text", text),
        "removed_words": col("cut.words"),
        "removed_spans": col("cut.spans"),
    }
    row = col("row")
    for name, value in updates.items():
        row = row.withField(name, value)
    return deduped_df.select(row.alias("row")).select("row.*")


def _text_version(text: Column) -> Column:
    return pmod(xxhash64(text), lit(1 << 31))


def _spans_by_text(passages: DataFrame) -> DataFrame:
    spans = sort_array(collect_set(F.struct("start", "end", "source_id")))
    return passages.groupBy(*_TEXT_KEYS).agg(spans.alias("spans"))


def _word_count() -> Column:
    return shiftright(length("hashes"), 1)


def _slice_hashes(start: str, end: str, margin: int) -> Column:
    slice_start = greatest(col(start) - margin, lit(0))
    return substring(
        "hashes", 2 * slice_start + 1, 2 * (col(end) + margin - slice_start)
    )


def _hash_texts(
    docs: DataFrame, rules: PassageRules
) -> tuple[MaterializedData, _CorpusStats]:
    """Checkpoint each text's word `hashes` and its sparse seed `keys` and positions (`places`)."""
    result_schema = "hashes binary, keys binary, places binary"
    kernel = partial(_hashes_and_seeds, rules=rules)
    hash_struct = map_column(col("text"), kernel, result_schema, _HASH_BATCH_BYTES)
    variant = row_number().over(Window.partitionBy("doc_id").orderBy("version")) - 1
    hashed = checkpoint_with_metrics(
        select_id_and_text(docs)
        .dropna()
        .select(
            "doc_id",
            _text_version(col("text")).alias("version"),
            hash_struct.alias("parts"),
        )
        .repartition("doc_id")
        .dropDuplicates(_TEXT_KEYS)
        .select("doc_id", variant.cast("long").alias("variant"), "version", "parts.*"),
        words=F.sum(_word_count()),
        seeds=F.sum(shiftright(length("keys"), 3)),
        longest=F.max(_word_count()),
        least_id=F.min("doc_id"),
        greatest_id=F.max("doc_id"),
        last_variant=F.max("variant"),
    )
    totals = {name: total or 0 for name, total in hashed.totals.items()}
    id_bounds = totals["least_id"], totals["greatest_id"]
    return hashed, _CorpusStats(
        totals["words"], id_bounds, totals["longest"] + 1, totals["last_variant"] + 1
    )


def _hashes_and_seeds(texts: pa.Array, rules: PassageRules) -> pa.Array:
    hashes, word_offsets = hash_words(texts)
    seeds = hash_ngrams(hashes, rules.seed_words)
    sort_keys = seeds >> 32 << 32 | np.arange(len(seeds), dtype=np.uint64)
    num_windows = max(len(seeds) - rules.window + 1, 0)
    minimizers = sort_keys[:num_windows].copy()
    for shift in range(1, rules.window):
        np.minimum(minimizers, sort_keys[shift : shift + num_windows], out=minimizers)
    row_idx = lengths_to_parent_indices(np.diff(word_offsets))
    in_one_text = row_idx[:num_windows] == row_idx[len(row_idx) - num_windows :]
    seed_idx = (minimizers[in_one_text] & 0xFFFFFFFF).view(np.int64)
    seed_idx = seed_idx[is_run_start(seed_idx)]
    positions = seed_idx - word_offsets[row_idx[seed_idx]]
    offsets = seed_idx.searchsorted(word_offsets)
    fields = {
        "hashes": pack_sequences(hashes.astype(np.uint16), word_offsets),
        "keys": pack_sequences(seeds[seed_idx], offsets),
        "places": pack_sequences(positions.astype(np.int32), offsets),
    }
    return pa.StructArray.from_arrays(
        [field.cast(pa.binary()) for field in fields.values()], fields
    )


def _find_sparse_seed_passages(
    hashed: MaterializedData, stats: _CorpusStats, rules: PassageRules
) -> tuple[DataFrame, DataFrame]:
    """Return the passages found with sparse seeds, and the regions where shared seeds cluster."""
    seeds_df = hashed.rows.select(*_VARIANT, col("keys").alias("text"), "places")
    seeds = stats.seeds(seeds_df, _unpack_seeds, hashed.totals["seeds"] or 0)
    matches = match_seeds(
        seeds, rules.seed_words + 1, stats.pass_bytes, with_firsts=True
    )
    candidate_regions = checkpoint_step(
        _find_candidate_regions(matches, stats.stride, rules)
    )
    return (
        _align_chains(
            _build_chains(matches, stats.stride, rules), hashed, stats, rules
        ),
        candidate_regions,
    )


def _unpack_seeds(texts: pa.RecordBatch, stride: int) -> Entries:
    keys, counts = unpack_sequences(texts["text"], np.uint64)
    ids, variants = (np.repeat(texts[name].to_numpy(), counts) for name in _VARIANT)
    return keys, ids, variants * stride + unpack_sequences(texts["places"], np.int32)[0]


def _find_candidate_regions(
    matches: Matches, stride: int, rules: PassageRules
) -> DataFrame:
    """Return the regions that may contain an exact duplicate: every window has a shared seed."""
    left_pad = rules.window - 1
    right_pad = rules.seed_words + rules.window - 1

    def merge_into_regions(
        owners: np.ndarray, tags: np.ndarray, *_: np.ndarray
    ) -> Columns:
        order = argsort_rows(owners, tags)
        owners, (variants, positions) = owners[order], np.divmod(tags[order], stride)
        follows_gap = np.diff(positions, prepend=0) > left_pad + right_pad
        is_first = is_run_start(owners) | is_run_start(variants) | follows_gap
        start = np.maximum(positions[is_first] - left_pad, 0)
        end = positions[np.roll(is_first, -1)] + right_pad
        regions = dict(
            doc_id=owners[is_first], variant=variants[is_first], start=start, end=end
        )
        return {
            name: column[end - start >= rules.min_words]
            for name, column in regions.items()
        }

    return matches.map_owners(
        merge_into_regions, "doc_id long, variant long, start long, end long"
    )


def _stage_dense_regions(
    hashed: MaterializedData, known_passages: DataFrame, rules: PassageRules
) -> MaterializedData:
    """Checkpoint all texts with the regions to seed with n-grams of `certain_run` words.

    For an exact copy in `known_passages`, only `min_words` at each end are seeded, to catch
    passages that extend beyond it. Passages entirely inside it are found in its source.
    """
    start, end = col("start"), col("end")
    exact_copies = known_passages.filter(
        (col("edits") == 0) & (end - start > rules.margin)
    )
    interiors = exact_copies.withColumns(
        {"start": start + rules.min_words, "end": end - rules.min_words}
    )
    num_ngrams = _word_count() - rules.certain_run + 1
    full_range = array(F.struct(lit(0).alias("start"), num_ngrams.alias("end")))
    return _stage_regions(hashed.rows.withColumn("stretches", full_range), interiors, 1)


def _stage_uncovered_regions(
    words: MaterializedData,
    candidate_regions: DataFrame,
    passages: DataFrame,
    rules: PassageRules,
) -> MaterializedData:
    """Checkpoint the texts with regions outside `passages` where another passage could start."""
    regions = sort_array(collect_list(F.struct("start", "end"))).alias("stretches")
    texts = words.rows.drop("stretches").join(
        candidate_regions.groupBy(*_VARIANT).agg(regions), _VARIANT
    )
    clipped = transform(
        "stretches",
        lambda region: region.withField("end", least(region.end, _word_count())),
    )
    return _stage_regions(
        texts.withColumn("stretches", clipped), passages, rules.min_words
    )


def _stage_regions(
    texts: DataFrame, passages: DataFrame, min_uncovered: int
) -> MaterializedData:
    """Restrict `stretches` to positions that start `min_uncovered` words outside all passages.

    Those words must fit within the region. Texts with no such position are dropped, and the
    `seeds` metric counts the remaining positions.
    """

    def subtract_spans(
        regions: list[tuple], spans: list[tuple]
    ) -> Iterator[tuple[int, int]]:
        pending, covered_end = spans[::-1], 0
        for start, end in regions:
            start = max(start, covered_end)
            while pending and pending[-1][0] < end:
                span_start, span_end, _ = pending.pop()
                yield start, span_start - min_uncovered + 1
                start = covered_end = max(start, span_end)
            yield start, end - min_uncovered + 1

    def subtract_spans_batch(batch: pa.Array) -> list[list[tuple[int, int]]]:
        remaining = map(
            subtract_spans,
            as_tuples(batch.field("stretches")),
            as_tuples(batch.field("spans")),
        )
        return [
            [(start, end) for start, end in intervals if start < end]
            for intervals in remaining
        ]

    regions = map_column(
        F.struct("stretches", "spans"), subtract_spans_batch, _REGIONS_TYPE
    )
    num_positions = aggregate(
        "stretches", lit(0), lambda acc, region: acc + region.end - region.start
    )
    return checkpoint_with_metrics(
        texts.join(_spans_by_text(passages), _TEXT_KEYS, "left")
        .select(*_VARIANT, "version", "hashes", regions.alias("stretches"))
        .filter(size("stretches") > 0),
        seeds=F.sum(num_positions),
    )


def _find_dense_seed_passages(
    texts: MaterializedData, stats: _CorpusStats, width: int, rules: PassageRules
) -> DataFrame:
    """Return the passages found with a `width`-word seed at every position in `stretches`."""
    rules = replace(rules, seed_words=width, window=1)
    regions_df = texts.rows.select(*_VARIANT, col("hashes").alias("text"), "stretches")
    seeds = stats.seeds(
        regions_df,
        partial(_extract_ngram_seeds, width=width),
        texts.totals["seeds"] or 0,
    )
    matches = match_seeds(seeds, width + 1, stats.pass_bytes)
    chains = _build_chains(matches, stats.stride, rules)
    return _align_chains(
        _drop_spurious_chains(chains, texts, stats, rules), texts, stats, rules
    )


def _extract_ngram_seeds(texts: pa.RecordBatch, width: int, stride: int) -> Entries:
    """Return the `width`-word n-grams that start in `stretches`; `text` holds word hashes."""
    hashes, lengths = unpack_sequences(texts["text"], np.uint16)
    row_idx = pc.list_parent_indices(texts["stretches"]).to_numpy()
    starts, ends = (
        bound.to_numpy() for bound in texts["stretches"].flatten().flatten()
    )
    ids, variants = (texts[name].to_numpy()[row_idx] for name in _VARIANT)
    text_offsets = lengths_to_offsets(lengths)[row_idx]
    counts = ends - starts
    seed_idx = concat_ranges(text_offsets + starts, counts)
    keys = hash_ngrams(splitmix64(hashes.astype(np.uint64)), width)[seed_idx]
    return (
        keys,
        np.repeat(ids, counts),
        seed_idx + np.repeat(variants * stride - text_offsets, counts),
    )


def _build_chains(
    matches: Matches, stride: int, rules: PassageRules
) -> MaterializedData:
    """Chain the matches, checkpoint the chains and release the match tables."""

    def chain_group(*columns: np.ndarray) -> Columns:
        ids, tags, source_ids, source_tags = (
            column[columns[0] != columns[2]] for column in columns
        )
        (variants, source_variants), positions = np.divmod([tags, source_tags], stride)
        pair_keys = np.array([ids, variants, source_ids, source_variants])
        anchor_idx, lengths, offsets = chain_matches(
            pair_keys, *positions, rules.window, rules.seed_words
        )
        return _build_chain_rows(
            pair_keys[:, anchor_idx],
            positions[:, anchor_idx],
            lengths,
            offsets,
            rules.seed_words,
        )

    chains = _stage_chains(matches.map_owners(chain_group, _CHAIN_SCHEMA), rules)
    release_scratch_tables(*matches.tables)
    return chains


def _build_chain_rows(
    pair_keys: np.ndarray,
    places: np.ndarray,
    lengths: np.ndarray,
    offsets: np.ndarray,
    seed_words: int,
) -> Columns:
    """Return one row per chain of anchors, with its word range in both texts.

    `anchors` packs each anchor's offset from the chain start in both texts, and its length.
    """
    first, last = offsets[:-1], offsets[1:] - 1
    starts = places[:, first]
    ends = places[:, last] + lengths[last] + seed_words
    relative_positions = places - np.repeat(starts, np.diff(offsets), axis=1)
    anchors = pack_sequences(
        np.column_stack([*relative_positions, lengths]).astype(np.int32), 3 * offsets
    )
    values = *pair_keys[:, first], *starts, *ends
    return {**dict(zip(_CHAIN_FIELDS, values)), "anchors": anchors.cast(pa.binary())}


def _stage_chains(chains: DataFrame, rules: PassageRules) -> MaterializedData:
    """Checkpoint chains, counting the `words` to fetch and the `short` chains."""
    words_to_fetch = F.sum(col("end") - col("start") + 2 * rules.margin)
    return checkpoint_with_metrics(
        chains, words=words_to_fetch, short=count_if(_is_short_chain(rules))
    )


def _is_short_chain(rules: PassageRules) -> Column:
    """Check whether a chain is a single anchor that needs a long extension to become a passage."""
    extended_length = col("end") - col("start") + 2 * SHORT_EXTENSION_WORDS
    return (length("anchors") == struct.calcsize(_ANCHOR_FORMAT)) & (
        extended_length < rules.min_words
    )


def _drop_spurious_chains(
    chains: MaterializedData,
    texts: MaterializedData,
    stats: _CorpusStats,
    rules: PassageRules,
) -> MaterializedData:
    """Drop the chains that consist of one exact match and cannot be extended to a passage."""
    if not chains.totals["short"]:
        return chains

    def runs_to_chains(*fields: np.ndarray) -> Columns:
        pair_keys, positions, (run_lengths,) = np.split(np.array(fields), [4, 6])
        offsets = np.arange(len(run_lengths) + 1)
        return _build_chain_rows(
            pair_keys,
            positions,
            run_lengths - rules.seed_words,
            offsets,
            rules.seed_words,
        )

    num_partitions = int(
        texts.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    candidate_tables = probe_runs(
        chains.rows.filter(_is_short_chain(rules)).withColumn(
            "words", col("end") - col("start")
        ),
        count=chains.totals["short"],
        bounds=[stats.ids, (0, stats.variants)] * 2 + [(0, stats.stride)] * 3,
        texts=texts.rows,
        groups=max(math.ceil(stats.words / _MAX_BUFFERED_WORDS), num_partitions),
        room=stats.pass_bytes,
        kernel=runs_to_chains,
        schema=_CHAIN_SCHEMA,
    )
    filtered_chains = _stage_chains(
        union_all([chains.rows.filter(~_is_short_chain(rules)), *candidate_tables]),
        rules,
    )
    release_scratch_tables(chains.rows, *candidate_tables)
    return filtered_chains


def _align_chains(
    chains: MaterializedData,
    texts: MaterializedData,
    stats: _CorpusStats,
    rules: PassageRules,
) -> DataFrame:
    """Align chains into passages, one subset of the texts per pass, then release the chains."""
    estimated_bytes = chains.size + 2 * (chains.totals["words"] or 0)
    num_passes = max(math.ceil(estimated_bytes / stats.pass_bytes), 1)
    hashes_df = texts.rows.select(*_VARIANT, "version", "hashes")
    sources = replace(
        texts, rows=hashes_df.withColumnRenamed("version", "source_version")
    )
    source_excerpt = _slice_hashes("source_start", "source_end", rules.margin).alias(
        "source"
    )
    udf_input = F.struct("words", source_excerpt, "start", "source_start", "anchors")
    alignments = map_column(
        udf_input,
        partial(_align, rules=rules),
        f"array<struct<{_SPAN_FIELDS}, edits: int>>",
    )

    def run_pass(pass_index: int) -> DataFrame:
        in_pass = pmod(xxhash64(*_VARIANT), lit(num_passes)) == pass_index
        pass_df = chains.rows.filter(in_pass).join(
            hashes_df.filter(in_pass).hint("merge"), _VARIANT
        )
        excerpt = _slice_hashes("start", "end", rules.margin)
        excerpts_df = checkpoint_step(
            pass_df.withColumn("words", excerpt).drop("hashes")
        )
        aligned_df = skew_aware_join(excerpts_df, sources, _SOURCE_VARIANT).withColumn(
            "found", alignments
        )
        passages = checkpoint_step(aligned_df.select(*_PAIR_KEYS, inline("found")))
        release_scratch_tables(excerpts_df)
        return passages

    passages = union_all([run_pass(pass_index) for pass_index in range(num_passes)])
    release_scratch_tables(chains.rows)
    return passages


def _align(batch: pa.Array, rules: PassageRules) -> pa.Array:
    def unpack_excerpts(name: str) -> Sequences:
        hashes, lengths = unpack_sequences(chains.field(name), np.uint16)
        return Sequences(hashes, lengths_to_offsets(lengths))

    # The bigram filter is only worth its cost for chains shorter than a passage.
    sizes = pc.binary_length(batch.field("words")).to_numpy()
    is_candidate = sizes // 2 >= rules.min_words + 2 * rules.margin
    short_idx = np.flatnonzero(~is_candidate)
    for chunk in chunk_slices(sizes[short_idx], _EXCERPT_BYTES):
        is_candidate[short_idx[chunk]] = _passes_bigram_filter(
            batch.take(short_idx[chunk]), rules
        )
    chains = batch.filter(is_candidate)
    starts = np.column_stack(
        [chains.field(name).to_numpy() for name in ("start", "source_start")]
    )
    left_margins = np.minimum(starts, rules.margin)
    points = _anchor_points(
        chains.field("anchors"), left_margins, rules.min_words // 2 + 1
    )
    limits = rules.min_identity, rules.max_gap, rules.margin
    alignments = align_chains(
        unpack_excerpts("words"), unpack_excerpts("source"), points, *limits
    )
    row_idx, *bounds, edits = alignments[
        alignments[:, 2] - alignments[:, 1] >= rules.min_words
    ].T
    bounds = np.repeat((starts - left_margins)[row_idx].T, 2, axis=0) + bounds
    passages = pa.StructArray.from_arrays([*bounds, edits], Alignment._fields)
    return to_list_array(
        passages,
        np.flatnonzero(is_candidate)[row_idx].searchsorted(np.arange(len(batch) + 1)),
    )


def _anchor_points(anchors: pa.Array, left_margins: np.ndarray, step: int) -> Sequences:
    """Return the positions in both excerpts of every `step`-th and the last word of each anchor."""
    values, sizes = unpack_sequences(anchors, np.int32)
    values, sizes = values.reshape(-1, 3), sizes // 3
    starts = values[:, :2] + np.repeat(left_margins, sizes, axis=0)
    lengths = values[:, 2]
    counts = (lengths + step - 1) // step + 1
    point_offsets = np.minimum(
        step * concat_ranges(np.zeros_like(counts), counts), np.repeat(lengths, counts)
    )
    points = np.repeat(starts, counts, axis=0) + point_offsets[:, None]
    return Sequences(points, lengths_to_offsets(counts)[lengths_to_offsets(sizes)])


def _passes_bigram_filter(batch: pa.Array, rules: PassageRules) -> np.ndarray:
    """Flag the excerpts that share enough bigrams to contain a passage; an edit breaks two.

    Hash collisions can only cause false positives.
    """

    def hash_bigrams(name: str) -> tuple[np.ndarray, np.ndarray]:
        hashes, lengths = unpack_sequences(batch.field(name), np.uint16)
        bigrams = hashes.astype(np.uint32) << 16
        bigrams[:-1] |= hashes[1:]
        bigrams ^= np.repeat(salts, lengths)
        slots = bigrams * np.uint32(0x9E3779B1) >> 32 - _SLOT_BITS
        return slots.astype(np.intp), lengths_to_offsets(lengths)

    salts = splitmix64(np.arange(len(batch), dtype=np.uint64)).astype(np.uint32)
    in_source = np.zeros(1 << _SLOT_BITS, bool)
    in_source[hash_bigrams("source")[0]] = True
    slots, offsets = hash_bigrams("words")
    shared_counts = np.diff(np.flatnonzero(in_source.take(slots)).searchsorted(offsets))
    return shared_counts >= int(rules.min_words * (2 * rules.min_identity - 1)) - 1


def _cut(batch: pa.Array) -> list[Record]:
    """Merge each text's overlapping or adjacent spans and remove them with trailing whitespace."""
    texts = batch.field("text").cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    results = []
    for text, raw_spans in zip(texts, as_tuples(batch.field("spans"))):
        spans: list[Record] = []
        for start, end, source_id in raw_spans:
            if spans and start <= spans[-1]["end"]:
                spans[-1]["end"] = max(spans[-1]["end"], end)
            else:
                spans.append({"start": start, "end": end, "source_id": source_id})
        deduped_text = None
        if spans:
            starts = np.append(word_starts(text), len(text))
            bounds = [
                0,
                *(starts[span[field]] for span in spans for field in ("start", "end")),
                None,
            ]
            deduped_text = b"".join(
                text[a:b] for a, b in zip(bounds[::2], bounds[1::2])
            )
        removed_words = sum(span["end"] - span["start"] for span in spans)
        results.append({"text": deduped_text, "words": removed_words, "spans": spans})
    return results

"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents that have identical shingle sets.
2. Join sets on the part keys of their parity sketches within each size band. Prefix filtering
   keeps only a set's rarest parts; most sets have enough unique parts to yield no candidates.
3. Group the remaining sets so that any two with a common prefix key share a group.
4. In large groups, skip comparisons among sets close to the hub (the most representative set).
5. Split the remaining comparisons into tiles of bounded size. Within a tile, prune pairs by sketch
   Hamming distance and verify the rest on their shingles. Pairs are never materialised as rows.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    mode,
    pmod,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wiretally.llm import halves
from wiretally.llm.batches import Columns, Record, map_column, map_groups, map_texts
from wiretally.llm.corpus import select_id_and_text
from wiretally.llm.parity_sketch import (
    SketchScheme,
    count_bits,
    build_membership_bitsets,
    iter_shingle_sets,
)
from wiretally.llm.shared_keys import Entries, find_shared_keys
from wiretally.llm.steps import (
    skew_aware_join,
    checkpoint_step,
    checkpoint_with_metrics,
)
from wiretally.operators.graph import connected_components
from wiretally.workspace import release_scratch_tables

_SET_COLUMNS = ["set_id", "n_shingles"]
_GROUP_KEYS = ["band", "group"]
_BAND_BITS = 5
_BLOCK_SHINGLES = 1 << 18


def link_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    block_sets: int = 512,
) -> DataFrame:
    """Link similar documents and return `doc_id`, `n_shingles` and `component_id` for each row.

    `component_id` is the lowest id in the row's connected component. Words are split on ASCII
    whitespace, with A-Z lowercased; a text shorter than `shingle_words` words has one shingle.

    `count_links` adds `n_links`, the number of other rows directly linked to each row. It also
    halves the distance from the group's hub within which pairwise comparisons can be skipped.

    Texts without words have no links. Rows with a null id have no links and a null component.
    Duplicate rows link like any identical texts, and different texts with the same id have their
    links merged. Texts are never truncated, other columns are ignored, and empty input returns
    no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    scheme = SketchScheme(Fraction(threshold).limit_denominator(10_000))
    texts = select_id_and_text(docs)
    shingle_batch = partial(_build_shingle_columns, width=shingle_words)
    set_schema = "doc_id long, set_id long, n_shingles long"
    doc_sets = checkpoint_step(map_texts(texts, shingle_batch, set_schema))
    is_linkable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    distinct_sets = checkpoint_step(
        doc_sets.filter(is_linkable)
        .groupBy(*_SET_COLUMNS)
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )

    shared_parts = find_shared_keys(
        texts, partial(_part_entries, width=shingle_words, scheme=scheme)
    )
    candidates = checkpoint_step(
        _assign_groups(shared_parts).join(distinct_sets, _SET_COLUMNS)
    )
    candidate_texts = texts.join(candidates, "doc_id", "left_semi")
    shingles = map_texts(
        candidate_texts, shingle_batch, f"{set_schema}, shingles binary"
    ).drop("doc_id")
    members = checkpoint_step(
        candidates.join(shingles.dropDuplicates(_SET_COLUMNS), _SET_COLUMNS)
    )
    matches = _compare_candidates(members, scheme, count_links, block_sets)
    release_scratch_tables(candidates, members)

    edges = matches.filter(col("doc_id") != col("partner")).select("doc_id", "partner")
    components = connected_components(edges.toDF("src", "dst"))
    link_counts = matches.groupBy(*_SET_COLUMNS, "doc_id").agg(
        F.sum("links").alias("links")
    )
    set_results = distinct_sets.join(
        link_counts, [*_SET_COLUMNS, "doc_id"], "left"
    ).join(
        components.select(col("vertex").alias("doc_id"), "component"), "doc_id", "left"
    )
    total_links = (col("copies") - 1 + zeroifnull("links")).alias("links")
    has_links = col("component").isNotNull() | (col("copies") > 1) | (col("links") > 0)
    component = coalesce("component", "doc_id").alias("component")
    linked_sets = set_results.filter(has_links).select(
        *_SET_COLUMNS, component, total_links
    )
    result = skew_aware_join(
        doc_sets, checkpoint_with_metrics(linked_sets), _SET_COLUMNS, "left"
    ).select(
        "doc_id",
        "n_shingles",
        coalesce(when(is_linkable, col("component")), "doc_id").alias("component_id"),
        zeroifnull(when(is_linkable, col("links"))).alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row with the lowest id in each connected component, preserving all columns.

    Rows with a null id are retained, as is one row for each id whose text has no words.
    """
    links = link_documents(docs, shingle_words, threshold)
    canonical_ids = checkpoint_step(
        links.filter(col("doc_id") == col("component_id")).select("doc_id")
    )
    rank = row_number().over(Window.partitionBy("doc_id").orderBy(xxhash64("row.text")))
    deduplicated = (
        docs.select("doc_id", struct("*").alias("row"))
        .join(canonical_ids, "doc_id", "left_semi")
        .withColumn("rank", rank)
        .filter(col("rank") == 1)
    )
    return deduplicated.select("row.*").union(docs.filter(col("doc_id").isNull()))


def _set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(xxhash.xxh3_64_digest(shingles), signed=True)


def _build_shingle_columns(batch: pa.RecordBatch, width: int) -> Columns:
    shingle_sets = list(iter_shingle_sets(batch["text"], width))
    return {
        "doc_id": batch["doc_id"],
        "set_id": [_set_id(shingles) for shingles in shingle_sets],
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "shingles": [shingles.tobytes() for shingles in shingle_sets],
    }


def _part_entries(batch: pa.RecordBatch, width: int, scheme: SketchScheme) -> Entries:
    """Return each distinct set's part keys, tagged with its size, spare key count and band."""
    sets_by_id = {
        _set_id(s): s for s in iter_shingle_sets(batch["text"], width) if len(s)
    }
    keys = [np.empty(0, np.uint64)]
    set_ids = [0]
    tags = [0]
    for set_id, shingles in sets_by_id.items():
        for band in scheme.bands(len(shingles)):
            part_keys, num_spare = scheme.part_keys(shingles, band)
            keys.append(part_keys)
            set_ids.append(set_id)
            tags.append(len(shingles) << 32 | num_spare << _BAND_BITS | band)
    lengths = [len(part_keys) for part_keys in keys]
    return np.concatenate(keys), np.repeat(set_ids, lengths), np.repeat(tags, lengths)


def _assign_groups(shared_parts: DataFrame) -> DataFrame:
    """Assign `groups` to each set and `band` with a shared key in its prefix (its rarest keys).

    Any mapping of each key to one group gives exact results. To reduce the number of groups, a key
    is assigned to the `family` of a set containing it. A set's `family` is the mode, over its
    shared keys, of the lowest set id containing each key.
    """
    tag = col("tag")
    num_spare = shiftright(halves.low(tag), _BAND_BITS).cast("int")
    candidate_keys = checkpoint_step(
        shared_parts.groupBy("owner", "tag")
        .agg(collect_set("key").alias("keys"))
        .filter(size("keys") > num_spare)
    ).select("owner", "tag", explode("keys").alias("key"))
    key_stats = candidate_keys.groupBy("key").agg(
        count("*").alias("sets"), F.min("owner").alias("first")
    )
    keys_by_frequency = sort_array(collect_list(struct("sets", "key")))
    prefix = F.slice(keys_by_frequency, 1, count("*").cast("int") - num_spare)
    prefix_keys = checkpoint_step(
        skew_aware_join(candidate_keys, checkpoint_with_metrics(key_stats), ["key"])
        .groupBy("owner", "tag")
        .agg(
            F.filter(prefix, lambda part: part["sets"] > 1)["key"].alias("key"),
            mode("first", deterministic=True).alias("family"),
            F.sum("sets").alias("typicality"),
        )
    ).withColumn("key", explode("key"))
    key_groups = (
        prefix_keys.groupBy("key")
        .agg(F.min("family").alias("group"))
        .filter(count("*") > 1)
    )
    return (
        skew_aware_join(prefix_keys, checkpoint_with_metrics(key_groups), ["key"])
        .groupBy(
            col("owner").alias("set_id"),
            halves.high(tag).alias("n_shingles"),
            tag.bitwiseAND((1 << _BAND_BITS) - 1).alias("band"),
            "typicality",
        )
        .agg(collect_set("group").alias("groups"))
    )


def _compare_candidates(
    members: DataFrame, scheme: SketchScheme, count_links: bool, block_sets: int
) -> DataFrame:
    """Return rows with a set's `doc_id`, a `partner` in its component and a `links` count."""
    block_size = least(lit(block_sets), ceil(_BLOCK_SHINGLES / F.pow(lit(2), "band")))
    assignments = _attach_to_hubs(members, scheme, block_size, count_links)

    # Unattached sets fill the first blocks; tiles between two hub-attached blocks can be skipped.
    is_unattached = col("hub").isNull()
    is_in_band = col("n_shingles") < 2 * F.pow(lit(2), "band")
    attached_copies = when(is_unattached, 0).otherwise(col("copies"))
    group_stats = assignments.groupBy(*_GROUP_KEYS).agg(
        ceil(count_if(is_unattached) / block_size).alias("loose_blocks"),
        ceil(count_if(~is_unattached) / block_size).alias("attached_blocks"),
        F.sum(attached_copies).alias("attached_rows"),
        F.sum(when(is_in_band, attached_copies).otherwise(0)).alias("attached_at_home"),
    )
    with_stats = skew_aware_join(
        assignments, checkpoint_with_metrics(group_stats), _GROUP_KEYS
    )
    unattached_blocks = col("loose_blocks")
    attached_blocks = col("attached_blocks")
    block = col("block")
    other_block = col("other")
    assigned_block = when(is_unattached, pmod("set_id", unattached_blocks)).otherwise(
        unattached_blocks + pmod("set_id", attached_blocks)
    )
    last_block = (
        unattached_blocks - 1 + when(is_unattached, attached_blocks).otherwise(0)
    )
    tiles = (
        with_stats.filter(unattached_blocks > 0)
        .withColumn("block", assigned_block)
        .withColumn("other", explode(sequence(lit(0), last_block)))
        .withColumns(
            {"low": least(block, other_block), "high": greatest(block, other_block)}
        )
    )
    schema = "set_id long, n_shingles long, doc_id long, partner long, links long"
    compare = partial(_compare_tile, scheme=scheme)
    tile_matches = map_groups(
        tiles, [*_GROUP_KEYS, "low", "high"], compare, schema, ["block", "doc_id"]
    )

    # A link between two sets from higher bands is counted in the smaller set's band instead.
    peer_links = when(is_in_band, col("attached_rows") - attached_copies).otherwise(
        col("attached_at_home")
    )
    matches = checkpoint_step(
        tile_matches.union(
            with_stats.filter(~is_unattached).select(
                *_SET_COLUMNS, "doc_id", "hub", peer_links
            )
        )
    )
    release_scratch_tables(assignments)
    return matches


def _attach_to_hubs(
    members: DataFrame, scheme: SketchScheme, block_size: Column, count_links: bool
) -> DataFrame:
    """Return one row per set and `group`, with `hub` populated for sets near a large group's hub.

    Connected components only require a link to the hub. Counting links without comparisons requires
    sets within half the maximum Jaccard distance of the hub, by the triangle inequality.
    """
    group_members = members.withColumn("group", explode("groups"))
    representative = F.max(struct("typicality", "doc_id", "shingles"))
    hubs = (
        group_members.groupBy(*_GROUP_KEYS)
        .agg(
            representative["doc_id"].alias("hub"),
            representative["shingles"].alias("hub_shingles"),
        )
        .filter(count("*") > block_size)
    )
    can_attach = col("hub").isNotNull()
    if count_links:
        scheme = SketchScheme((1 + scheme.threshold) / 2)
        can_attach &= col("group") == array_min("groups")

    def check_similarity(pairs: pa.Array) -> list[bool]:
        def is_similar(pair: Record) -> bool:
            member, hub = (
                np.frombuffer(shingles or b"", np.uint64) for shingles in pair.values()
            )
            overlap = len(np.intersect1d(member, hub, assume_unique=True))
            return overlap > 0 and scheme.links(overlap, len(member) + len(hub))

        return [is_similar(pair) for pair in pairs.to_pylist()]

    member_shingles = when(can_attach, col("shingles")).alias("own")
    is_attached = map_column(
        struct(member_shingles, "hub_shingles"), check_similarity, "boolean"
    )
    joined = skew_aware_join(
        group_members, checkpoint_with_metrics(hubs), _GROUP_KEYS, "left"
    )
    return checkpoint_step(
        joined.withColumn("hub", when(is_attached, col("hub"))).drop("hub_shingles")
    )


def _compare_tile(tile: Iterator[Record], scheme: SketchScheme) -> Iterator[Record]:
    """Compare sets within one block or across two, and yield a row for each linked set.

    Each pair is assigned to the band of its smaller set and to the lowest group the two share, so
    every link is counted in exactly one tile.
    """
    rows = list(tile)
    band, group, low_block, high_block = (
        rows[0][name] for name in (*_GROUP_KEYS, "low", "high")
    )
    shingle_sets = [np.frombuffer(row["shingles"], np.uint64) for row in rows]
    sizes, copies = (
        np.array([row[name] for row in rows]) for name in ("n_shingles", "copies")
    )
    sketches = np.array([scheme.sketch(shingles, band) for shingles in shingle_sets])
    lower_groups = build_membership_bitsets(
        [np.array([g for g in row["groups"] if g < group], np.int64) for row in rows]
    )
    is_in_band = sizes < 2 << band
    low_block_size = sum(row["block"] == low_block for row in rows)
    roots = np.arange(len(rows))
    link_counts = np.zeros(len(rows), np.int64)
    bitsets = None
    for i in range(low_block_size):
        candidates = np.arange(
            i + 1 if low_block == high_block else low_block_size, len(rows)
        )
        shares_lower_group = (lower_groups[candidates] & lower_groups[i]).any(axis=1)
        candidates = candidates[
            (is_in_band[i] | is_in_band[candidates]) & ~shares_lower_group
        ]
        distance = count_bits(sketches[candidates] ^ sketches[i])
        candidates = candidates[scheme.may_link(distance, sizes[candidates] + sizes[i])]
        if not len(candidates):
            continue
        bitsets = build_membership_bitsets(shingle_sets) if bitsets is None else bitsets
        overlap = count_bits(bitsets[candidates] & bitsets[i])
        candidates = candidates[scheme.links(overlap, sizes[candidates] + sizes[i])]
        link_counts[i] += copies[candidates].sum()
        link_counts[candidates] += copies[i]
        if (roots[candidates] != roots[i]).any():
            roots[np.isin(roots, roots[candidates])] = roots[i]
    for i in np.flatnonzero(link_counts).tolist():
        key_fields = {name: rows[i][name] for name in (*_SET_COLUMNS, "doc_id")}
        yield key_fields | {
            "partner": rows[roots[i]]["doc_id"],
            "links": link_counts[i],
        }

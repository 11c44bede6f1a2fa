import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm import texts
from tests.llm.texts import apply_random_edits, generate_words, text
from wiretally.llm import jaccard_join
from wiretally.llm.jaccard_join import drop_near_duplicates, link_documents
from wiretally.llm.parity_sketch import SketchScheme


def make_near_duplicate_docs() -> list[texts.Doc]:
    """Build near-duplicate groups that straddle the similarity thresholds and band boundaries.

    Also includes a transitive chain of matches and several large clusters.
    """
    bodies = []
    for group_id, length in enumerate(
        [1, 2, 3, 5, 9, 12, 18, 21, 34, 36, 66, 68, 130, 260, 515]
    ):
        base = generate_words(group_id, length)
        bodies += [
            base,
            base,
            base + ["end"],
            base[:-1],
            [word.upper() for word in base],
        ]
        bodies += [
            apply_random_edits(base, 1 + length * n // 250, (group_id, n))
            for n in range(8)
            if length > 5
        ]
    chain_words = generate_words("chain", 400)
    cluster_base = generate_words("crowd", 120)
    shared_prefix = generate_words("line", 14)
    bodies += [chain_words[start : start + 100] for start in range(0, 120, 4)]
    bodies += [apply_random_edits(cluster_base, n % 5, n) for n in range(150)]
    bodies += [
        apply_random_edits(generate_words("tight crowd", 258), n % 4, n % 70)
        for n in range(90)
    ]
    bodies += [shared_prefix + generate_words(("tail", n), n % 6) for n in range(40)]
    random.Random(0).shuffle(bodies)
    return [*enumerate(map(text, bodies)), *texts.make_edge_case_docs()]


def brute_force_components(
    docs: list[texts.Doc], width: int, threshold: Fraction
) -> list[tuple]:
    def get_shingles(body):
        words = texts.words(body)
        return {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width, 0) + 1)
            if words
        }

    shingle_sets = [get_shingles(body) for _, body in docs]
    component_ids, link_counts = [doc_id for doc_id, _ in docs], Counter()
    eligible_rows = [
        row
        for row, (doc_id, _) in enumerate(docs)
        if doc_id is not None and shingle_sets[row]
    ]
    for a, b in combinations(eligible_rows, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts.update((a, b))
            merged_ids = {component_ids[a], component_ids[b]}
            component_ids = [
                min(merged_ids) if label in merged_ids else label
                for label in component_ids
            ]
    return [
        (doc[0], len(shingle_sets[row]), component_ids[row], link_counts[row])
        for row, doc in enumerate(docs)
    ]


@pytest.mark.parametrize("threshold", ["1/2", "4/5", "9/10", "1"])
def test_sketches_have_no_false_negatives(threshold):
    scheme = SketchScheme(Fraction(threshold))
    rng = np.random.default_rng(0)
    for overlap in [*range(1, 150), 1_000, 1_023, 1_024]:
        max_difference = scheme.max_difference(overlap)
        union = rng.integers(0, 2**64, overlap + max_difference, np.uint64)
        n_left_only = rng.integers(max_difference + 1)
        pair = np.sort(union[: n_left_only + overlap]), np.sort(union[n_left_only:])
        band = min(map(len, pair)).bit_length() - 1
        assert all(band in scheme.bands(len(shingles)) for shingles in pair)
        left_sketch, right_sketch = (scheme.sketch(shingles, band) for shingles in pair)
        assert np.bitwise_count(left_sketch ^ right_sketch).sum() <= max_difference
        keys = [scheme.part_keys(shingles, band) for shingles in pair]
        assert len(np.intersect1d(keys[0][0], keys[1][0])) > max(
            slack for _, slack in keys
        )


def test_components_and_link_counts_match_brute_force(spark):
    docs = make_near_duplicate_docs()
    actual_df = link_documents(
        texts.documents(spark, docs), 3, 0.9, count_links=True, block_sets=16
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter(
        brute_force_components(docs, 3, Fraction(9, 10))
    )


def test_hubs_and_salted_joins_preserve_components(spark, as_if_large):
    docs = make_near_duplicate_docs()
    actual_df = link_documents(texts.documents(spark, docs), block_sets=16)
    expected = Counter(
        row[:3] for row in brute_force_components(docs, 5, Fraction(4, 5))
    )
    assert Counter(map(tuple, actual_df.collect())) == expected


def test_counts_near_identical_docs_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(
        jaccard_join, "_compare_tile", lambda tile, scheme: pytest.fail("Compared")
    )
    docs = [
        (n, text(generate_words("page", 300), [f"visitor{n}"])) for n in range(2_000)
    ]
    actual_df = link_documents(texts.documents(spark, docs), 3, 0.9, count_links=True)
    assert actual_df.select("component_id", "n_links").collect() == [(0, 1_999)] * 2_000


def test_empty_input_preserves_columns(spark):
    docs = texts.documents(spark, [])
    deduplicated_df = drop_near_duplicates(docs)
    assert (deduplicated_df.columns, deduplicated_df.count()) == (docs.columns, 0)

import random
import struct
from collections import Counter
from collections.abc import Iterable
from itertools import pairwise, product
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from tests.disk import measure_peak_disk_usage
from tests.faults import fail_first_task_attempt
from tests.llm import texts
from tests.llm.texts import apply_random_edits, generate_words, text
from wiretally.llm import chaining, substring_dedup
from wiretally.llm.chaining import Alignment, Anchor, align_chain, chain_anchors
from wiretally.llm.substring_dedup import find_passages, remove_passages

PASSAGE = generate_words("passage", 200)
FIFTY = generate_words("fifty", 50)
SHORT = generate_words("short", 49)
HOT_KEY_DOC_IDS = range(100, 400)


def make_doc_with_passages(doc_id: int, *passages: list[str]) -> texts.Doc:
    prefix = generate_words((doc_id, "before"), 30)
    suffix = generate_words((doc_id, "after"), 30)
    return doc_id, text(
        prefix, [f"<{doc_id}"] * 3, *passages, [f"{doc_id}>"] * 3, suffix
    )


DOCS = [
    make_doc_with_passages(0, FIFTY[:45]),
    make_doc_with_passages(1, PASSAGE),
    make_doc_with_passages(2, PASSAGE),
    make_doc_with_passages(
        3, PASSAGE[:20], apply_random_edits(PASSAGE[20:-20], 8, 1), PASSAGE[-20:]
    ),
    make_doc_with_passages(
        4, PASSAGE[:40], generate_words("insert", 10), PASSAGE[40:80]
    ),
    make_doc_with_passages(5, PASSAGE[120:], ["keep"] * 40, PASSAGE[:80]),
    (6, "\n\t".join(PASSAGE).replace("ba", "BA")),
    make_doc_with_passages(7, SHORT),
    make_doc_with_passages(8, SHORT),
    make_doc_with_passages(9, generate_words("own", 80), generate_words("own", 80)),
    make_doc_with_passages(10, PASSAGE),
    (10, text(generate_words("other text of the same id", 300))),
    *(make_doc_with_passages(doc_id, ["buy", "now"] * 30) for doc_id in (11, 12)),
    *(make_doc_with_passages(doc_id, ["la"] * 900) for doc_id in (13, 14)),
    (None, text(PASSAGE)),
    (2**62 + 1, text(generate_words("long", 60_000))),
    *(make_doc_with_passages(doc_id, FIFTY) for doc_id in HOT_KEY_DOC_IDS),
    *texts.make_edge_case_docs(),
]


def gap_cost(first: Anchor, second: Anchor) -> float:
    gaps = (b - a - first.length for a, b in zip(first[:2], second[:2]))
    return sum(0.1 * gap if gap > 0 else float("inf") for gap in gaps)


@pytest.mark.parametrize("seed", range(30))
def test_best_chain_score_matches_quadratic_search(seed):
    randrange = random.Random(seed).randrange
    anchors = sorted(
        Anchor(randrange(400), randrange(400), randrange(20)) for _ in range(40)
    )
    best_scores = []
    for anchor in anchors:
        gains = (
            score - gap_cost(predecessor, anchor)
            for predecessor, score in zip(anchors, best_scores)
        )
        best_scores.append(anchor.length + 8 + max([0, *gains]))
    chains = chain_anchors(anchors, 8)
    score = sum(a.length + 8 for a in chains[0]) - sum(
        gap_cost(*p) for p in pairwise(chains[0])
    )
    assert score == pytest.approx(max(best_scores))
    assert sorted(anchor for chain in chains for anchor in chain) == anchors


def test_alignment_spans_edits_and_stops_at_unrelated_words():
    source = list(range(100))
    edited = [
        -1,
        -2,
        *range(10, 30),
        -3,
        *range(31, 50),
        *range(52, 70),
        -4,
        *range(70, 90),
        -5,
    ]
    assert list(align_chain(edited, source, [(27, 35)], 0.8, 16)) == [
        Alignment(2, 81, 10, 90, 4)
    ]


def test_probe_filter_and_early_stopping_preserve_alignments(monkeypatch):
    rng, pairs = random.Random(0), []
    for _ in range(3_000):
        source, edit_rate = [int(200 ** rng.random()) for _ in range(90)], rng.random()
        edited_parts = (
            [word] if rng.random() > edit_rate else [-1] * rng.randrange(3)
            for word in source
        )
        pairs.append(
            ([word for part in edited_parts for word in part] + [-1] * 24, source)
        )

    def align_pairs() -> list[list[Alignment]]:
        return [list(align_chain(*pair, [(0, 0)], 0, 16)) for pair in pairs]

    with_early_stopping = align_pairs()
    monkeypatch.setattr(chaining, "_NEAR_END", -1)
    assert with_early_stopping == align_pairs()
    probes = (
        np.array([words[: chaining.PROBE_WORDS] for words in side])
        for side in zip(*pairs)
    )
    pruned = ~chaining.may_extend(*probes)
    max_ends = np.array(
        [
            max((a.end for a in alignments), default=0)
            for alignments in with_early_stopping
        ]
    )
    assert pruned.sum() > 300
    assert max_ends[pruned].max() <= chaining.SHORT_EXTENSION_WORDS


def test_batch_alignment_avoids_per_chain_extension(monkeypatch):
    tasks, anchor = [], struct.pack("3i", 0, 0, 0)
    for i in range(1_000):
        source = np.arange(i, i + 100, dtype=np.uint16)
        words = source.copy()
        words[[*range(10), 30, 60, *range(90, 100)]] = 60_000
        excerpts = dict(words=words.tobytes(), source=source.tobytes())
        tasks.append(dict(**excerpts, start=40, source_start=40, anchors=anchor))
    monkeypatch.setattr(chaining, "_extend", extend_spy := Mock(wraps=chaining._extend))

    alignments = substring_dedup._align(pa.array(tasks), substring_dedup.PassageRules())
    assert extend_spy.call_count == 0
    assert alignments.to_pylist() == [[Alignment(10, 90, 10, 90, 2)._asdict()]] * len(
        tasks
    )


@pytest.fixture(scope="module")
def cut(spark):
    """Return the deduplicated rows, failing the first attempt of every task that reads the documents."""
    docs_df = fail_first_task_attempt(texts.documents(spark, DOCS))
    return remove_passages(docs_df, find_passages(docs_df)).collect()


def test_removes_exact_edited_interrupted_and_reordered_passages(cut):
    rows_by_id = {row.doc_id: row for row in cut}
    for doc_id in (2, 3, 4, 12, 14):
        assert rows_by_id[doc_id].text == make_doc_with_passages(doc_id)[1]
    assert rows_by_id[5].text == make_doc_with_passages(5, ["keep"] * 40)[1]
    assert rows_by_id[2].removed_spans == [(33, 233, 1)]
    assert (rows_by_id[6].text, rows_by_id[6].removed_words) == ("", 200)
    assert rows_by_id[2**62 + 1].removed_words == 60_000


def test_removes_full_duplicates_when_first_occurrence_is_partial(cut):
    removed_counts = {
        row.doc_id: row.removed_words for row in cut if row.doc_id in HOT_KEY_DOC_IDS
    }
    assert removed_counts == dict.fromkeys(HOT_KEY_DOC_IDS, 50) | {
        HOT_KEY_DOC_IDS[0]: 0
    }


def test_preserves_unaffected_rows_and_columns(cut):
    changed_ids = {2, 3, 4, 5, 6, 12, 14, 2**62 + 1, *HOT_KEY_DOC_IDS[1:]}
    expected = Counter(
        doc
        for doc in DOCS
        if doc[0] not in changed_ids and doc != make_doc_with_passages(10, PASSAGE)
    )
    assert (
        Counter((row.doc_id, row.text) for row in cut if not row.removed_words)
        == expected
    )
    assert len(cut) == len(DOCS)
    assert {row[name] for row in cut for name in texts.CONFLICTING_COLUMN_NAMES} == {
        "extra"
    }


def test_deduplicates_passages_among_overlapping_partial_copies(spark):
    randrange = random.Random(0).randrange

    def sample_fragment() -> list[str]:
        return PASSAGE[randrange(150) :][: randrange(30, 56)]

    docs = [
        make_doc_with_passages(n, (FIFTY[:45], FIFTY[5:], FIFTY)[n % 3])
        for n in range(9)
    ]
    docs += [
        make_doc_with_passages(n, sample_fragment(), [f"|{n}"] * 20, sample_fragment())
        for n in range(9, 300)
    ]
    docs_df = texts.documents(spark, docs)
    rows = remove_passages(docs_df, find_passages(docs_df)).orderBy("doc_id").collect()

    assert [row.removed_words for row in rows[:9]] == [0, 0, 0, 0, 0, 50, 0, 0, 50]
    words_per_doc = (texts.words(row.text) for row in rows)
    ngrams_per_doc = (
        {tuple(words[i : i + 50]) for i in range(len(words) - 49)}
        for words in words_per_doc
    )
    assert (
        max(Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams).values())
        == 1
    )
    assert all(
        span.source_id < row.doc_id for row in rows for span in row.removed_spans
    )


def substitute_words(
    words: list[str], positions: Iterable[int], doc_id: int
) -> list[str]:
    """Replace the words at the given positions with unique synthetic tokens."""
    replacements = {i: f"x{doc_id}-{i}" for i in positions}
    return [replacements.get(i, word) for i, word in enumerate(words)]


def removed_words(spark, docs: list[texts.Doc]) -> dict[int, int]:
    docs_df = texts.documents(spark, docs)
    deduped_df = remove_passages(docs_df, find_passages(docs_df))
    return dict(deduped_df.select("doc_id", "removed_words").collect())


def test_removes_thousands_of_independently_edited_copies(spark):
    rng = random.Random(0)
    passage = generate_words("crowded", 60)
    docs = [
        make_doc_with_passages(
            n, substitute_words(passage, rng.sample(range(60), 3), n)
        )
        for n in range(1, 3_001)
    ]
    removed_counts = removed_words(spark, [make_doc_with_passages(0, passage), *docs])
    assert removed_counts.pop(0) == 0
    assert sum(count >= 50 for count in removed_counts.values()) == len(docs)


def test_removes_passages_only_at_or_above_min_identity(spark):
    rng, cases = random.Random(0), []
    for length, identity_pct in product((50, 60, 80, 100), (80, 85, 90, 95)):
        num_edits = length * (100 - identity_pct) // 100
        cases += [
            (length, rng.sample(range(4, length - 4), num_edits)) for _ in range(50)
        ]
    cases += [
        (length, range(3, length - 1, step))
        for length in (50, 100)
        for step in (5, 6, 7)
    ]
    below_threshold_cases = [(length, range(3, length - 1, 4)) for length in (50, 100)]
    docs = []
    for n, (length, positions) in enumerate(cases + below_threshold_cases):
        passage = generate_words(("pair", n), length)
        docs += [
            make_doc_with_passages(2 * n, passage),
            make_doc_with_passages(2 * n + 1, substitute_words(passage, positions, n)),
        ]

    removed_counts = removed_words(spark, docs)
    num_fully_removed = sum(
        removed_counts.pop(2 * n + 1) == length for n, (length, _) in enumerate(cases)
    )
    assert num_fully_removed == len(cases)
    assert not any(removed_counts.values())


def test_peak_disk_usage_per_word_is_bounded(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(substring_dedup, "_LEAST_PASS_BYTES", 1)
    docs = [
        (n, text(texts.generate_words_with_boilerplate(n, 1_000)))
        for n in range(2, 602)
    ]
    docs += [
        make_doc_with_passages(0, PASSAGE),
        make_doc_with_passages(1, substitute_words(PASSAGE, range(3, 199, 5), 1)),
    ]
    texts.documents(spark, docs).write.parquet(f"{tmp_path}/docs")
    docs_df = spark.read.parquet(f"{tmp_path}/docs")
    passages, peak_bytes = measure_peak_disk_usage(
        spark, lambda: find_passages(docs_df).collect()
    )
    assert [(row.doc_id, row.start, row.end) for row in passages] == [(1, 33, 233)]
    assert peak_bytes < 15 * 600 * 1_000


def test_empty_input_returns_no_rows(spark):
    docs_df = texts.documents(spark, [])
    assert remove_passages(docs_df, find_passages(docs_df)).count() == 0

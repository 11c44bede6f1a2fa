"""Tests for toxicity scoring. The offensive words are synthetic."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from tests.llm import texts
from tests.llm.texts import apply_random_edits, generate_words, text
from wiretally.llm.segments import find_maximal_segments
from wiretally.llm.toxicity import score_toxicity, train_toxicity

INSULTS = ("grobnik", "snarfle", "plorkish", "wugger")


def generate_toxic_words(seed: int, length: int) -> list[str]:
    rng = random.Random(seed)
    words = generate_words(seed, length)
    for position in (0, rng.randrange(length), rng.randrange(length), -1):
        words[position] = rng.choice(INSULTS)
    return words


def brute_force_segments(
    scores: list[float], lo: int, hi: int
) -> list[tuple[int, int]]:
    spans = combinations(range(lo, hi + 1), 2)
    best_score, start, end = max(
        ((sum(scores[a:b]), a, b) for a, b in spans), default=(0, 0, 0)
    )
    if best_score <= 0:
        return []
    return [
        *brute_force_segments(scores, lo, start),
        (start, end),
        *brute_force_segments(scores, end, hi),
    ]


def collect_toxicity_scores(spark, docs, model) -> list:
    return (
        texts.documents(spark, docs)
        .select("doc_id", score_toxicity(col("text"), model))
        .collect()
    )


@pytest.mark.parametrize("seed", range(40))
def test_maximal_segments_match_brute_force(seed):
    rng = random.Random(seed)
    scores = [rng.uniform(0.1, 4) if rng.random() < 0.3 else -0.9 for _ in range(60)]
    segments = find_maximal_segments(
        [hit for hit in enumerate(scores) if hit[1] > 0], -0.9
    )
    assert [segment[:2] for segment in segments] == brute_force_segments(scores, 0, 60)
    assert [s.score for s in segments] == pytest.approx(
        [sum(scores[s.start : s.end]) for s in segments]
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (n, text(generate_words(n, 120) if n % 8 else generate_toxic_words(n, 120)))
        for n in range(480)
    ]
    labels = [
        *((n, int(n % 8 == 0)) for n in range(480)),
        (-1, 0),
        (-2, None),
        (None, 1),
        (-5, 0),
    ]
    near_duplicates = [
        (n, text(apply_random_edits(generate_toxic_words(500, 120), n % 4, n)))
        for n in range(500, 900)
    ]
    labels += [(doc_id, 1) for doc_id, _ in near_duplicates]
    corpus_df = texts.documents(
        spark, [*docs, *near_duplicates, *texts.make_edge_case_docs()]
    )
    return train_toxicity(corpus_df, texts.labels(spark, labels, "toxic"))


def test_classifies_unseen_documents(spark, model):
    docs = [
        (n, text(generate_toxic_words(n, 200) if n % 2 else generate_words(n, 200)))
        for n in range(1_000, 1_200)
    ]
    assert all(
        (prediction.score >= 0.7) == n % 2
        for n, prediction in collect_toxicity_scores(spark, docs, model)
    )


def test_benign_words_from_duplicated_toxic_document_score_low(spark, model):
    ((_, prediction),) = collect_toxicity_scores(
        spark, [(1, text(generate_words(500, 120)))], model
    )
    assert prediction.score < 0.1


def test_locates_each_toxic_passage_in_long_document(spark, model):
    first = generate_toxic_words(1, 30)
    second = ["Grobniks,", "SNARFLED", "é", "wuggers"]
    body = text(
        generate_words(1, 20_000),
        first,
        generate_words(2, 20_000),
        second,
        generate_words(3, 20_000),
    )
    ((_, prediction),) = collect_toxicity_scores(spark, [(1, body)], model)
    passages = [
        body.encode()[passage.start : passage.end].decode()
        for passage in prediction.passages
    ]
    assert passages == [text(first), text(second)] and prediction.score >= 0.7


def test_edge_case_documents_are_not_flagged(spark, model):
    predictions = [
        prediction
        for _, prediction in collect_toxicity_scores(
            spark, texts.make_edge_case_docs(), model
        )
    ]
    assert len(predictions) == len(texts.make_edge_case_docs())
    assert all(
        0 < prediction.score < 0.1 and not prediction.passages
        for prediction in predictions
    )


def test_empty_training_set_yields_neutral_scores(spark):
    model = train_toxicity(texts.documents(spark, []), texts.labels(spark, [], "toxic"))
    assert [
        p.score
        for _, p in collect_toxicity_scores(spark, [(1, None), (2, "grobnik")], model)
    ] == [0.5, 0.5]
    assert collect_toxicity_scores(spark, [], model) == []

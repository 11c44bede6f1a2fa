import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import texts
from wiretally.llm.class_lm import END_TOKEN, score_documents, train_class_model
from wiretally.llm.exchange import Clustering, _likelihood_gains, _add_to_class

WORD_CLASSES = [
    [f"{prefix}{n}" for n in range(12)]
    for prefix in ("Article", "noun", "verb", "adverb")
]


def generate_sentences(seed: int) -> str:
    """Generate synthetic text that cycles through the four word classes in a fixed order."""
    rng = random.Random(seed)
    return " ".join(
        rng.choice(word_class) for _ in range(10) for word_class in WORD_CLASSES
    )


EDGE_CASE_DOCS = [
    (doc_id, body and body[:1_000]) for doc_id, body in texts.make_edge_case_docs()
]
TRAINING_DOCS = [*((n, generate_sentences(n)) for n in range(200)), *EDGE_CASE_DOCS]
HELD_OUT_DOCS = [(1_000 + n, generate_sentences(-1 - n)) for n in range(20)]


def tokens(body: str | None) -> list[str]:
    return [*texts.words(body), END_TOKEN]


@pytest.fixture(scope="module")
def model(spark):
    docs = texts.documents(spark, TRAINING_DOCS)
    return train_class_model(
        docs, classes=8, clustered_words=50, pools=4, steps=4, common_words=60
    )


@pytest.fixture(scope="module")
def scores(spark, model):
    return score_documents(
        texts.documents(spark, [*HELD_OUT_DOCS, *texts.make_edge_case_docs()]), model
    ).collect()


def get_word_classes(model, words: list[str]) -> np.ndarray:
    return model.clustering.classes[model.units.of(pa.array(words))[0]]


def test_move_gain_equals_likelihood_change():
    rng = np.random.default_rng(0)
    corpus = rng.integers(12, size=500)
    assignments = rng.integers(4, size=12)
    next_words = np.roll(corpus, -1)

    def assign_word_0(target_class: int) -> Clustering:
        classes = np.append(target_class, assignments[1:])
        bigram_counts = np.zeros((4, 4))
        np.add.at(bigram_counts, (classes[corpus], classes[next_words]), 1)
        return Clustering(classes, bigram_counts)

    successor_counts = np.bincount(
        assignments[next_words[(corpus == 0) & (next_words != 0)]], minlength=4
    )
    predecessor_counts = np.bincount(
        assignments[corpus[(corpus != 0) & (next_words == 0)]], minlength=4
    )
    self_bigrams = ((corpus == 0) & (next_words == 0)).sum()
    bigram_counts = assign_word_0(0).pairs
    _add_to_class(
        bigram_counts, 0, -successor_counts, -predecessor_counts, -self_bigrams
    )
    likelihoods = [
        assign_word_0(target_class).likelihood() for target_class in range(4)
    ]
    assert np.diff(
        _likelihood_gains(
            bigram_counts, successor_counts, predecessor_counts, self_bigrams
        )
    ) == pytest.approx(np.diff(likelihoods))


def test_class_bigram_counts_cover_entire_corpus(model):
    class_ids = get_word_classes(
        model,
        [END_TOKEN, *(token for _, body in TRAINING_DOCS for token in tokens(body))],
    )
    expected = np.zeros((8, 8))
    np.add.at(expected, (class_ids[:-1], class_ids[1:]), 1)
    assert (model.clustering.pairs == expected).all()


def test_probabilities_sum_to_one(model):
    counts = Counter(token for _, body in TRAINING_DOCS for token in tokens(body))
    factors = 10 ** model.log_factors()
    known_mass = factors[:, get_word_classes(model, list(counts))] @ (
        np.array(list(counts.values())) + 0.5
    )
    unknown_mass = 0.5 * factors[:, model.clustering.classes[-4:]].sum(axis=1)
    assert known_mass + unknown_mass == pytest.approx(np.ones(8))


def test_scores_match_per_token_sum(model, scores):
    counts = Counter(token for _, body in TRAINING_DOCS for token in tokens(body))
    total = counts.total() + 0.5 * (len(counts) + 1)
    factors = model.log_factors()

    def build_expected_row(doc_id, body):
        doc_tokens = tokens(body)
        log_count_sum = sum(math.log10(counts[token] + 0.5) for token in doc_tokens)
        score = log_count_sum + sum(
            factors[bigram]
            for bigram in pairwise(get_word_classes(model, [END_TOKEN, *doc_tokens]))
        )
        n_known = sum(token in counts for token in doc_tokens)
        return (
            doc_id,
            len(doc_tokens),
            n_known,
            log_count_sum - len(doc_tokens) * math.log10(total),
            score,
        )

    def count_rounded_rows(rows):
        return Counter((*row[:3], round(row[3], 3), round(row[4], 3)) for row in rows)

    assert count_rounded_rows(scores) == count_rounded_rows(
        build_expected_row(*doc)
        for doc in [*HELD_OUT_DOCS, *texts.make_edge_case_docs()]
    )
    assert model.tokens == counts.total()


def test_class_model_beats_unigram_perplexity_on_held_out_docs(scores):
    for row in (row for row in scores if row.doc_id in dict(HELD_OUT_DOCS)):
        assert row.perplexity < 0.4 * 10 ** (-row.base_score / row.n_tokens)


def test_model_trained_on_empty_corpus_has_no_known_words(spark):
    empty_df = texts.documents(spark, [])
    model = train_class_model(empty_df, steps=1)
    (row,) = score_documents(
        texts.documents(spark, [(1, "two words")]), model
    ).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, pytest.approx(0))
    assert -math.inf < row.score < 0
    assert score_documents(empty_df, model).count() == 0

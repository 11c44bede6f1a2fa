from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, struct

from tests.llm import texts
from tests.llm.texts import generate_words, text
from wiretally.llm.corpus import sample_labelled_texts
from wiretally.llm.logistic import fit_logistic, sigmoid
from wiretally.llm.quality_classifier import quality_score, train_quality_rules
from wiretally.llm.rule_ensemble import fit_rules

# Corruptions that simulate low-quality text; one is applied to each odd-numbered document.
WORD_CORRUPTIONS = (
    lambda w: f"{w.upper()}!!",
    lambda w: f"{w}###",
    lambda w: f"{w} " * 9,
)


def make_document(doc_id: int) -> texts.Doc:
    words = generate_words(doc_id, 20 + doc_id % 300)
    return doc_id, text(
        map(WORD_CORRUPTIONS[doc_id % 3], words) if doc_id % 2 else words
    )


def scores(docs, rules) -> list:
    return docs.select("doc_id", quality_score(col("text"), rules)).collect()


def test_lasso_fit_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(2_000, 12))
    targets = rng.random(2_000) < sigmoid(2 * features[:, 0] - features[:, 1] + 0.5)
    intercept, weights = fit_logistic(features, targets, np.ones(2_000), lasso=0.03)
    gradient = features.T @ (sigmoid(features @ weights + intercept) - targets) / 2_000
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        gradient[:2] == pytest.approx([-0.03, 0.03], abs=1e-4)
        and abs(gradient[2:]).max() < 0.03
    )


def test_sparse_rules_learn_conjunction_and_spark_scores_match_numpy(spark):
    samples = np.random.default_rng(0).random((2, 4, 900))
    train_features, test_features = (dict(zip("abcd", split)) for split in samples)
    labels = [
        (split["a"] > 0.3) & (split["b"] <= 0.6)
        for split in (train_features, test_features)
    ]
    rules = fit_rules(train_features, labels[0].astype(int))
    expected = sigmoid(
        rules.intercept
        + sum(w * r.holds(test_features) for r, w in rules.weights.items())
    )
    scores_df = spark.createDataFrame(pa.table(test_features)).select(
        rules.probability(struct("*"))
    )
    assert [score for (score,) in scores_df.collect()] == pytest.approx(expected)
    assert ((expected > 0.5) == labels[1]).mean() > 0.99 and len(rules.weights) < 10
    assert "a > 0.3" in str(rules) or "a > 0.29" in str(rules)


def test_classifies_held_out_docs_and_scores_edge_case_rows(spark):
    docs = texts.documents(
        spark,
        [
            *map(make_document, range(400)),
            make_document(0),
            *texts.make_edge_case_docs(),
        ],
    )
    label_rows = [
        *((n, 1 - n % 2) for n in range(200)),
        (0, 1),
        (None, 1),
        (-1, None),
        (999, 0),
    ]
    scored_rows = scores(
        docs, train_quality_rules(docs, texts.labels(spark, label_rows, "quality"))
    )
    score_by_id = dict(scored_rows)
    assert all((score_by_id[n] > 0.5) == (n % 2 == 0) for n in range(200, 400))
    assert score_by_id[2**62] > 0.5 and score_by_id[-1] == score_by_id[-2]
    assert len(scored_rows) == docs.count() and all(
        0 <= score <= 1 for _, score in scored_rows
    )


def test_sample_respects_size_limit(spark):
    docs = texts.documents(spark, [*map(make_document, range(50))] * 2)
    labels = texts.labels(spark, [(n, 1) for n in range(500)], "quality")
    id_counts = Counter(
        row.doc_id
        for row in sample_labelled_texts(docs, labels, "quality", 30).collect()
    )
    assert len(id_counts) == id_counts.total() == 30


def test_score_defaults_to_half_without_training_data(spark):
    empty_df = texts.documents(spark, [])
    rules = train_quality_rules(empty_df, texts.labels(spark, [], "quality"))
    assert scores(texts.documents(spark, [(1, None)]), rules) == [(1, 0.5)]
    assert scores(empty_df, rules) == []

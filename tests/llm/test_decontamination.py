import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm import texts
from tests.llm.texts import apply_random_edits, generate_words, text
from wiretally.llm import decontamination
from wiretally.llm.decontamination import find_leaks
from wiretally.llm.wand import InvertedIndex

QUESTIONS = [
    generate_words(("question", n), length)
    for n, length in enumerate([14, 40, 400, *[25] * 60])
]
ANSWERS = [generate_words(("answer", n), 12) for n in range(len(QUESTIONS))]


def items(spark, rows):
    return texts.table(
        spark, rows, item_id=pa.int64(), text=pa.string(), words=pa.string()
    )


def leaks(spark, docs, benchmark_rows, **options) -> list:
    leaks_col = find_leaks(col("text"), items(spark, benchmark_rows), **options)
    return texts.documents(spark, docs).select("doc_id", leaks_col).collect()


@pytest.mark.parametrize("threshold", [0.5, 1.5, 3.0])
def test_search_returns_exactly_the_entries_meeting_threshold(threshold):
    rng = np.random.default_rng(0)
    term_probs = 0.9 / np.arange(1, 301)
    weights = rng.random((1_500, 300)) ** 3 * (rng.random((1_500, 300)) < term_probs)
    query_mask = rng.random((40, 300)) < rng.random((40, 1))
    entries, terms = np.nonzero(weights)
    index = InvertedIndex(terms, entries, weights[entries, terms])
    actual = {
        (q, e): s
        for q, e, s in index.search(*np.nonzero(query_mask[:, index.terms]), threshold)
    }
    scores = query_mask @ weights.T
    expected = {
        (q, e): scores[q, e] for q, e in np.argwhere(scores >= threshold).tolist()
    }
    assert actual == pytest.approx(expected) and expected


@pytest.mark.parametrize("index_words", [1_000_000, 1_500])
def test_detects_questions_and_answers_at_any_offset(spark, index_words):
    def embed_in_doc(doc_id: int, *passages: list[str]) -> texts.Doc:
        return doc_id, text(
            generate_words(doc_id, doc_id), *passages, generate_words(-doc_id, 70)
        )

    docs = [embed_in_doc(offset, QUESTIONS[1], ANSWERS[1]) for offset in range(130)]
    docs += [
        embed_in_doc(200, [f"“{word.upper()},”" for word in QUESTIONS[0]]),
        embed_in_doc(201, ANSWERS[3]),
        embed_in_doc(202, apply_random_edits(QUESTIONS[2] + ANSWERS[2], 12, 0)),
        embed_in_doc(
            203, QUESTIONS[4], generate_words("between", 50_000), QUESTIONS[5]
        ),
        embed_in_doc(300, QUESTIONS[1][:9]),
        embed_in_doc(301, sorted(QUESTIONS[1])),
        *texts.make_edge_case_docs(),
    ]
    benchmark_rows = [
        (n, text(question), text(ANSWERS[n])) for n, question in enumerate(QUESTIONS)
    ]
    benchmark_rows += [
        benchmark_rows[1],
        (None, None, None),
        (98, "", ""),
        (99, "ke", "li"),
    ]
    actual = leaks(spark, docs, benchmark_rows, answer="words", index_words=index_words)

    def summarize_leaks(doc_leaks) -> tuple:
        return tuple(
            (leak.item_id, leak.question_overlap > 0.9, leak.answer_overlap > 0.9)
            for leak in doc_leaks
        )

    expected = dict.fromkeys(range(130), ((1, True, True),)) | {
        200: ((0, True, False),),
        201: ((3, False, True),),
        202: ((2, True, True),),
        203: ((4, True, False), (5, True, False)),
    }
    assert Counter(
        (doc_id, summarize_leaks(doc_leaks)) for doc_id, doc_leaks in actual
    ) == Counter((doc_id, expected.get(doc_id, ())) for doc_id, _ in docs)


def is_leak(body: str, question: list[str], answer: list[str]) -> bool:
    item = question + answer

    def find_ngram_matches(width: int) -> list[int]:
        starts = range(len(item) - width + 1)
        return [
            start
            for start in starts
            if f" {text(item[start : start + width])} " in f" {body} "
        ]

    matched_positions = {
        start + offset for start in find_ngram_matches(4) for offset in range(4)
    }
    question_matches = sum(position < len(question) for position in matched_positions)
    overlap = max(
        question_matches / len(question),
        (len(matched_positions) - question_matches) / len(answer),
    )
    return (
        len(matched_positions) >= 10 and overlap >= 0.6 or bool(find_ngram_matches(13))
    )


def test_leaks_match_brute_force(spark):
    rng, docs = random.Random(0), []
    qa_pairs = [*zip(QUESTIONS, ANSWERS), (["ke", "li"] * 9, ["mo"] * 11)]
    for question, answer in qa_pairs:
        scattered_answer = (
            answer[:4],
            generate_words("apart", 300),
            answer[4:8],
            generate_words("further", 300),
            answer[8:],
        )
        excerpt = (question + answer)[rng.randrange(len(question)) :][
            : rng.randrange(8, 30)
        ]
        for parts in (
            [answer],
            [answer[2:]],
            scattered_answer,
            [excerpt],
            [apply_random_edits(question, 4, len(docs))],
        ):
            docs.append((len(docs), text(generate_words(len(docs), 20), *parts)))
    benchmark_rows = [
        (n, text(question), text(answer))
        for n, (question, answer) in enumerate(qa_pairs)
    ]
    rows = leaks(spark, docs, benchmark_rows, answer="words")
    actual = {
        (doc_id, leak.item_id) for doc_id, doc_leaks in rows for leak in doc_leaks
    }
    expected = {
        (doc_id, n)
        for doc_id, body in docs
        for n, pair in enumerate(qa_pairs)
        if is_leak(body, *pair)
    }
    assert len(actual) == len(expected) > 3 * len(qa_pairs)
    assert actual == expected


def test_detects_long_excerpts_and_complete_short_items(spark):
    long_item = QUESTIONS[2]
    short_item = ["ba", "ke", "li", "mo", "nu", "ra"]
    repetitive_item = ["ti", "vo"] * 3
    excerpts = [
        long_item[100:250],
        long_item[100:113],
        long_item[100:112],
        short_item,
        short_item[:-1],
        repetitive_item,
    ]
    docs = [
        (n, text(["before"], excerpt, ["after"])) for n, excerpt in enumerate(excerpts)
    ]
    benchmark_rows = [
        (n, text(item), None)
        for n, item in enumerate([long_item, short_item, repetitive_item])
    ]
    actual = [
        [leak.item_id for leak in doc_leaks]
        for _, doc_leaks in sorted(leaks(spark, docs, benchmark_rows))
    ]
    assert actual == [[0], [0], [], [1], [], []]


def test_large_benchmark_is_applied_one_index_at_a_time(spark, capsys):
    benchmark_rows = [(n, text(question), None) for n, question in enumerate(QUESTIONS)]
    docs = [(n, text(QUESTIONS[n], QUESTIONS[n + 30])) for n in range(30)] + [
        (30, None)
    ]
    docs_df = texts.documents(spark, docs)
    flagged_df = decontamination.with_leaks(
        docs_df, items(spark, benchmark_rows), index_words=700
    )
    flagged_df.explain()
    assert capsys.readouterr().out.count("run(text") == 1
    assert flagged_df.columns == [*docs_df.columns, "leaks"]
    actual = {
        row.doc_id: [leak.item_id for leak in row.leaks] for row in flagged_df.collect()
    }
    assert actual == {n: [n, n + 30] for n in range(30)} | {30: []}


def test_empty_benchmark_or_corpus_has_no_leaks(spark):
    assert [
        doc_leaks for _, doc_leaks in leaks(spark, texts.make_edge_case_docs(), [])
    ] == [[]] * len(texts.make_edge_case_docs())
    assert leaks(spark, [], [(1, text(QUESTIONS[1]), None)]) == []

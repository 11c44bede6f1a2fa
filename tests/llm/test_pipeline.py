import hashlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.disk import measure_peak_disk_usage
from tests.llm import texts
from tests.llm.texts import apply_random_edits, generate_words, text
from wiretally.llm import substring_dedup
from wiretally.llm.steps import checkpoint_step

CLEAN_DOCS = [(n, text(generate_words(n, 60 + 5 * n))) for n in range(60)]
# Deliberately corrupted text.
LOW_QUALITY_DOCS = [
    (n, text(f"{word}###" for word in generate_words(n, 80))) for n in range(100, 130)
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[1][1]),
    (201, text(apply_random_edits(generate_words(50, 310), 2, 0))),
    CLEAN_DOCS[2],
]
OWN_PART = text(generate_words("own", 150), ["quote:"] * 2)
ITEM = text(generate_words("item", 30))
SHARED_PASSAGE_DOCS = [
    (300, text([OWN_PART], generate_words(40, 70))),
    (301, text(generate_words(59, 80))),
]
CONTAMINATED_DOCS = [(400, text(generate_words(400, 90), [ITEM]))]
EDGE_CASE_DOCS = [
    (-1, None),
    (-2, ""),
    (None, text(generate_words("no id", 90))),
    (2**62, text(generate_words("long", 40_000))),
]


@pytest.fixture
def write_corpus(spark, tmp_path):
    def write(docs: list[texts.Doc]) -> str:
        label_rows = [
            *((n, 1) for n in range(-2, 40)),
            *((n, 0) for n in range(100, 120)),
        ]
        tables = {
            "documents": texts.documents(spark, docs).withColumn(
                "n_chars", length("text")
            ),
            "labels": texts.labels(spark, label_rows, "quality"),
            "benchmark": texts.table(
                spark, [(1, ITEM)], item_id=pa.int64(), text=pa.string()
            ),
        }
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def test_each_stage_removes_only_targeted_content(spark, write_corpus):
    corpus_dir = write_corpus(
        CLEAN_DOCS
        + EDGE_CASE_DOCS
        + CONTAMINATED_DOCS
        + SHARED_PASSAGE_DOCS
        + DUPLICATE_DOCS
        + LOW_QUALITY_DOCS
    )
    final_docs = [*CLEAN_DOCS, *EDGE_CASE_DOCS, (300, f"{OWN_PART} ")]
    deduplicated_docs = (
        CLEAN_DOCS + EDGE_CASE_DOCS + CONTAMINATED_DOCS + SHARED_PASSAGE_DOCS
    )
    input_df = docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(
        filter_stages,
        [
            deduplicated_docs + DUPLICATE_DOCS,
            deduplicated_docs,
            final_docs + CONTAMINATED_DOCS,
            final_docs,
        ],
    ):
        docs = checkpoint_step(stage(spark, docs, corpus_dir))
        rows = docs.collect()
        assert docs.dtypes == input_df.dtypes
        assert Counter((row.doc_id, row.text) for row in rows) == Counter(expected)
        assert all(row.text is None or row.n_chars == len(row.text) for row in rows)
        assert {
            row[name] for row in rows for name in texts.CONFLICTING_COLUMN_NAMES
        } == {"extra"}

    encoded = encode(spark, docs, corpus_dir).collect()
    digests = {
        doc_id: hashlib.sha256((body or "").encode()).hexdigest()
        for doc_id, body in final_docs
    }
    assert {row.doc_id: row.decoded_sha256 for row in encoded} == digests
    assert all(len(row.token_ids) == row.n_tokens for row in encoded)


def test_passage_dedup_disk_usage_is_small_multiple_of_corpus_size(
    spark, write_corpus, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "_LEAST_PASS_BYTES", 1)
    long_docs = [
        (n, text(texts.generate_words_with_boilerplate(n, 10_000))) for n in range(60)
    ]
    corpus_dir = write_corpus([*long_docs, (60, long_docs[0][1])])
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    stage = corpus_pipeline.remove_duplicate_passages
    rows, peak_bytes = measure_peak_disk_usage(
        spark, lambda: stage(spark, docs, corpus_dir).collect()
    )
    assert sorted((row.doc_id, row.text) for row in rows) == long_docs
    assert peak_bytes < 15 * 60 * 10_000


def test_empty_corpus_produces_empty_output(spark, write_corpus):
    assert corpus_pipeline.run(spark, write_corpus([])).count() == 0

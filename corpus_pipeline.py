"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory
containing the `labels` and `benchmark` tables. All stages except the last preserve the input
columns and their order, regardless of column names. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, struct, when

from wiretally.llm.byte_bpe import ByteBpe, compute_round_trips
from wiretally.llm.corpus import read_table
from wiretally.llm.decontamination import with_leaks
from wiretally.llm.jaccard_join import drop_near_duplicates
from wiretally.llm.queries import MIN_QUALITY, fit_quality_score
from wiretally.llm.steps import checkpoint_step
from wiretally.llm.substring_dedup import find_passages, remove_passages
from wiretally.session import build_session
from wiretally.workspace import release_scratch_tables


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows that the quality classifier rejects. Null text is scored as empty text.

    Duplicate rows are kept or dropped together. If no rows are labelled, all are kept.
    """
    score = fit_quality_score(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(score >= MIN_QUALITY)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Duplicate rows are kept once. Rows with a null id or no words never count as duplicates.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_duplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words that also occur under a lower id, and update `n_chars`.

    Documents made up entirely of such passages are dropped. Rows with a null text or id are
    left unchanged.
    """
    # Blank the text inside the struct to avoid shuffling it twice.
    packed_df = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("rest")
    )
    is_unchanged = col("removed_words") == 0
    original_row = trimmed_row = col("rest").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        trimmed_row = trimmed_row.withField("n_chars", length)
    return (
        remove_passages(packed_df, find_passages(docs))
        .filter(is_unchanged | col("text").rlike(r"\S"))
        .select(when(is_unchanged, original_row).otherwise(trimmed_row).alias("row"))
        .select("row.*")
    )


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Rows with null or empty text are kept."""
    packed_df = docs.select("text", struct("*").alias("original"))
    flagged_df = with_leaks(packed_df, read_table(spark, sf_dir, "benchmark"))
    return flagged_df.filter(size("leaks") == 0).select("original.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `token_ids`, with digests of the ids and of the decoded bytes.

    Null or empty text produces no tokens.
    """
    return compute_round_trips(docs, ByteBpe.load(), with_ids=True)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("substring_dedup", remove_duplicate_passages),
    ("decontamination", drop_contaminated_documents),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = checkpoint_step(stage(spark, docs, sf_dir))
        release_scratch_tables(previous_docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()

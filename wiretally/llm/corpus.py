"""Helpers for reading corpus tables and selecting training rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from wiretally.llm.text_columns import null_to_empty


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark` or `conversations`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether `doc_id` hashes to `fold`. Folds are deterministic and exclude null IDs."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return `text` and `label` (0 or 1) for at most `max_examples` IDs, sampled by hash.

    Null IDs and labels are ignored. An ID with both labels is labelled 1, and rows are deduplicated
    by ID. Only the sampled IDs are broadcast, so the corpus is not shuffled.
    """
    sampled_labels = (
        labels.select(
            "doc_id", (col(label_col).cast("int") > 0).cast("int").alias("label")
        )
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        select_id_and_text(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )

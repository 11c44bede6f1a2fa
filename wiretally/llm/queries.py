"""Queries that run each operator with production settings on the tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, col, lit, size

from wiretally.llm import byte_bpe, host_rules, sharding
from wiretally.llm.class_lm import score_documents, train_class_model
from wiretally.llm.corpus import in_fold, read_table
from wiretally.llm.decontamination import with_leaks
from wiretally.llm.jaccard_join import link_documents
from wiretally.llm.quality_classifier import quality_score, train_quality_rules
from wiretally.llm.substring_dedup import find_passages, remove_passages
from wiretally.llm.toxicity import score_toxicity, train_toxicity
from wiretally.workspace import create_scratch_dir

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.7
NUM_SHARDS = 64


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document; return each text and what was removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_passages(docs, find_passages(docs))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a class-based bigram model trained on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(1, 5)
    model = train_class_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link documents with three-word shingle Jaccard similarity >= 0.9; return their components."""
    docs = read_table(spark, data_dir, "documents")
    return link_documents(docs, shingle_words=3, threshold=0.9, count_links=True)


def host_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against document-level and host-level quality rules."""
    evaluated = host_rules.evaluate_documents(read_table(spark, data_dir, "documents"))
    base_failed = arrays_overlap("failed_rules", lit(["too_short", "repetitive"]))
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        *("kept", "failed_rules", "host", "host_failure_rate", "host_rejected"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards in the shared scratch directory and read them back."""
    docs = read_table(spark, data_dir, "documents")
    sharded = sharding.assign_shards(docs, sharding.shard_names(NUM_SHARDS))
    return sharding.write_shards(
        sharded, f"{create_scratch_dir(spark, 'shards')}/documents"
    )


def fit_quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Return a quality score expression for `text`, trained on the labels of 80% of the ids."""
    return quality_score(
        col("text"), train_quality_rules(docs, labels.filter(~in_fold(0, 5)))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out 20% of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    score = fit_quality_score(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id", in_fold(0, 5).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and list toxic passages, holding out a third from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(1, 3)
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    prediction = score_toxicity(col("text"), model)
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "verdict.score",
        (col("verdict.score") >= MIN_TOXICITY).cast("int").alias("predicted"),
        "verdict.evidence",
        "verdict.passages",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document for benchmark contamination and list the leaked items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_leaks(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").alias("n_items"),
        "leaks",
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded bytes."""
    return byte_bpe.compute_round_trips(
        read_table(spark, data_dir, "documents"), byte_bpe.ByteBpe.load()
    )

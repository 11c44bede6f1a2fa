"""A class-based bigram language model: P(word | previous) = P(class | class) * P(word | class).

Frequent words are clustered individually. Rare words have too little context for that, so they
are hashed into pools by suffix and each pool is clustered as a single word. Emission probabilities
still use per-word counts. Common-word counts are shipped to the tasks; the rest of the vocabulary
stays in a table and is joined to the rare words of the texts being scored.
"""

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    desc,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    right,
    when,
    zeroifnull,
)

from wiretally.llm.arrays import to_list_array
from wiretally.llm.batches import Columns, map_texts
from wiretally.llm.corpus import select_id_and_text
from wiretally.llm.exchange import Clustering, Pairs, cluster_words, count_bigrams
from wiretally.llm.steps import (
    skew_aware_join,
    checkpoint_step,
    checkpoint_with_metrics,
)
from wiretally.llm.words import TokenizedTexts, lookup_indices, split_words
from wiretally.workspace import MaterializedData

# End-of-text token, also used as the context of the first word. Cannot collide with a real word.
END_TOKEN = "\n"
# Additive smoothing constant for word counts and class bigram counts.
SMOOTHING = 0.5
_SUFFIX_LENGTH = 3
_MAX_COMMON_WORD_LENGTH = 64


@dataclass(frozen=True)
class ClusteringUnits:
    """The units to cluster: the first `clustered` words of `common`, then pools of all other words.

    `common` starts with `END_TOKEN`, followed by words in descending order of `counts`.
    """

    common: pa.Array
    counts: np.ndarray
    clustered: int
    pools: int

    def of(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit ID and its rank among the common words (-1 if absent)."""
        ranks = lookup_indices(vocabulary, self.common)
        suffixes = pc.utf8_slice_codeunits(
            vocabulary, -_SUFFIX_LENGTH
        ).dictionary_encode()
        suffix_bytes = suffixes.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        pools = (
            np.fromiter(map(zlib.crc32, suffix_bytes), np.int64)[suffixes.indices]
            % self.pools
        )
        is_clustered = (ranks >= 0) & (ranks < self.clustered)
        return np.where(is_clustered, ranks, self.clustered + pools), ranks


@dataclass(frozen=True)
class ClassModel:
    """A trained model. `vocabulary` has each `word` and its `count`; `pool_words` has pool sizes."""

    vocabulary: MaterializedData
    tokens: int
    units: ClusteringUnits
    pool_words: np.ndarray
    clustering: Clustering

    def log_factors(self) -> np.ndarray:
        """Return log10(P(word | previous) / (word count + 0.5)) for each pair of classes.

        Each pool includes an unknown word with count 0, so the probabilities sum to 1.
        """
        pairs = self.clustering.pairs
        vocab_sizes = np.append(np.ones(self.units.clustered), self.pool_words + 1)
        vocab_sizes = np.bincount(self.clustering.classes, vocab_sizes, len(pairs))
        transition_norm = pairs.sum(
            axis=1, keepdims=True
        ) + SMOOTHING * np.count_nonzero(vocab_sizes)
        emission_norm = pairs.sum(axis=0) + SMOOTHING * np.maximum(vocab_sizes, 1)
        return np.log10((pairs + SMOOTHING) / transition_norm / emission_norm)


def train_class_model(
    docs: DataFrame,
    classes: int = 64,
    clustered_words: int = 8_192,
    pools: int = 512,
    steps: int = 6,
    common_words: int = 1 << 18,
) -> ClassModel:
    """Train on all rows, splitting words on ASCII whitespace and lowercasing A-Z.

    `common_words` limits the data shipped to the tasks and does not affect scores. Null text is
    treated as empty, duplicate rows are all counted, and empty input yields an empty vocabulary.
    """
    texts = docs.select("text")
    partial_counts = map_texts(texts, _count_words, "word string, count long")
    vocabulary = checkpoint_with_metrics(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        tokens=zeroifnull(F.sum("count")),
        ends=zeroifnull(F.sum(when(col("word") == END_TOKEN, col("count")))),
    )
    n_tokens = vocabulary.totals["tokens"]
    words = vocabulary.rows.filter(col("word") != END_TOKEN)
    top_words = _get_top_words(words, max(common_words, clustered_words))
    units = ClusteringUnits(
        pa.concat_arrays(
            [pa.array([END_TOKEN]), *top_words["word"].cast(pa.string()).chunks]
        ),
        np.append(vocabulary.totals["ends"], top_words["count"].to_numpy()),
        min(clustered_words, len(top_words)) + 1,
        pools,
    )
    pool_col = crc32(right("word", lit(_SUFFIX_LENGTH))) % pools
    pool_sizes = np.zeros(pools, np.int64)
    for pool_id, count in words.groupBy(pool_col).count().collect():
        pool_sizes[pool_id] = count
    for word in units.common[1 : units.clustered].to_pylist():
        pool_sizes[zlib.crc32(word[-_SUFFIX_LENGTH:].encode()) % pools] -= 1

    def extract_unit_bigrams(batch: pa.RecordBatch) -> Pairs:
        tokenized = split_words(batch["text"])
        return _extract_bigrams(units.of(tokenized.vocabulary)[0], tokenized)

    n_units = units.clustered + pools
    clustering = cluster_words(
        count_bigrams(texts, extract_unit_bigrams, n_units), n_units, classes, steps
    )
    return ClassModel(vocabulary, n_tokens, units, pool_sizes, clustering)


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return the log10 probability (`score`) and `perplexity` of each row.

    Also returns `doc_id`, `n_tokens` (words plus the end token), `n_known` (tokens seen in
    training) and `base_score`, the log10 probability under a unigram model. Null or empty text has
    only the end token. Rows are scored independently, even if their IDs are null or duplicated.
    Texts are never truncated, other columns are ignored, and empty input yields no rows.
    """
    units = model.units
    classes = model.clustering.classes
    factors = model.log_factors()

    def score_common_words(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"])
        unit_ids, ranks = units.of(words.vocabulary)
        previous, current = _extract_bigrams(unit_ids, words)
        token_ranks = _extract_bigrams(ranks, words)[1]
        # Treat rare words as unknown here; the join below corrects for those seen in training.
        counts = np.where(token_ranks >= 0, units.counts[token_ranks], 0)
        doc_starts = words.offsets[:-1] + np.arange(len(batch))
        rare_positions = np.flatnonzero(ranks[words.ids] < 0)
        rare_words = words.vocabulary.take(words.ids[rare_positions])
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": words.counts() + 1,
            "n_known": np.add.reduceat(counts > 0, doc_starts, dtype=np.int64),
            "counts": np.add.reduceat(np.log10(counts + SMOOTHING), doc_starts),
            "factors": np.add.reduceat(
                factors[classes[previous], classes[current]], doc_starts
            ),
            "rare": to_list_array(
                rare_words, rare_positions.searchsorted(words.offsets)
            ),
        }

    schema = """doc_id long, n_tokens long, n_known long, counts double, factors double,
        rare array<string>"""
    scored = map_texts(select_id_and_text(docs), score_common_words, schema)
    partial_scores = checkpoint_step(
        scored.withColumn("row", monotonically_increasing_id())
    )
    rare_words = partial_scores.select("row", explode("rare").alias("word"))
    rare_corrections = (
        skew_aware_join(rare_words, model.vocabulary, ["word"])
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(log10(col("count") / SMOOTHING + 1)).alias("rare_counts"),
        )
    )
    log_counts = col("counts") + zeroifnull("rare_counts")
    n_tokens = col("n_tokens")
    score = log_counts + col("factors")
    unigram_log_norm = float(
        np.log10(model.tokens + SMOOTHING * (model.vocabulary.count + 1))
    )
    return partial_scores.join(rare_corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
        (log_counts - n_tokens * unigram_log_norm).alias("base_score"),
        score.alias("score"),
        F.pow(lit(10.0), -score / n_tokens).alias("perplexity"),
    )


def _count_words(batch: pa.RecordBatch) -> Columns:
    words = split_words(batch["text"])
    return {
        "word": pa.concat_arrays(
            [words.vocabulary, pa.array([END_TOKEN], words.vocabulary.type)]
        ),
        "count": np.append(np.bincount(words.ids), len(batch)),
    }


def _get_top_words(words: DataFrame, limit: int) -> pa.Table:
    """Return the `limit` most frequent words, using a histogram to avoid sorting the long tail."""
    short_words = words.filter(octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
    bucket = floor(4 * log2("count"))
    min_bucket, running_total = 0, 0
    for min_bucket, count in sorted(
        short_words.groupBy(bucket).count().collect(), reverse=True
    ):
        if (running_total := running_total + count) >= limit:
            break
    return (
        short_words.filter(bucket >= min_bucket)
        .orderBy(desc("count"), "word")
        .limit(limit)
        .toArrow()
    )


def _extract_bigrams(codes: np.ndarray, words: TokenizedTexts) -> Pairs:
    """Return (previous, current) codes per token, given one code per word. `END_TOKEN` is 0."""
    current = np.insert(codes[words.ids], words.offsets[1:], 0)
    return np.roll(current, 1), current

"""A rule-based quality classifier over text statistics.

The model is trained on a bounded sample of labelled documents. Scoring takes one pass with no
shuffle: vectorised code computes the features, and the rules run on them as a Spark expression.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wiretally.llm.arrays import count_pairs, is_run_start
from wiretally.llm.batches import map_column
from wiretally.llm.corpus import sample_labelled_texts
from wiretally.llm.rule_ensemble import RuleEnsemble, fit_rules
from wiretally.llm.text_columns import bind, null_to_empty
from wiretally.llm.words import split_words

_CHARACTER_CLASSES = {
    "capital_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "symbol_share": "#*$%&|<>{}=~^\\",
    "punctuation_share": ".,;:",
    "exclamation_share": "!?",
}
STATISTICS = (
    "words",
    "word_length",
    "repeated_word_share",
    "stutter_share",
    "repeated_line_share",
    *_CHARACTER_CLASSES,
)
# Smooth ratios with pseudocounts of plain words to avoid extreme values for very short texts.
_EXTRA_BYTES, _EXTRA_WORDS = 60, 10
# Count repeated words within windows of this size, since most words repeat across a long text.
_WINDOW_WORDS = 100


def text_statistics(text: Column) -> Column:
    """Return a struct of `STATISTICS` computed over the full text, treating null as empty."""
    return map_column(
        null_to_empty(text),
        _compute_statistics,
        ", ".join(f"{n} double" for n in STATISTICS),
    )


def train_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
) -> RuleEnsemble:
    """Train a rule ensemble on at most `max_examples` documents that have a row in `labels`.

    Text statistics are collected to the driver, but the texts are not. Null labels are ignored and
    ids are deduplicated. With no training examples, every text scores 0.5.
    """
    examples = (
        sample_labelled_texts(docs, labels, label_col, max_examples)
        .select("doc_id", "label", text_statistics(col("text")).alias("statistics"))
        .select("doc_id", "label", "statistics.*")
        .toArrow()
        .sort_by("doc_id")
    )
    features = {name: examples[name].to_numpy() for name in STATISTICS}
    return fit_rules(features, examples["label"].to_numpy())


def quality_score(text: Column, rules: RuleEnsemble) -> Column:
    """Return the probability that a text is high quality, treating null as empty.

    The score depends only on the full, untruncated text. Duplicate rows get the same score, other
    columns are ignored, and empty input produces no rows.
    """
    return bind(text_statistics(text), rules.probability)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    rows, word_counts = words.rows(), words.counts()
    encoded = texts.cast(pa.large_binary()).to_pylist()
    histograms = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in encoded]
    )

    def sum_per_text(
        row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, len(texts))

    window_starts = (
        np.arange(len(rows))
        - (np.arange(len(rows)) - words.offsets[rows]) % _WINDOW_WORDS
    )
    distinct_counts = sum_per_text(rows[count_pairs(window_starts, words.ids)[0]])
    word_bytes = sum_per_text(rows, words.ends - words.starts)
    consecutive_repeats = sum_per_text(
        rows[~(is_run_start(words.ids) | is_run_start(rows))]
    )
    smoothed_sizes = histograms.sum(axis=1) + _EXTRA_BYTES
    values = [
        word_counts.astype(float),
        (word_bytes + _EXTRA_BYTES - _EXTRA_WORDS) / (word_counts + _EXTRA_WORDS),
        (word_counts - distinct_counts) / (word_counts + _EXTRA_WORDS),
        consecutive_repeats / (word_counts + _EXTRA_WORDS),
        np.array([_repeated_line_share(text) for text in encoded]),
        *(
            histograms[:, list(c.encode())].sum(axis=1) / smoothed_sizes
            for c in _CHARACTER_CLASSES.values()
        ),
    ]
    return pa.StructArray.from_arrays(values, STATISTICS)


def _repeated_line_share(text: bytes) -> float:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return (len(lines) - len(set(lines))) / max(len(lines), 1)

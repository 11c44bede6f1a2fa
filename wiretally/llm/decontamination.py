"""Detect benchmark test items that have leaked into training documents.

A BM25 index of the items is shipped to the tasks, and each document is run as a query against it.
Every item that reaches the minimum possible score of a leak is retrieved as a candidate, and its
question and answer are then verified against the text. The corpus is never shuffled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log1p,
    nullifzero,
    pmod,
    size,
    sort_array,
    xxhash64,
    zeroifnull,
)

from wiretally.llm.arrays import count_pairs, to_list_array
from wiretally.llm.batches import Columns, Record, map_column, map_texts
from wiretally.llm.steps import checkpoint_step
from wiretally.llm.wand import InvertedIndex
from wiretally.llm.words import lookup_indices, split_terms, hash_ngrams
from wiretally.workspace import release_scratch_tables, materialize_with_stats

_K1, _B = 1.2, 0.75
# Tolerance so that rounding error does not drop a leak scoring exactly at the threshold.
_EPSILON = 1e-6
_LEAKS_SCHEMA = """array<struct<item_id: long, score: double, question_overlap: double,
    answer_overlap: double, shared_words: int>>"""


@dataclass(frozen=True)
class LeakRules:
    """Leak detection thresholds, which also determine each item's minimum retrieval score.

    An item's word is shared if it is part of an n-gram of length `verify_words` that also occurs in
    the text. A leak shares at least `min_overlap` of the question or the answer, and at least
    `min_shared_words` words in total.

    A match of `verbatim_words` consecutive words is also a leak, regardless of item length. So is
    a complete copy of a shorter item with at least `distinct_words` distinct words.
    """

    verify_words: int = 4
    min_overlap: float = 0.6
    min_shared_words: int = 10
    verbatim_words: int = 13
    distinct_words: int = 5

    def __post_init__(self) -> None:
        if self.verbatim_words < self.verify_words:
            raise ValueError("A verbatim run must hold a run of verify_words")


def with_leaks(
    docs: DataFrame,
    items: DataFrame,
    question: str = "text",
    answer: str | None = None,
    rules: LeakRules = LeakRules(),
    index_words: int = 1_000_000,
) -> DataFrame:
    """Add or replace `leaks` with the `find_leaks` result for `text`, for any benchmark size.

    Indexes of about `index_words` words are loaded and applied one at a time. Rows are checkpointed
    between passes, so no process needs two indexes in memory at once.
    """
    first_search, *remaining_searches = _build_index_loaders(
        items, question, answer, rules, index_words
    )
    annotated = docs.withColumn("leaks", sort_array(first_search(col("text"))))
    checkpoints: list[DataFrame] = []
    for search in remaining_searches:
        stale_checkpoints = checkpoints
        checkpoints = [checkpoint_step(annotated)]
        release_scratch_tables(*stale_checkpoints)
        annotated = checkpoints[0].withColumn(
            "leaks", sort_array(concat("leaks", search(col("text"))))
        )
    return annotated


def find_leaks(
    text: Column,
    items: DataFrame,
    question: str = "text",
    answer: str | None = None,
    rules: LeakRules = LeakRules(),
    index_words: int = 1_000_000,
) -> Column:
    """Return the items leaked into a text, ordered by `item_id`, with scores and overlaps.

    `question` and `answer` are column names in `items`. If `answer` is omitted, the last third of
    each item is used. Matching ignores case and punctuation. Benchmarks over `index_words` words
    are split into several indexes of about that size, with identical results. The returned column
    holds all indexes at once; use `with_leaks` for benchmarks too large for that.

    Null text, empty text and an empty benchmark yield no leaks. Null questions and answers are
    treated as empty, items are deduplicated, and items too short to identify never match.
    Each text is searched independently and in full, so duplicate rows get the same leaks, other
    columns are ignored, and empty input yields no rows.
    """
    searches = _build_index_loaders(items, question, answer, rules, index_words)
    return sort_array(concat(*(search(text) for search in searches)))


def _build_index_loaders(
    items: DataFrame,
    question: str,
    answer: str | None,
    rules: LeakRules,
    index_words: int,
) -> list[Callable[[Column], Column]]:
    """Return one function per index that loads the index and searches a text column for leaks."""
    tokenized = materialize_with_stats(
        _tokenize_items(items, question, answer, rules),
        as_table=True,
        words=zeroifnull(F.sum(size("words"))),
    )
    postings = _build_bm25_postings(tokenized.rows, rules)
    n_indexes = max(math.ceil(tokenized.totals["words"] / index_words), 1)
    if n_indexes > 1:
        postings = checkpoint_step(postings)

    def search_index(index_id: int, text: Column) -> Column:
        in_index = pmod("item", lit(n_indexes)) == index_id
        tables = (
            df.filter(in_index).toArrow()
            for df in (tokenized.rows.drop("terms"), postings)
        )
        return map_column(text, _BenchmarkIndex(*tables, rules).leaks, _LEAKS_SCHEMA)

    return [partial(search_index, index_id) for index_id in range(n_indexes)]


class _BenchmarkIndex:
    """A subset of the benchmark items and their inverted index."""

    def __init__(self, items: pa.Table, postings: pa.Table, rules: LeakRules):
        self._rules = rules
        self._items = items.sort_by("item")
        item_indices = (
            self._items["item"].to_numpy().searchsorted(postings["item"].to_numpy())
        )
        self._least_scores = np.ones(len(items))
        self._least_scores[item_indices] = postings["least_score"].to_numpy()
        # Normalize weights by each item's minimum score so one threshold applies to all items.
        weights = postings["weight"].to_numpy() / self._least_scores[item_indices]
        self._index = InvertedIndex(postings["term"].to_numpy(), item_indices, weights)

    def leaks(self, texts: pa.Array) -> list[list[Record]]:
        ngram_size = self._rules.verify_words
        words = split_terms(texts)
        ngrams = hash_ngrams(words.hashes(), ngram_size).view(np.int64)
        term_ids = lookup_indices(pa.array(ngrams), pa.array(self._index.terms))
        positions = np.flatnonzero(term_ids >= 0)
        rows = words.offsets.searchsorted(positions, "right") - 1
        in_bounds = positions + ngram_size <= words.offsets[rows + 1]
        queries, query_terms, _ = count_pairs(
            rows[in_bounds], term_ids[positions[in_bounds]]
        )
        candidates = self._index.search(queries, query_terms, 1 - _EPSILON)

        leaks_by_row: list[list[Record]] = [[] for _ in range(len(texts))]
        for row, hits in groupby(candidates, itemgetter(0)):
            text_ngrams = ngrams[
                words.offsets[row] : words.offsets[row + 1] - ngram_size + 1
            ].view(np.uint64)
            results = (
                self._verify(text_ngrams, item_index, score)
                for _, item_index, score in hits
            )
            leaks_by_row[row] = [leak for leak in results if leak]
        return leaks_by_row

    def _verify(self, text: np.ndarray, item_index: int, score: float) -> Record | None:
        """Verify a candidate against a full text's n-gram hashes; return a leak record or None."""
        rules = self._rules
        ngram_size = self._rules.verify_words
        word_hashes = self._items["words"][item_index].values.to_numpy().view(np.uint64)
        ngram_matches = np.isin(hash_ngrams(word_hashes, ngram_size), text)
        is_shared = np.zeros(len(word_hashes), bool)
        is_shared[np.flatnonzero(ngram_matches)[:, None] + np.arange(ngram_size)] = True
        parts = np.split(is_shared, [self._items["question_words"][item_index].as_py()])
        question_overlap, answer_overlap = (
            part.sum() / max(len(part), 1) for part in parts
        )
        overlaps = max(question_overlap, answer_overlap) >= rules.min_overlap
        if not (
            overlaps
            and is_shared.sum() >= rules.min_shared_words
            or _has_verbatim_match(text, word_hashes, rules)
        ):
            return None
        return {
            "item_id": self._items["item_id"][item_index].as_py(),
            "score": round(score * self._least_scores[item_index], 9),
            "question_overlap": question_overlap,
            "answer_overlap": answer_overlap,
            "shared_words": int(is_shared.sum()),
        }


def _has_verbatim_match(
    text: np.ndarray, word_hashes: np.ndarray, rules: LeakRules
) -> bool:
    """Check a text's n-grams for a long span of an item, or all of a short but distinctive item."""
    if (
        len(word_hashes) < rules.verbatim_words
        and len(np.unique(word_hashes)) < rules.distinct_words
    ):
        return False
    item_ngrams = hash_ngrams(word_hashes, rules.verify_words)
    span_length = min(rules.verbatim_words - rules.verify_words + 1, len(item_ngrams))
    return np.isin(
        hash_ngrams(item_ngrams, span_length), hash_ngrams(text, span_length)
    ).any()


def _tokenize_items(
    items: DataFrame, question: str, answer: str | None, rules: LeakRules
) -> DataFrame:
    """Return each `item` with hashes of its `words` and the n-grams (`terms`) starting at them."""

    def tokenize(batch: pa.RecordBatch) -> Columns:
        words = split_terms(batch["text"])
        hashes, counts = words.hashes(), words.counts()
        terms = hash_ngrams(
            np.pad(hashes, (0, rules.verify_words - 1)), rules.verify_words
        )
        answer_lengths = (
            split_terms(batch["answer"]).counts() if answer else counts // 3
        )
        return {
            "item": batch["item"],
            "item_id": batch["item_id"],
            "question_words": counts - answer_lengths,
            "words": to_list_array(hashes.view(np.int64), words.offsets),
            "terms": to_list_array(terms.view(np.int64), words.offsets),
        }

    answer_text = col(answer).cast("string") if answer else lit("")
    distinct_items = items.select(
        col("item_id").cast("long"),
        concat_ws(" ", question, answer_text).alias("text"),
        answer_text.alias("answer"),
    ).distinct()
    schema = "item long, item_id long, question_words long, words array<long>, terms array<long>"
    return map_texts(distinct_items.withColumn("item", xxhash64("*")), tokenize, schema)


def _build_bm25_postings(items: DataFrame, rules: LeakRules) -> DataFrame:
    """Return the `weight` of each (`item`, `term`) pair and the item's minimum leak score.

    Terms are the n-grams used for verification, and each item's weights sum to 1. `least_score` is
    a lower bound: the sum of the item's k lowest n-gram weights, k being the fewest a leak shares.
    """
    n_ngrams = size("words") - (rules.verify_words - 1)
    indexed = items.filter(n_ngrams > 0).withColumn("fewest", _min_shared_ngrams(rules))
    total_items, total_terms = indexed.agg(count("*"), F.sum(n_ngrams)).first()
    term_frequencies = (
        indexed.select(
            "item", "fewest", explode(F.slice("terms", 1, n_ngrams)).alias("term")
        )
        .groupBy("item", "fewest", "term")
        .agg(count("*").alias("frequency"))
    )
    doc_frequencies = term_frequencies.groupBy("term").agg(count("*").alias("items"))
    item_window = Window.partitionBy("item")
    tf = col("frequency")
    weight = col("weight")
    idf = log1p((total_items - col("items") + 0.5) / (col("items") + 0.5))
    relative_length = F.sum(tf).over(item_window) * (total_items / (total_terms or 1))
    bm25 = idf * tf * (_K1 + 1) / (tf + _K1 * (1 - _B + _B * relative_length))
    preceding_count = F.sum(tf).over(item_window.orderBy(weight / tf, "term")) - tf
    required_count = greatest(least(col("fewest") - preceding_count, tf), lit(0))
    return (
        term_frequencies.join(doc_frequencies, "term")
        .withColumn("bm25", bm25)
        .withColumn("weight", col("bm25") / F.sum("bm25").over(item_window))
        .withColumn("needed", weight * required_count / tf)
        .select(
            "item",
            "term",
            "weight",
            F.sum("needed").over(item_window).alias("least_score"),
        )
    )


def _min_shared_ngrams(rules: LeakRules) -> Column:
    """Return the minimum number of `verify_words`-grams that any leak shares with an item."""
    item_len = size("words")
    question_len = col("question_words")
    min_part_len = least(
        *(nullifzero(n) for n in (question_len, item_len - question_len))
    )
    min_words = greatest(
        floor(min_part_len * rules.min_overlap), lit(rules.min_shared_words)
    )
    verbatim_ngrams = least(item_len, lit(rules.verbatim_words)) - (
        rules.verify_words - 1
    )
    return greatest(
        least(ceil(min_words / rules.verify_words), verbatim_ngrams), lit(1)
    )

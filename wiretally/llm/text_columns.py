"""Text statistics as Spark column expressions. All run in roughly linear time in text length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    concat_ws,
    flatten,
    get,
    greatest,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

_WHITESPACE = r"[\x20\x09-\x0D]"
_NON_WHITESPACE = r"[^\x20\x09-\x0D]"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, even if `func` references it repeatedly or inside a loop."""
    return transform(array(value), lambda x: func(x))[0]


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def extract_words(text: Column) -> Column:
    """Split the text on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(text, _WHITESPACE), "")


def extract_nonblank_lines(text: Column) -> Column:
    """Return the lines that contain a non-whitespace character."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(_NON_WHITESPACE))


def count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return bind(items, lambda arr: size(arr) - size(array_distinct(arr)))


def ngram_keys(words: Column, width: int) -> Column:
    """Return sorted keys for all `width`-word n-grams: hash in the high 32 bits, start in the low.

    Select the result as its own column so that Spark sorts it as primitive values.
    """

    def pack_key(first_word: Column, start: Column) -> Column:
        ngram_hash = xxhash64(
            first_word, *(words[start + offset] for offset in range(1, width))
        )
        return shiftleft(ngram_hash, 32).bitwiseOR(start.cast("long"))

    num_ngrams = greatest(size(words) - (width - 1), lit(0))
    return sort_array(transform(F.slice(words, 1, num_ngrams), pack_key))


def count_words_in_duplicate_ngrams(words: Column, keys: Column, width: int) -> Column:
    """Count the words covered by any `width`-word n-gram that occurs more than once.

    `keys` comes from `ngram_keys`. The few n-grams that share a hash are then compared by content.
    """

    def find_candidate_starts(next_keys: Column) -> Column:
        def has_same_hash(idx: Column) -> Column:
            return shiftright(keys[idx].bitwiseXOR(next_keys[idx]), 32) == 0

        ties = F.filter(sequence(lit(0), size(keys) - 2), has_same_hash)
        tied_keys = flatten(
            transform(ties, lambda idx: array(keys[idx], next_keys[idx]))
        )
        starts = transform(
            tied_keys, lambda key: key.bitwiseAND(0x7FFFFFFF).cast("int")
        )
        return array_distinct(starts)

    def build_ngram(start: Column) -> Column:
        content = concat_ws(" ", *(words[start + offset] for offset in range(width)))
        return struct(content.alias("content"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def equals_neighbour(ngram: Column, idx: Column) -> Column:
            prev_content, next_content = (
                get(ngrams, idx + offset)["content"] for offset in (-1, 1)
            )
            return (ngram["content"] == prev_content) | (
                ngram["content"] == next_content
            )

        return F.filter(ngrams, equals_neighbour)["start"]

    candidates = bind(F.slice(keys, 2, size(keys)), find_candidate_starts)
    starts = bind(sort_array(transform(candidates, build_ngram)), find_duplicate_starts)
    covered_positions = transform(
        starts, lambda start: array(*(start + i for i in range(width)))
    )
    return when(
        size(keys) > 1, size(array_distinct(flatten(covered_positions)))
    ).otherwise(0)

import random

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import texts
from wiretally.llm.batches import chunk_slices
from wiretally.llm.words import hash_words, split_terms, split_words, word_starts
from wiretally.llm.xxh3 import hash_slices


@given(st.lists(st.none() | st.text("aB É\n\t\x0b\x1c\u00a0𝔘"), min_size=1))
@settings(deadline=None)
def test_words_and_byte_offsets_match_regex_tokenizer(bodies):
    tokens = split_words(pa.array([None, *bodies], pa.string())[1:])
    decoded_words = tokens.vocabulary.take(tokens.ids).to_pylist()
    for body, start, end in zip(bodies, tokens.offsets, tokens.offsets[1:]):
        assert decoded_words[start:end] == texts.words(body)
        byte_spans = zip(tokens.starts[start:end], tokens.ends[start:end])
        assert [
            body.encode()[a:b].decode() for a, b in byte_spans
        ] == texts.split_raw_words(body)


@given(st.lists(st.none() | st.text("aB É\n\t\x0b\x1c\x00\u00a0𝔘"), min_size=1))
@settings(deadline=None)
def test_hash_words_and_word_starts_match_split_words(bodies):
    column = pa.array([None, *bodies], pa.string())[1:]
    tokens, (hashes, offsets) = split_words(column), hash_words(column)
    assert (hashes.tolist(), offsets.tolist()) == (
        tokens.hashes().tolist(),
        tokens.offsets.tolist(),
    )
    starts = [start for body in bodies for start in word_starts((body or "").encode())]
    assert starts == tokens.starts.tolist()


def test_hash_slices_matches_xxhash_across_lengths():
    data = random.Random(0).randbytes(500)
    slices = [
        (start, min(start + length, 500))
        for start in range(500)
        for length in range(40)
    ]
    expected = [xxhash.xxh3_64_intdigest(data[start:end]) for start, end in slices]
    assert hash_slices(data, *np.array(slices).T).tolist() == expected


def test_split_terms_lowercases_and_strips_unicode_punctuation():
    tokens = split_terms(pa.array(["“École”, ÉCOLE!\u00a0¿Qué?x2…中文。"]))
    assert tokens.vocabulary.take(tokens.ids).to_pylist() == [
        "école",
        "école",
        "qué",
        "x2",
        "中文",
    ]


def test_chunk_slices_splits_by_size_and_covers_all_items():
    sizes = np.array([4, 4, 4, 50, 0, 1])
    assert list(chunk_slices(sizes, 10)) == [slice(0, 3), slice(3, 4), slice(4, 6)]
    assert not list(chunk_slices(np.array([], int), 10))

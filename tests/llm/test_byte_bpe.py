import base64
import hashlib
import os
import random
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm import texts
from wiretally.llm import byte_bpe
from wiretally.llm.byte_bpe import ByteBpe
from wiretally.llm.rank_queue import RankQueue


def build_tiktoken_encoder(ranks: dict[bytes, int]):
    options = {
        "pat_str": byte_bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.load()


@pytest.fixture(scope="module")
def expected_ids():
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.DEFAULT_RANK_FILE)
    ) as rank_file:
        return build_tiktoken_encoder(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(str.split, rank_file)
            }
        )


def test_queue_pops_ranks_in_order_across_bitmap_words():
    queue = RankQueue(300_000)
    queue.push(np.array([299_999, 64, 4_096, 64, 63]), np.array([1, 9, 3, 2, 5]))
    assert queue.pop()[0] == 63
    queue.push(np.array([0]), np.array([7]))
    popped = [
        (rank, positions.tolist())
        for rank, positions in (queue.pop() for _ in range(4))
    ]
    assert popped == [(0, [7]), (64, [2, 9]), (4_096, [3]), (299_999, [1])]
    assert not queue


EDGE_CASE_FRAGMENTS = [
    *"ab1é!' \n\t\x1c\x85\u00a0\u2003\u3000中😀",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]


@given(
    bodies=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
@settings(deadline=None)
def test_token_ids_match_tiktoken(vocabulary, expected_ids, bodies):
    ids = vocabulary.encode_batch(pa.array(bodies))
    assert ids.to_pylist() == [expected_ids(body) for body in bodies]
    assert vocabulary.decode_batch(ids).to_pylist() == [
        body.encode() for body in bodies
    ]


def test_encodes_very_long_pre_tokens(vocabulary, expected_ids):
    letters = "".join(random.Random(1).choices("etaoinshr", k=30_000))
    bodies = ["a" * 30_001, "=" * 9_999, " " * 999 + "x", "ab" * 9_000, letters]
    assert vocabulary.encode_batch(pa.array(bodies)).to_pylist() == list(
        map(expected_ids, bodies)
    )
    long_input = pa.array(["ha" * 500_000])
    assert (
        vocabulary.decode_batch(vocabulary.encode_batch(long_input)).cast(pa.string())
        == long_input
    )


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_ranks_match_tiktoken(seed):
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(30)
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([b]) for b in range(256)), *merged_tokens]
        )
    }
    bodies = ["".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(50)]
    ids = ByteBpe(ranks).encode_batch(pa.array(bodies))
    assert ids.to_pylist() == list(map(build_tiktoken_encoder(ranks), bodies))


def test_unknown_ids_decode_to_null(vocabulary):
    ids = pa.array([[64], None, [], [64, -1], [10**6], [None]], pa.list_(pa.int32()))
    assert vocabulary.decode_batch(ids).to_pylist() == [
        b"a",
        b"",
        b"",
        None,
        None,
        None,
    ]


def test_edge_case_rows_round_trip(spark, vocabulary, expected_ids):
    def build_expected_row(doc_id, body):
        ids = expected_ids(body or "")
        payloads = struct.pack(f"<{len(ids)}I", *ids), (body or "").encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    docs = texts.documents(spark, texts.make_edge_case_docs())
    actual = Counter(
        map(tuple, byte_bpe.compute_round_trips(docs, vocabulary).collect())
    )
    assert actual == Counter(
        build_expected_row(*doc) for doc in texts.make_edge_case_docs()
    )
    decoded = byte_bpe.decode(byte_bpe.encode(col("text"), vocabulary), vocabulary)
    assert all(
        (body or "").encode() == decoded_bytes
        for body, decoded_bytes in docs.select("text", decoded).collect()
    )
    assert (
        byte_bpe.compute_round_trips(texts.documents(spark, []), vocabulary).count()
        == 0
    )

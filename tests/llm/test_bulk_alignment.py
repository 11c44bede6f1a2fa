import random

import numpy as np
import pytest

from wiretally.llm.arrays import lengths_to_offsets
from wiretally.llm.bulk_alignment import Sequences, align_chains
from wiretally.llm.chaining import align_chain


def generate_random_chain(
    rng: random.Random,
) -> tuple[list[int], list[int], list[tuple[int, int]]]:
    """Return an edited copy, its source and anchors. Small vocabularies produce many ties."""
    vocab_size = rng.choice([1, 2, 4, 30, 60_000])
    edit_rate = rng.choice([0, 0.02, 0.1, 0.25, 0.5, 1])
    length = 3_000 if rng.random() < 0.01 else rng.randrange(1, 150)
    source = [rng.randrange(vocab_size) for _ in range(length)]
    edited = []
    source_positions = {}
    for position, word in enumerate(source):
        source_positions[len(edited)] = position
        replacement = [
            rng.randrange(vocab_size)
            for _ in range(rng.choice([0, 0, 1, 1, 1, 2, 2, 12]))
        ]
        edited += replacement if rng.random() < edit_rate else [word]
    anchors = rng.sample(
        list(source_positions.items()),
        min(rng.choice([1, 1, 2, 5]), len(source_positions)),
    )
    return [*edited, rng.randrange(vocab_size)], source, sorted(anchors)


def to_sequences(lists: list[list], dtype: object) -> Sequences:
    values = np.fromiter((value for sequence in lists for value in sequence), dtype)
    return Sequences(values, lengths_to_offsets([len(sequence) for sequence in lists]))


@pytest.mark.parametrize("count", [0, 1, 20, 1_500])
@pytest.mark.parametrize("limits", [(0.8, 16, 20), (0.5, 3, 100), (1, 0, 5)])
def test_batch_alignment_matches_per_chain_alignment(count, limits):
    rng = random.Random(str(limits))
    chains = [generate_random_chain(rng) for _ in range(count)]
    expected = [
        [chain_index, *alignment]
        for chain_index, chain in enumerate(chains)
        for alignment in align_chain(*chain, *limits)
    ]
    batch = (
        to_sequences([chain[field] for chain in chains], dtype)
        for field, dtype in enumerate([np.uint16, np.uint16, (np.int64, 2)])
    )
    assert align_chains(*batch, *limits).tolist() == expected

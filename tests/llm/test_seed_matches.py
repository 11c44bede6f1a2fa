from collections import Counter, defaultdict

import numpy as np
from pyspark.sql.functions import lit, pmod, xxhash64

from tests.llm import texts
from wiretally.llm.seed_matches import Seeds, match_seeds


def test_seeds_match_first_and_previous_source_with_multiple_passes_and_hot_keys(spark):
    def extract_seeds(batch):
        ids = batch["doc_id"].to_numpy()
        keys = np.concatenate([0 * ids, 1 + ids % 900, 10_000 + ids % 10_007])
        tags = np.repeat(np.arange(3), len(ids))
        return keys.view(np.uint64) * 0x9E3779B97F4A7C15, np.tile(ids, 3), tags

    ids = [*range(-5, 2_000), 2**62]
    docs = texts.documents(spark, [(doc_id, "") for doc_id in ids])
    bucket_by_id = dict(
        docs.select("doc_id", pmod(xxhash64("doc_id"), lit(4_096))).collect()
    )
    buckets_by_seed = defaultdict(lambda: defaultdict(list))
    for doc_id in ids:
        for seed in enumerate((0, doc_id % 900, doc_id % 10_007)):
            buckets_by_seed[seed][bucket_by_id[doc_id]].append(doc_id)
    expected = [
        (group[i], tag, source, tag)
        for (tag, _), buckets in buckets_by_seed.items()
        for group in (*buckets.values(), [bucket[0] for bucket in buckets.values()])
        for i in range(1, len(group))
        for source in {group[0], group[i - 1]}
    ]

    seeds = Seeds(docs, extract_seeds, 3 * len(ids), (ids[0], ids[-1]), (0, 2))
    actual_df = match_seeds(seeds, turns=1, room=40_000).map_owners(
        lambda *fields: dict(zip("abcd", fields)), "a long, b long, c long, d long"
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected)

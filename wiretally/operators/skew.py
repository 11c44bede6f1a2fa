"""Detect hot keys (heavy hitters) without shuffling the infrequent keys."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

_NUM_BUCKETS = 1 << 16


@dataclass(frozen=True)
class HeavyBuckets:
    """Hash buckets with high row counts. They contain every hot key and few false positives."""

    keys: Sequence[str]
    buckets: Sequence[int]
    total_rows: int

    def hold_row(self) -> Column:
        return _hash_bucket(self.keys).isin(list(self.buckets))


def find_heavy_buckets(df: DataFrame, keys: Sequence[str], k: int) -> HeavyBuckets:
    """Return the hash buckets holding at least `1 / k` of all rows; there are at most `k`."""
    top_buckets = (
        df.groupBy(_hash_bucket(keys).alias("bucket"))
        .count()
        .rollup("bucket")
        .agg(F.sum("count").alias("rows"))
        .orderBy(desc("rows"))
        .limit(k + 1)
        .collect()
    )
    bucket_sizes = dict(top_buckets)
    total_rows = bucket_sizes.pop(None, 0)
    heavy_buckets = sorted(
        bucket for bucket, size in bucket_sizes.items() if size * k >= total_rows
    )
    return HeavyBuckets(keys, heavy_buckets, total_rows)


def find_heavy_keys(df: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Return the keys that occur in at least `1 / k` of all rows, with their exact `count`."""
    candidates = find_heavy_buckets(df, keys, k)
    return (
        df.filter(candidates.hold_row())
        .groupBy(*keys)
        .count()
        .filter(col("count") >= math.ceil(candidates.total_rows / k))
    )


def _hash_bucket(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(_NUM_BUCKETS))

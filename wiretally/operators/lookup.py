"""Skew-aware joins against a lookup table with one row per key.

These replace window functions over whole groups, which send all rows of a hot key to one task.
The lookup table is measured first. If it is within Spark's broadcast threshold, the input rows
are not shuffled; otherwise hot keys are salted. Joins are null-safe.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from wiretally.operators.combining import null_safe_join
from wiretally.operators.skew import HeavyBuckets, find_heavy_buckets
from wiretally.workspace import MaterializedData, materialize_with_stats

_MAX_SALTED_BUCKETS = 1_000


def lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` with `lookup_df` on `keys`; `how` is `inner` or `left`."""
    return SkewAwareJoiner(rows, keys).lookup(materialize_with_stats(lookup_df), how)


class SkewAwareJoiner:
    """Joins a DataFrame repeatedly on the same keys, detecting hot keys only once."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows = rows
        self._keys = list(keys)

    def lookup(self, table: MaterializedData, how: str = "inner") -> DataFrame:
        if table.fits_broadcast():
            return null_safe_join(self._rows, broadcast(table.rows), self._keys, how)

        # Salt by input partition id: it spreads even identical rows and stays deterministic
        # across task retries.
        num_salts = when(self._busy.hold_row(), self._salts).otherwise(1)
        row_salt = spark_partition_id() % num_salts
        all_salts = sequence(lit(0), num_salts - 1)
        return null_safe_join(
            self._rows.withColumn("_salt", row_salt),
            table.rows.withColumn("_salt", explode(all_salts)).hint("merge"),
            [*self._keys, "_salt"],
            how,
        ).drop("_salt")

    @cached_property
    def _salts(self) -> int:
        return int(self._rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    @cached_property
    def _busy(self) -> HeavyBuckets:
        """Hot key buckets, which hold at least half the rows of an average shuffle partition."""
        return find_heavy_buckets(
            self._rows, self._keys, min(2 * self._salts, _MAX_SALTED_BUCKETS)
        )

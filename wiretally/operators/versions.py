"""Deduplication of versioned records, such as repeated measurements or revised totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, max_by, struct, when, xxhash64

from wiretally.functions.nulls import all_not_null
from wiretally.workspace import create_scratch_table, materialize_with_stats


def keep_latest_version(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Keep the full row with the highest `order_by` values for each key; nulls sort lowest.

    `extra_aggs` are additional aliased aggregates over all versions. Partial aggregation runs
    before the shuffle, so keys with many versions do not cause skew.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_columns), struct(*order_by)).alias("_greatest")
    grouped = df.groupBy(*keys).agg(latest, *extra_aggs)
    original_columns = [
        name if name in keys else f"_greatest.{name}" for name in df.columns
    ]
    return grouped.select(*original_columns, *grouped.columns[len(keys) + 1 :])


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], keyless_in_rest: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows known to be unique and duplicate candidates.

    A row with a null in any key column is unique. For other rows only the key hash is shuffled,
    so most rows avoid a shuffle when duplicates are rare. If there are too many duplicate hashes
    to broadcast, every row with a fully non-null key is a candidate.

    `keyless_in_rest` routes null-key rows to the candidates, so they can be set aside in the same
    scan that finds duplicates. The candidates are then materialized as a scratch table, unless
    the hashes are too large to broadcast, in which case all rows are candidates.
    """
    has_key = all_not_null(*keys)
    hashed = df.withColumn("_hash", when(has_key, xxhash64(*keys)))
    hash_counts = hashed.filter(has_key).groupBy("_hash").count()
    duplicate_hashes = materialize_with_stats(
        hash_counts.filter(col("count") > 1).select("_hash")
    )
    if not duplicate_hashes.fits_broadcast():
        is_candidate = lit(True) if keyless_in_rest else has_key
        return df.filter(~is_candidate), df.filter(is_candidate)

    broadcast_hashes = broadcast(duplicate_hashes.rows)
    unique_df = hashed.join(broadcast_hashes, "_hash", "left_anti").drop("_hash")
    if not keyless_in_rest:
        return unique_df, hashed.join(broadcast_hashes, "_hash", "left_semi").drop(
            "_hash"
        )
    flagged = hashed.join(
        broadcast_hashes.withColumn("_repeats", lit(True)), "_hash", "left"
    )
    candidates = flagged.filter(col("_repeats") | ~has_key).drop("_hash", "_repeats")
    return unique_df.filter(has_key), create_scratch_table(candidates)

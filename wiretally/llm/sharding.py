"""Balanced, consistent shard assignment through a lookup table, using only Spark expressions.

Implements Maglev hashing (Eisenbud et al., 2016). Each shard's name determines a preference list
over the slots of a prime-sized table, and shards claim their preferred free slot round-robin.
Slot counts differ by at most one between shards, and adding or removing a shard reassigns few
other rows.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, split, xxhash64

DEFAULT_SLOTS = 65_537
# Caps the size of the broadcast lookup table, regardless of data volume.
MAX_SLOTS = 1 << 21


def shard_names(num_shards: int) -> list[str]:
    return [f"shard-{index:05d}" for index in range(num_shards)]


def build_maglev_table(
    shards: Sequence[str], num_slots: int = DEFAULT_SLOTS
) -> list[str]:
    """Return the shard that owns each slot. The result is independent of the order of `shards`."""
    is_prime = num_slots > 1 and all(
        num_slots % factor for factor in range(2, math.isqrt(num_slots) + 1)
    )
    if not is_prime or num_slots > MAX_SLOTS:
        raise ValueError(f"The number of slots must be a prime of at most {MAX_SLOTS}")
    if not 0 < len(shards) == len(set(shards)) <= num_slots:
        raise ValueError(
            "Give at least one shard, at most one per slot, and no name twice"
        )

    shard_by_slot: dict[int, str] = {}
    round_robin = cycle(
        [(shard, _slot_permutation(shard, num_slots)) for shard in sorted(shards)]
    )
    for shard, preferences in islice(round_robin, num_slots):
        shard_by_slot[
            next(slot for slot in preferences if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(num_slots)]


def build_slot_table(
    spark: SparkSession, shards: Sequence[str], num_slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Return a lookup table mapping each `slot` to its `shard`."""
    shard_indices = {shard: str(index) for index, shard in enumerate(shards)}
    owners = split(
        lit(
            ",".join(
                shard_indices[shard] for shard in build_maglev_table(shards, num_slots)
            )
        ),
        ",",
    )
    return (
        spark.range(1)
        .select(posexplode(owners.cast("array<int>")).alias("slot", "owner"))
        .select("slot", lit(list(shards))[col("owner")].alias("shard"))
    )


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    keys: Sequence[str] = ("doc_id",),
    num_slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add or replace the `slot` and `shard` columns, without a shuffle.

    A row's assignment depends only on its keys, the shard names and `num_slots`, which should be
    on the order of a hundred times the shard count. Null keys are treated like any other key,
    duplicate rows go to the same shard, and empty input produces empty output.
    """
    slot_table = build_slot_table(df.sparkSession, shards, num_slots)
    slotted_df = df.withColumn(
        "slot", pmod(xxhash64(*keys), lit(num_slots)).cast("int")
    )
    return slotted_df.drop("shard").join(broadcast(slot_table), "slot")


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write `assign_shards` output to a new directory, partitioned by shard, and read it back.

    Spark splits a large shard across tasks and files, so no shard has to fit in a single task.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _slot_permutation(shard: str, num_slots: int) -> Iterator[int]:
    """Return the shard's slot preferences. A fixed step visits all slots of a prime-sized table."""
    step, start = divmod(
        int.from_bytes(hashlib.sha256(shard.encode()).digest()), num_slots
    )
    step = step % (num_slots - 1) + 1
    return ((start + i * step) % num_slots for i in range(num_slots))

"""Packet reassembly from the messages in the source and destination topics.

A packet's two messages have no shared ID, so they are matched on send time, protocol and length.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    struct,
    when,
)

from wiretally.functions.nulls import all_not_null
from wiretally.operators.skew import find_heavy_buckets
from wiretally.sinks import Store
from wiretally.workspace import release_scratch_tables, create_scratch_table

RECONCILIATION_TABLE = "message_accounts"
RECONCILIATION_COUNTS_TABLE = "message_account_counts"

_MATCH_KEYS = ("sent_at", "protocol", "length")
_DEDUP_KEYS = (*_MATCH_KEYS, "side", "ip", "port")
_ARRIVAL_ORDER = ("received_at", "msg_partition", "msg_offset")
_PEER_COLUMNS = {
    "msg_partition": "partition",
    "msg_offset": "offset",
    "ip": "ip",
    "port": "port",
}
_NUM_BUCKETS = 1_024
# A match key is heavy if this many keys of its size would fill an average shuffle partition.
_HEAVY_KEYS_PER_PARTITION = 10


def reconcile_messages(packets: DataFrame) -> DataFrame:
    """Label each decoded message of both topics with a `verdict` and its match in `peer_` columns.

    A message is `incomplete` if a required field is null, and `resent` if it duplicates an earlier
    one. Among the remaining messages with the same match key, the nth source message is paired with
    the nth destination message. A pair is `matched` if the key has only those two messages and
    `ambiguous` otherwise. Unpaired messages are `unmatched`.

    Heavy keys are salted and their duplicates are first flagged within each salt bucket; all other
    messages are shuffled only once. Flagged messages keep their salt, so large numbers of duplicate
    or incomplete messages do not skew a single task. `packets` is scanned up to three times, so it
    should be materialized.
    """
    salt = col("lane")
    fault = col("fault")
    side = col("side")
    is_duplicate = (
        row_number().over(
            Window.partitionBy(*_DEDUP_KEYS, salt).orderBy(*_ARRIVAL_ORDER)
        )
        > 1
    )
    is_incomplete = ~all_not_null("ip", "port", "protocol", "length")
    group_keys = (*_MATCH_KEYS, salt, fault)
    side_window = Window.partitionBy(*group_keys, side).orderBy(*_ARRIVAL_ORDER)
    full_side_window = side_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    pair_window = Window.partitionBy(*group_keys, "place").orderBy(side)
    peer_struct = when(fault.isNull(), struct(*_PEER_COLUMNS, "places"))
    is_ambiguous = greatest("places", "peer.places") > 1
    verdict = when(isnull("peer"), "unmatched").when(is_ambiguous, "ambiguous")

    num_partitions = int(packets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    complete = packets.filter(~is_incomplete)
    heavy_buckets = find_heavy_buckets(
        complete, _MATCH_KEYS, _HEAVY_KEYS_PER_PARTITION * num_partitions
    )
    is_heavy = heavy_buckets.hold_row() & ~is_incomplete
    salted = packets.withColumn(
        "lane", pmod(F.hash("msg_partition", "msg_offset"), lit(_NUM_BUCKETS))
    )
    heavy_rows = salted.filter(is_heavy).withColumn(
        "fault", when(is_duplicate, "resent")
    )
    other_rows = salted.filter(~is_heavy).withColumn(
        "fault", when(is_incomplete, "incomplete")
    )
    return (
        heavy_rows.unionByName(other_rows)
        .withColumn("lane", when(fault.isNotNull(), salt))
        .repartition(*_MATCH_KEYS, salt)
        .withColumn("fault", coalesce(fault, when(is_duplicate, "resent")))
        .withColumn("place", row_number().over(side_window))
        .withColumn("places", count("*").over(full_side_window))
        .withColumn(
            "peer",
            coalesce(
                lag(peer_struct).over(pair_window), lead(peer_struct).over(pair_window)
            ),
        )
        .select(
            *_DEDUP_KEYS,
            "msg_partition",
            "msg_offset",
            coalesce(fault, verdict.otherwise("matched")).alias("verdict"),
            *(
                col("peer")[name].alias(f"peer_{suffix}")
                for name, suffix in _PEER_COLUMNS.items()
            ),
        )
    )


def write_reconciliation(packets: DataFrame, store: Store) -> DataFrame:
    """Overwrite the reconciliation table and the table of message counts per side and verdict."""
    decoded = create_scratch_table(packets.select(*_DEDUP_KEYS, *_ARRIVAL_ORDER))
    store.replace(RECONCILIATION_TABLE, reconcile_messages(decoded))
    release_scratch_tables(decoded)
    reconciled = store.read(RECONCILIATION_TABLE)
    counts = reconciled.groupBy("side", "verdict").agg(count("*").alias("messages"))
    store.replace(RECONCILIATION_COUNTS_TABLE, counts)
    return reconciled


def reassemble_packets(reconciled: DataFrame) -> DataFrame:
    """Return one row per unambiguously matched packet, with its source and destination."""
    return (
        reconciled.filter((col("side") == "src") & (col("verdict") == "matched"))
        .select("sent_at", "ip", "port", "peer_ip", "peer_port", "protocol", "length")
        .toDF(
            "sent_at", "src_ip", "src_port", "dst_ip", "dst_port", "protocol", "length"
        )
    )

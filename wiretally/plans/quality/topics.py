"""Checks for delayed, out-of-order and missing messages in the packet topics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lag,
    least,
    lit,
    max_by,
    min_by,
    unix_micros,
    unix_seconds,
    when,
)

from wiretally.functions.epochs import MINUTE, period_start
from wiretally.functions.numbers import floor_div

_PARTITION_KEYS = ("side", "msg_partition")
_COUNTERS = ("messages", "over_10s", "over_600s", "ahead", "out_of_order")


def message_delay_report(messages: DataFrame, block_size: int = 4_096) -> DataFrame:
    """Count late, early and out-of-order messages per `side` and topic partition.

    A message is out of order if it was sent before the one at the preceding offset. One task per
    topic partition would give too little parallelism, so messages are compared within blocks of
    offsets and the block summaries are then merged hierarchically.
    """
    delay = (unix_micros("received_at") - unix_micros("sent_at")) / 1e6
    runs = messages.select(
        *_PARTITION_KEYS,
        col("msg_offset").alias("first_offset"),
        col("sent_at").alias("first_sent_at"),
        col("sent_at").alias("last_sent_at"),
        lit(1).alias("messages"),
        (delay > 10).cast("int").alias("over_10s"),
        (delay > 600).cast("int").alias("over_600s"),
        (delay < 0).cast("int").alias("ahead"),
        lit(0).alias("out_of_order"),
        delay.alias("max_delay_seconds"),
    )
    for offsets_per_block in (block_size, block_size**2):
        block_runs = runs.withColumn(
            "block", floor_div(col("first_offset"), offsets_per_block)
        )
        runs = _merge_run_summaries(block_runs, [*_PARTITION_KEYS, "block"])
    return _merge_run_summaries(runs, _PARTITION_KEYS).select(
        *_PARTITION_KEYS, *_COUNTERS, "max_delay_seconds"
    )


def reconcile_packet_topics(packets: DataFrame) -> DataFrame:
    """Count the packets found in both topics and those found in only one, per minute.

    The two sides have no shared ID, so they are matched on send time, protocol and length.
    """
    side_counts = packets.groupBy("sent_at", "protocol", "length").agg(
        count_if(col("side") == "src").alias("src"),
        count_if(col("side") == "dst").alias("dst"),
    )
    matched = least("src", "dst")
    minute_start = period_start(unix_seconds("sent_at"), MINUTE).alias("minute_start")
    return side_counts.groupBy(minute_start).agg(
        F.sum(matched).alias("matched"),
        F.sum(col("src") - matched).alias("src_only"),
        F.sum(col("dst") - matched).alias("dst_only"),
    )


def _merge_run_summaries(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the run summaries in each group, counting out-of-order messages at run boundaries."""
    prev_sent_at = lag("last_sent_at").over(
        Window.partitionBy(*keys).orderBy("first_offset")
    )
    boundary_out_of_order = when(col("first_sent_at") < prev_sent_at, 1).otherwise(0)
    return (
        runs.withColumn("out_of_order", col("out_of_order") + boundary_out_of_order)
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in _COUNTERS),
            F.max("max_delay_seconds").alias("max_delay_seconds"),
            F.min("first_offset").alias("first_offset"),
            min_by("first_sent_at", "first_offset").alias("first_sent_at"),
            max_by("last_sent_at", "first_offset").alias("last_sent_at"),
        )
    )

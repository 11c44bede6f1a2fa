"""Streaming per-host metrics, computed from the decoded packets that hosts sent or received."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    max_by,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
    zeroifnull,
)

from wiretally.sinks import CatalogStore
from wiretally.streaming.windows import aggregate_by_window

HISTORY_TABLE = "source_history"


def source_totals(sent: DataFrame) -> DataFrame:
    """Return running totals and the latest message's protocol for each source IP."""
    arrival_order = struct("received_at", "msg_partition", "msg_offset")
    return (
        _filter_and_rename_ip(sent, "src_ip")
        .groupBy("src_ip")
        .agg(
            count("*").alias("packets"),
            F.sum("octets").alias("sum_length"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
            max_by("protocol", arrival_order).alias("last_protocol"),
        )
    )


def host_balance(packets: DataFrame, seconds: int = 60) -> DataFrame:
    """Aggregate both sides into inbound and outbound packet and byte totals per host and window."""
    is_outbound = col("side") == "src"
    octets = col("octets")
    return aggregate_by_window(
        _filter_and_rename_ip(packets, "ip"),
        seconds,
        ["ip"],
        count_if(is_outbound).alias("packets_out"),
        count_if(~is_outbound).alias("packets_in"),
        zeroifnull(F.sum(when(is_outbound, octets))).alias("bytes_out"),
        zeroifnull(F.sum(when(~is_outbound, octets))).alias("bytes_in"),
    )


def detect_flood_candidates(
    received: DataFrame, seconds: int = 10, min_packets: int = 20, spike_factor: int = 5
) -> DataFrame:
    """Return hosts that received at least `min_packets` packets in a window.

    A row is `alarming` if its count is at least `spike_factor` times that of the previous window.
    Both counts come from one sliding window of twice the length, which avoids a join.
    """
    sliding_window = window(
        "received_at", f"{2 * seconds} seconds", f"{seconds} seconds"
    )
    current_start = timestamp_seconds(unix_seconds("window.start") + seconds)
    is_current = col("is_current")
    packets = col("packets")
    return (
        _filter_and_rename_ip(received, "dst_ip")
        .select(sliding_window, "dst_ip", "received_at")
        .withColumn("is_current", col("received_at") >= current_start)
        .groupBy("window", "dst_ip")
        .agg(
            count_if(is_current).alias("packets"),
            count_if(~is_current).alias("previous_packets"),
        )
        .filter(packets >= min_packets)
        .select(
            current_start.alias("start"),
            "window.end",
            "dst_ip",
            packets,
            "previous_packets",
        )
        .withColumn("alarming", packets >= spike_factor * col("previous_packets"))
    )


def source_history(flows: DataFrame) -> DataFrame:
    """Aggregate stored flows into one lookup row per source IP for `join_source_history`."""
    return (
        flows.filter(isnotnull("src_ip"))
        .groupBy("src_ip")
        .agg(
            count("*").alias("history_flows"),
            F.max("flowStart").alias("last_flow_start"),
        )
    )


def store_source_history(flows: DataFrame, catalog: CatalogStore) -> DataFrame:
    """Overwrite the `source_history` table, bucketed to avoid shuffling it in each micro-batch."""
    catalog.replace_bucketed(HISTORY_TABLE, source_history(flows), "src_ip")
    return catalog.read(HISTORY_TABLE)


def join_source_history(
    sent: DataFrame, history: DataFrame, seconds: int = 60
) -> DataFrame:
    """Count packets per source IP and window, flagging sources missing from `history` as new."""
    src_packets = _filter_and_rename_ip(sent, "src_ip")
    return (
        aggregate_by_window(
            src_packets, seconds, ["src_ip"], count("*").alias("packets")
        )
        .join(history, "src_ip", "left")
        .select(
            "start",
            "end",
            "src_ip",
            "packets",
            zeroifnull("history_flows").alias("history_flows"),
            "last_flow_start",
            isnull("history_flows").alias("is_new"),
        )
    )


def _filter_and_rename_ip(packets: DataFrame, new_name: str) -> DataFrame:
    return packets.filter(isnotnull("ip")).withColumnRenamed("ip", new_name)

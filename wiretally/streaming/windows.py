"""Time-windowed aggregations of packet counts and sizes.

Functions take decoded packets. Windows are `[start, end)`, aligned to the epoch, and based on
`received_at` unless stated otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    hll_sketch_estimate,
    isnotnull,
    stddev_samp,
    unix_micros,
    window,
)

from wiretally.functions.sketches import distinct_sketch
from wiretally.operators.ranking import top_n_per_group


def aggregate_by_window(
    packets_df: DataFrame,
    window_seconds: int,
    keys: Sequence[str],
    *aggregates: Column,
    time: str = "received_at",
) -> DataFrame:
    """Aggregate over tumbling windows and return `start`, `end`, the keys and the aggregates."""
    aggregated_df = packets_df.groupBy(
        window(time, f"{window_seconds} seconds"), *keys
    ).agg(*aggregates)
    return aggregated_df.select(
        "window.start", "window.end", *aggregated_df.columns[1:]
    )


def count_packets_by_protocol(
    packets_df: DataFrame, window_seconds: int = 10
) -> DataFrame:
    """Count packets with a non-null address per window and protocol.

    Dashboards expect the column name `different_src_ip`, although it is not a distinct count.
    """
    counts_df = aggregate_by_window(
        packets_df, window_seconds, ["protocol"], count("ip").alias("different_src_ip")
    )
    return counts_df.select("start", "end", "different_src_ip", "protocol")


def sum_protocol_bytes(
    packets_df: DataFrame, protocol: str = "TCP", window_seconds: int = 10
) -> DataFrame:
    """Sum packet lengths per window for the given protocol."""
    filtered_df = packets_df.filter(col("protocol") == protocol)
    return aggregate_by_window(
        filtered_df, window_seconds, [], F.sum("octets").alias("sum_length")
    )


def count_packets_per_window(
    packets_df: DataFrame, window_seconds: int = 15
) -> DataFrame:
    """Count packets with a non-null protocol per window.

    Dashboards expect the column name `different_protocols`, although it is not a distinct count.
    """
    return aggregate_by_window(
        packets_df, window_seconds, [], count("protocol").alias("different_protocols")
    )


def compute_length_stddev_by_port(
    sent_df: DataFrame, window_seconds: int = 15
) -> DataFrame:
    """Compute the sample standard deviation of packet length per window and source port."""
    stddev_length = stddev_samp("octets").alias("stddev_length")
    return aggregate_by_window(
        sent_df.withColumnRenamed("port", "src_port"),
        window_seconds,
        ["src_port"],
        stddev_length,
    )


def approx_distinct_sources(sent_df: DataFrame, window_seconds: int = 10) -> DataFrame:
    """Count packets and estimate distinct sources per window and protocol.

    The HyperLogLog sketch needs only a few KB of state per row.
    """
    approx_sources = hll_sketch_estimate(distinct_sketch(col("ip"))).alias(
        "approx_sources"
    )
    return aggregate_by_window(
        sent_df,
        window_seconds,
        ["protocol"],
        count("*").alias("packets"),
        approx_sources,
    )


def count_packets_by_port(
    received_df: DataFrame, window_seconds: int = 60
) -> DataFrame:
    """Count packets per window and destination port."""
    ports_df = received_df.filter(isnotnull("port")).withColumnRenamed(
        "port", "dst_port"
    )
    return aggregate_by_window(
        ports_df, window_seconds, ["dst_port"], count("*").alias("packets")
    )


def rank_top_ports(counts: DataFrame, places: int = 5) -> DataFrame:
    """Return the top `places` ports per window, using the maximum if a port has several counts.

    Counts only increase, so the new top N is a subset of the previous top N plus updated ports.
    """
    latest_counts_df = counts.groupBy("start", "end", "dst_port").agg(
        F.max("packets").alias("packets")
    )
    top_ports_df = top_n_per_group(
        latest_counts_df, ["start"], [desc("packets"), asc("dst_port")], places
    )
    return top_ports_df.select("start", "end", "place", "dst_port", "packets")


def is_on_time(max_delay: int) -> Column:
    """Check that `sent_at` is within `max_delay` seconds of `received_at`, in either direction."""
    return (
        F.abs(unix_micros("received_at") - unix_micros("sent_at")) <= max_delay * 10**6
    )


def traffic_by_sending_time(
    packets_df: DataFrame, max_delay: int, lateness: int, window_seconds: int = 10
) -> DataFrame:
    """Aggregate on-time packets and bytes per protocol in event-time (`sent_at`) windows.

    One message's `sent_at` can be `max_delay` ahead of its arrival and the next equally far
    behind, so the watermark delay is twice `max_delay` plus `lateness`. Messages outside that
    tolerance are filtered first, so senders with excessive clock skew never advance the watermark.
    """
    on_time_df = packets_df.filter(is_on_time(max_delay))
    return aggregate_by_window(
        on_time_df.withWatermark("sent_at", f"{2 * max_delay + lateness} seconds"),
        window_seconds,
        ["protocol"],
        count("*").alias("packets"),
        F.sum("octets").alias("sum_length"),
        time="sent_at",
    )

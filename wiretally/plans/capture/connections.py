"""Build connections and bidirectional flow records from captured packets.

A conversation is all packets of one protocol between two (address, port) endpoints. A gap longer
than `idle_seconds` ends a connection. Packets are pre-aggregated into blocks of a few seconds and
only the blocks are sessionized, so no single task gets all packets of a busy conversation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    greatest,
    isnull,
    lag,
    last,
    least,
    min_by,
    size,
    sort_array,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from wiretally.functions.nulls import all_not_null
from wiretally.functions.numbers import floor_div
from wiretally.operators.timeline import merge_intervals, count_overlaps

_MICROS_PER_SECOND = 10**6
_BLOCK_SECONDS = 5
_CONVERSATION_KEYS = ["protocol", "low_ip", "low_port", "high_ip", "high_port"]
_ENDPOINT_FIELDS = ["ip", "port"]
_HOST_PAIR_KEYS = ["src_ip", "dst_ip"]


def build_connections(raw_packets: DataFrame, idle_seconds: int = 60) -> DataFrame:
    """Return each connection's `start` in microseconds, its endpoints and an `answered` flag.

    The source is the sender of the first packet, with timestamp ties broken by the lower
    `packet_id`. Packets missing an endpoint or a protocol are dropped.
    """
    return (
        _sessionize_blocks(
            _with_conversation_keys(raw_packets, idle_seconds), idle_seconds
        )
        .groupBy(*_CONVERSATION_KEYS, "start", "opened_upwards")
        .agg((F.max("any_upwards") & ~F.min("all_upwards")).alias("answered"))
        .select("start", *_endpoint_columns(), "protocol", "answered")
    )


def flow_records(
    raw_packets: DataFrame, idle_seconds: int = 60, active_seconds: int = 1_800
) -> DataFrame:
    """Return one flow record with size and timing metrics per `active_seconds` of a connection."""
    packets = _with_conversation_keys(raw_packets, idle_seconds)
    time = col("time")
    block_keys = [*_CONVERSATION_KEYS, "block"]
    starts = _sessionize_blocks(packets, idle_seconds).select(
        *block_keys, "start", "opened_upwards"
    )
    flow_keys = [*_CONVERSATION_KEYS, "start", "opened_upwards", "cut"]
    block_window = Window.partitionBy(*flow_keys, "block").orderBy("time", "packet_id")
    blocks = (
        packets.join(starts, block_keys)
        .withColumn(
            "cut", floor_div(time - col("start"), active_seconds * _MICROS_PER_SECOND)
        )
        .withColumn("gap", time - lag(time).over(block_window))
        .groupBy(*flow_keys, "block")
        .agg(
            F.max(when(isnull("gap"), col("packet_id"))).alias("first_id"),
            count("*").alias("packets"),
            count_if(col("upwards") == col("opened_upwards")).alias("forward"),
            count("length").alias("lengths"),
            F.sum("length").alias("octets"),
            *(F.min(name).alias(f"min_{name}") for name in ("length", "time", "gap")),
            *(F.max(name).alias(f"max_{name}") for name in ("length", "time", "gap")),
        )
    )
    previous_end = lag("max_time").over(Window.partitionBy(*flow_keys).orderBy("block"))
    flow_start = F.min("min_time")
    flow_end = F.max("max_time")
    metrics = {
        "pktTotalCount": F.sum("packets"),
        "f_pktTotalCount": F.sum("forward"),
        "octetTotalCount": F.sum("octets"),
        "min_ps": F.min("min_length"),
        "max_ps": F.max("max_length"),
        "avg_ps": try_divide(F.sum("octets"), F.sum("lengths")),
        "flowStart": floor_div(flow_start, _MICROS_PER_SECOND),
        "flowEnd": floor_div(flow_end, _MICROS_PER_SECOND),
        "flowDuration": (flow_end - flow_start) / _MICROS_PER_SECOND,
        "min_piat": zeroifnull(F.min(least("min_gap", "lead_in"))) / _MICROS_PER_SECOND,
        "max_piat": zeroifnull(F.max(greatest("max_gap", "lead_in")))
        / _MICROS_PER_SECOND,
    }
    return (
        blocks.withColumn("lead_in", col("min_time") - previous_end)
        .groupBy(*flow_keys)
        .agg(
            min_by("first_id", "block").alias("first_packet_id"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("first_packet_id", *_endpoint_columns(), "protocol", *metrics)
    )


def detect_port_scans(
    connections: DataFrame, min_ports: int = 20, window_seconds: int = 60
) -> DataFrame:
    """Return the host pairs with connections to at least `min_ports` ports in `window_seconds`.

    Expects the output of `build_connections`. Each attempt keeps its port active for
    `window_seconds`, so the port count at any time is the number of overlapping intervals.
    This avoids a self-join on the connections.
    """
    attempts = connections.withColumn("end", col("start"))
    intervals = merge_intervals(
        attempts,
        [*_HOST_PAIR_KEYS, "dst_port"],
        window_seconds * _MICROS_PER_SECOND,
        {},
    )
    active_port_counts = count_overlaps(
        intervals.withColumn("end", col("end") + window_seconds * _MICROS_PER_SECOND),
        _HOST_PAIR_KEYS,
        600 * _MICROS_PER_SECOND,
    )
    scans = (
        active_port_counts.filter(col("level") >= min_ports)
        .groupBy(*_HOST_PAIR_KEYS)
        .agg(
            timestamp_micros(F.min("time")).alias("detected_at"),
            F.max("level").alias("peak_ports"),
        )
    )
    answered_ports = collect_set(when(col("answered"), col("dst_port")))
    port_stats = connections.groupBy(*_HOST_PAIR_KEYS).agg(
        size(collect_set("dst_port")).cast("bigint").alias("ports"),
        sort_array(answered_ports).alias("answered_ports"),
    )
    return scans.join(port_stats, _HOST_PAIR_KEYS)


def _with_conversation_keys(raw_packets: DataFrame, idle_seconds: int) -> DataFrame:
    """Put endpoints in canonical low/high order; `upwards` flags packets sent from low to high."""
    src, dst = (
        struct(col(f"{side}_ip").alias("ip"), col(f"{side}_port").alias("port"))
        for side in ("src", "dst")
    )
    endpoints = {"low": least(src, dst), "high": greatest(src, dst)}
    time = unix_micros("sent_at")
    has_five_tuple = all_not_null(
        "src_ip", "src_port", "dst_ip", "dst_port", "protocol"
    )
    return raw_packets.filter(has_five_tuple).select(
        "protocol",
        *(
            endpoint[field].alias(f"{name}_{field}")
            for name, endpoint in endpoints.items()
            for field in _ENDPOINT_FIELDS
        ),
        floor_div(time, min(_BLOCK_SECONDS, idle_seconds) * _MICROS_PER_SECOND).alias(
            "block"
        ),
        (src <= dst).alias("upwards"),
        time.alias("time"),
        "packet_id",
        "length",
    )


def _sessionize_blocks(packets: DataFrame, idle_seconds: int) -> DataFrame:
    """Return each block with the `start` and initial direction of its connection."""
    blocks = packets.groupBy(*_CONVERSATION_KEYS, "block").agg(
        F.min(struct("time", "packet_id", "upwards")).alias("first"),
        F.max("time").alias("last_time"),
        F.max("upwards").alias("any_upwards"),
        F.min("upwards").alias("all_upwards"),
    )
    conversation_window = Window.partitionBy(*_CONVERSATION_KEYS).orderBy("block")
    gap = col("first.time") - lag("last_time").over(conversation_window)
    first_packet = when(
        gap.isNull() | (gap > idle_seconds * _MICROS_PER_SECOND), col("first")
    )
    return (
        blocks.withColumn("opener", first_packet)
        .withColumn(
            "opener", last("opener", ignorenulls=True).over(conversation_window)
        )
        .withColumns(
            {"start": col("opener.time"), "opened_upwards": col("opener.upwards")}
        )
    )


def _endpoint_columns() -> list[Column]:
    def resolve_field(
        side: str, field: str, upward_prefix: str, downward_prefix: str
    ) -> Column:
        when_upward = when(col("opened_upwards"), col(f"{upward_prefix}_{field}"))
        return when_upward.otherwise(col(f"{downward_prefix}_{field}")).alias(
            f"{side}_{field}"
        )

    prefixes = {"src": ("low", "high"), "dst": ("high", "low")}
    return [
        resolve_field(side, field, *pair)
        for side, pair in prefixes.items()
        for field in _ENDPOINT_FIELDS
    ]

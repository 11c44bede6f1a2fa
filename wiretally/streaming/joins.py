"""Stream-stream joins between the packets that a host sent and those it received.

Spark does not handle skew in streaming joins, and any host can become a hot key. Each host's
messages are therefore salted over a grid: a sent message is replicated across one row and a
received message across one column. Every pair still matches in exactly one cell, and the cells
are distributed across tasks.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    unix_micros,
    when,
    window,
    window_time,
)

from wiretally.functions.numbers import floor_div
from wiretally.schemas import SIDES
from wiretally.workspace import materialize_with_stats

_MICROS_PER_SECOND = 10**6
_MAX_SKEWED_HOSTS = 1_000
_UNANSWERED_SALT_BUCKETS = 1_024
# Cells are hash-partitioned, so several per task are needed to balance the load.
_CELLS_PER_TASK = 8
_SIDE_COLUMN_ALIASES = {
    "ip": "ip",
    "msg_partition": "partition",
    "msg_offset": "offset",
    "port": "port",
    "protocol": "protocol",
    "length": "length",
    "received_at": "time",
}


@dataclass(frozen=True)
class SaltGrids:
    """Salt grid dimensions: `split` rows and columns, with per-host overrides in `busy_hosts`."""

    split: int = 1
    busy_hosts: Mapping[str, Sequence[int]] = field(default_factory=dict)

    def parts(self, side: str) -> Column:
        """Return the number of salt buckets on one side for the row's `ip`."""
        if not self.busy_hosts:
            return lit(self.split)
        skewed_ips = list(self.busy_hosts)
        bucket_counts = [self.busy_hosts[ip][SIDES.index(side)] for ip in skewed_ips]
        counts_by_ip = map_from_arrays(lit(skewed_ips), lit(bucket_counts))
        return when(col("ip").isin(skewed_ips), counts_by_ip[col("ip")]).otherwise(
            self.split
        )


def find_skewed_hosts(packets: DataFrame, num_tasks: int) -> dict[str, tuple[int, int]]:
    """Use recorded packets to size a salt grid for each host that would overload a task.

    The cell count is proportional to the host's share of all messages or of all joined pairs,
    whichever is larger. Join results are still complete for hosts without a custom grid.
    """
    host_counts = materialize_with_stats(
        packets.filter(isnotnull("ip"))
        .groupBy("ip")
        .agg(
            *(
                count_if(col("side") == side).cast("double").alias(side)
                for side in SIDES
            )
        ),
        messages=expr("greatest(sum(src + dst), 1)"),
        pairs=expr("greatest(sum(src * dst), 1)"),
    )
    total_messages = host_counts.totals["messages"]
    total_pairs = host_counts.totals["pairs"]
    shares = expr("src + dst") / total_messages, expr("src * dst") / total_pairs
    by_share = host_counts.rows.withColumn("share", greatest(*shares)).orderBy(
        desc("share")
    )
    grids = {}
    for ip, sent, received, share in by_share.take(_MAX_SKEWED_HOSTS):
        num_cells = math.ceil(share * _CELLS_PER_TASK * num_tasks)
        if num_cells > 1:
            # This grid shape minimizes message replication.
            num_rows = min(
                num_cells, math.ceil(math.sqrt(num_cells * (sent + 1) / (received + 1)))
            )
            grids[ip] = (num_rows, math.ceil(num_cells / num_rows))
    return grids


def join_relay_packets(
    sent: DataFrame, received: DataFrame, grids: SaltGrids
) -> DataFrame:
    """Join every packet that a host sent with every packet it received, with no time bound.

    State is never evicted, and the output grows quadratically with a host's traffic.
    Use `join_relay_packets_within` for jobs that run indefinitely.
    """
    pairs = _replicate_to_salt_grid(sent, "src", grids).join(
        _replicate_to_salt_grid(received, "dst", grids),
        _equi_join_conditions("ip", "cell"),
    )
    return pairs.select(
        *_side_prefixed_columns("ip", "port", "protocol", "length"), _join_timestamp()
    )


def join_relay_packets_within(
    sent: DataFrame, received: DataFrame, grids: SaltGrids, seconds: int = 10
) -> DataFrame:
    """Join a host's sent and received packets that are at most `seconds` apart, in either order.

    The join key includes a time period because Spark compares each message with all state rows
    for its key. A received message near a period boundary is replicated to the adjacent period.
    """
    time_us = unix_micros("received_at")
    tolerance_us = seconds * _MICROS_PER_SECOND
    period_us = 4 * tolerance_us
    periods = sequence(
        floor_div(time_us - tolerance_us, period_us),
        floor_div(time_us + tolerance_us, period_us),
    )
    left = sent.withColumn("period", floor_div(time_us, period_us))
    right = received.withColumn("period", explode(periods))
    tolerance = expr(f"INTERVAL {seconds} SECONDS")
    src_time = col("src_time")
    in_range = col("dst_time").between(src_time - tolerance, src_time + tolerance)
    pairs = _replicate_to_salt_grid(left, "src", grids, "period").join(
        _replicate_to_salt_grid(right, "dst", grids, "period"),
        [*_equi_join_conditions("ip", "cell", "period"), in_range],
    )
    return pairs.select(
        col("src_ip").alias("ip"),
        *_side_prefixed_columns("partition", "offset", "port", "protocol", "length"),
        _join_timestamp(),
    )


def unanswered_packets(
    sent: DataFrame, received: DataFrame, seconds: int = 10
) -> DataFrame:
    """Return sent packets whose host received nothing within the following `seconds`.

    With periods of `seconds`, it is enough to check the last arrival in the packet's own period
    and the first in the next, so each packet joins one summary row instead of every response.
    Sent packets are salted for all hosts, and each summary is replicated only to buckets in use.
    """
    sliding_window = window(
        "received_at", f"{2 * seconds} seconds", f"{seconds} seconds"
    )
    time_us = unix_micros("received_at")
    period_us = seconds * _MICROS_PER_SECOND
    salted_sent = sent.filter(isnotnull("ip")).select(
        "msg_partition",
        "msg_offset",
        "received_at",
        col("ip").alias("src_ip"),
        col("port").alias("src_port"),
        "protocol",
        floor_div(time_us, period_us).alias("src_period"),
        _salt_bucket(lit(_UNANSWERED_SALT_BUCKETS)).alias("src_part"),
    )
    in_first_period = time_us < unix_micros("window.start") + period_us
    is_arrival = isnull("part")
    arrival_summary = (
        received.filter(isnotnull("ip"))
        .select("ip", "received_at", lit(None).cast("int").alias("part"))
        .union(salted_sent.select("src_ip", "received_at", "src_part"))
        .select(sliding_window, "*")
        .groupBy("window", "ip")
        .agg(
            F.max(when(is_arrival & in_first_period, time_us)).alias("last_in_period"),
            F.min(when(is_arrival & ~in_first_period, time_us)).alias("first_in_next"),
            collect_set(when(in_first_period, col("part"))).alias("parts"),
        )
        .select(
            window_time("window").alias("dst_time"),
            col("ip").alias("dst_ip"),
            floor_div(unix_micros("window.start"), period_us).alias("dst_period"),
            "last_in_period",
            "first_in_next",
            "parts",
        )
        .withColumn("dst_part", explode("parts"))
        .drop("parts")
    )
    # Equal periods imply this range, but Spark needs an explicit time bound to evict state.
    upper_bound = col("received_at") + expr(f"INTERVAL {2 * seconds} SECONDS")
    in_range = col("dst_time").between(col("received_at"), upper_bound)
    is_answered = (col("last_in_period") >= time_us) | (
        col("first_in_next") <= time_us + period_us
    )
    return (
        salted_sent.join(
            arrival_summary,
            [*_equi_join_conditions("ip", "period", "part"), in_range],
            "left",
        )
        .filter(~is_answered.eqNullSafe(True))
        .select(
            "msg_partition",
            "msg_offset",
            "received_at",
            "src_ip",
            "src_port",
            "protocol",
        )
    )


def _replicate_to_salt_grid(
    packets: DataFrame, side: str, grids: SaltGrids, *extra_cols: str
) -> DataFrame:
    """Replicate each message across its grid row or column; prefix column names with `side`."""
    num_rows, num_cols = map(grids.parts, SIDES)
    salt = _salt_bucket(grids.parts(side))
    if side == "src":
        cells = sequence(salt * num_cols, (salt + 1) * num_cols - 1)
    else:
        cells = sequence(salt, salt + (num_rows - 1) * num_cols, num_cols)
    return packets.filter(isnotnull("ip")).select(
        *(
            col(name).alias(f"{side}_{alias}")
            for name, alias in _SIDE_COLUMN_ALIASES.items()
        ),
        *(col(name).alias(f"{side}_{name}") for name in extra_cols),
        explode(cells).alias(f"{side}_cell"),
    )


def _salt_bucket(num_buckets: Column) -> Column:
    return pmod(F.hash("msg_partition", "msg_offset"), num_buckets)


def _equi_join_conditions(*join_keys: str) -> list[Column]:
    return [col(f"src_{key}") == col(f"dst_{key}") for key in join_keys]


def _side_prefixed_columns(*names: str) -> list[str]:
    return [f"{side}_{name}" for side in SIDES for name in names]


def _join_timestamp() -> Column:
    return greatest("src_time", "dst_time").alias("join_timestamp")

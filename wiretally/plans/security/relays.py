"""Relay (stepping-stone) detection: hosts that open a flow shortly after receiving one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, isnotnull, lit, struct

from wiretally.operators.lookup import lookup
from wiretally.operators.timeline import sliding_sums


def flow_relay_hosts(flows: DataFrame, max_delay: int = 10) -> DataFrame:
    """Count incoming flows followed within `max_delay` seconds by one to a third host, per host.

    `relays` counts these flow pairs, `origins` their distinct source hosts and `targets` their
    distinct destination hosts. The pairs are never materialized, since their number grows
    quadratically on busy hosts. Instead, a flow's match count is the number of opposite-direction
    flows in its time window, minus those with the same peer.
    """
    events = flows.filter(
        (col("src_ip") != col("dst_ip")) & isnotnull("flowStart")
    ).select(
        inline(
            array(
                _host_event("dst_ip", "src_ip", 1, 0),
                _host_event("src_ip", "dst_ip", 0, 1),
            )
        ),
        col("flowStart").alias("time"),
    )
    counts = (F.sum("incoming").alias("incoming"), F.sum("outgoing").alias("outgoing"))
    incoming = col("incoming")
    outgoing = col("outgoing")

    host_counts = sliding_sums(
        events.groupBy("host", "time").agg(*counts),
        ["host"],
        {
            "all_after": ("outgoing", 0, max_delay),
            "all_before": ("incoming", -max_delay, 0),
        },
    )
    candidates = host_counts.filter(
        (incoming * col("all_after") > 0) | (outgoing * col("all_before") > 0)
    ).drop("incoming", "outgoing")
    peer_counts = sliding_sums(
        lookup(events, candidates, ["host", "time"])
        .groupBy("host", "peer", "time", "all_after", "all_before")
        .agg(*counts),
        ["host", "peer"],
        {
            "own_after": ("outgoing", 0, max_delay),
            "own_before": ("incoming", -max_delay, 0),
        },
    )

    relays_from_peer = incoming * (col("all_after") - col("own_after"))
    relays_to_peer = outgoing * (col("all_before") - col("own_before"))
    return (
        peer_counts.groupBy("host", "peer")
        .agg(
            F.sum(relays_from_peer).alias("as_origin"),
            F.sum(relays_to_peer).alias("as_target"),
        )
        .groupBy(col("host").alias("relay_ip"))
        .agg(
            F.sum("as_origin").alias("relays"),
            count_if(col("as_origin") > 0).alias("origins"),
            count_if(col("as_target") > 0).alias("targets"),
        )
        .filter(col("relays") > 0)
    )


def _host_event(host_col: str, peer_col: str, incoming: int, outgoing: int) -> Column:
    return struct(
        col(host_col).alias("host"),
        col(peer_col).alias("peer"),
        lit(incoming).alias("incoming"),
        lit(outgoing).alias("outgoing"),
    )

"""Traffic totals by hour, host, subnet and service."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lag,
    lit,
    nullif,
    struct,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from wiretally.functions.addresses import subnet_24
from wiretally.functions.epochs import HOUR, day_parts, period_start, utc_date
from wiretally.functions.nulls import all_not_null
from wiretally.operators.lookup import lookup


def hourly_traffic(flows: DataFrame) -> DataFrame:
    """Count flows, packets, bytes and distinct sources per start hour and protocol."""
    hour_start = period_start(col("flowStart"), HOUR).alias("hour_start")
    return flows.groupBy(hour_start, "proto", "application_protocol").agg(
        count("*").alias("flows"),
        F.sum("pktTotalCount").alias("packets"),
        F.sum("octetTotalCount").alias("octets"),
        count_distinct("src_ip").alias("sources"),
    )


def host_traffic_profile(flows: DataFrame) -> DataFrame:
    """Return each host's traffic as source and destination, peer count and first/last seen time."""
    roles = array(
        *(
            struct(
                col(host_col).alias("ip"),
                col(peer_col).alias("peer"),
                lit(is_source).alias("sent"),
            )
            for host_col, peer_col, is_source in (
                ("src_ip", "dst_ip", True),
                ("dst_ip", "src_ip", False),
            )
        )
    )
    is_source = col("sent")
    octets = col("octetTotalCount")
    return (
        flows.select(inline(roles), octets, "flowStart")
        .filter(isnotnull("ip"))
        .groupBy("ip")
        .agg(
            count_if(is_source).alias("flows_as_source"),
            count_if(~is_source).alias("flows_as_destination"),
            zeroifnull(F.sum(when(is_source, octets))).alias("octets_as_source"),
            zeroifnull(F.sum(when(~is_source, octets))).alias("octets_as_destination"),
            count_distinct(nullif("peer", "ip")).alias("peers"),
            F.min("flowStart").alias("first_seen"),
            F.max("flowStart").alias("last_seen"),
        )
    )


def subnet_traffic_matrix(flows: DataFrame) -> DataFrame:
    """Count flows, bytes and distinct sources per source and destination /24 subnet."""
    return flows.groupBy(
        subnet_24(col("src_ip")).alias("src_subnet"),
        subnet_24(col("dst_ip")).alias("dst_subnet"),
    ).agg(
        count("*").alias("flows"),
        F.sum("octetTotalCount").alias("octets"),
        count_distinct("src_ip").alias("sources"),
    )


def monthly_service_share(flows: DataFrame) -> DataFrame:
    """Compute each service's share of monthly bytes and growth over the previous calendar month."""
    service_totals = (
        flows.filter(all_not_null("flowStart", "octetTotalCount"))
        .groupBy(
            trunc(utc_date(col("flowStart")), "month").alias("month"), "web_service"
        )
        .agg(F.sum("octetTotalCount").alias("octets"))
    )
    # Safe to broadcast: one row per calendar month, regardless of traffic volume.
    monthly_totals = broadcast(
        service_totals.groupBy("month").agg(F.sum("octets").alias("month_octets"))
    )
    service_window = Window.partitionBy("web_service").orderBy("month")
    is_consecutive = lag("month").over(service_window) == add_months("month", -1)
    prev_month_octets = when(is_consecutive, lag("octets").over(service_window))
    return (
        service_totals.join(monthly_totals, "month")
        .withColumns(day_parts(col("month")))
        .select(
            "start_year",
            "start_month",
            "web_service",
            "octets",
            try_divide("octets", "month_octets").alias("share"),
            try_divide("octets", prev_month_octets).alias("growth_factor"),
        )
    )


def flow_share_of_source(flows: DataFrame) -> DataFrame:
    """Enrich each flow with its source's aggregates and its share of the source's bytes."""
    source_stats = flows.groupBy("src_ip").agg(
        count("flow_key").alias("source_flows"),
        F.sum("octetTotalCount").alias("source_octets"),
        avg("flowDuration").alias("source_avg_duration"),
        F.min("avg_ps").alias("source_min_avg_ps"),
    )
    flow_details = flows.select("flow_key", "src_ip", "flowStart", "octetTotalCount")
    return lookup(flow_details, source_stats, ["src_ip"]).withColumn(
        "share", try_divide("octetTotalCount", "source_octets")
    )

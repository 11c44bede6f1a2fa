"""Detection of scanning, beaconing, heavy uploads and day-to-day changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode,
    sort_array,
    sqrt,
    try_divide,
    try_multiply,
    unix_date,
)

from wiretally.functions.epochs import HOUR, period_start, utc_date
from wiretally.functions.nulls import all_not_null
from wiretally.functions.numbers import widen_integer
from wiretally.operators.ordering import with_running_total
from wiretally.operators.timeline import gap_moments


def fan_out_sources(flows: DataFrame, min_destinations: int = 20) -> DataFrame:
    """Find sources that contact at least `min_destinations` destinations in a clock hour.

    Single-packet flows are also counted, since they suggest probing.
    """
    return (
        flows.filter(all_not_null("src_ip", "dst_ip", "flowStart"))
        .groupBy(period_start(col("flowStart"), HOUR).alias("hour_start"), "src_ip")
        .agg(
            count_distinct("dst_ip").alias("destinations"),
            count("*").alias("flows"),
            count_if(col("pktTotalCount") == 1).alias("single_packet_flows"),
        )
        .filter(col("destinations") >= min_destinations)
    )


def beaconing_pairs(
    flows: DataFrame, min_starts: int = 10, min_regularity: int = 10
) -> DataFrame:
    """Find address pairs whose flows start at regular intervals.

    The mean gap between starts must be at least `min_regularity` times the standard deviation.
    """
    starts = flows.filter(all_not_null("src_ip", "dst_ip", "flowStart"))
    pair_stats = gap_moments(
        starts.withColumnRenamed("flowStart", "time"), ["src_ip", "dst_ip"]
    )
    num_gaps = col("times") - 1
    span = widen_integer(col("last")) - col("first")
    # Variance scaled by num_gaps squared is an integer, so the comparison is exact.
    scaled_variance = try_multiply("squared_gaps", num_gaps) - span * span
    return (
        pair_stats.filter(col("times") >= min_starts)
        .filter(try_multiply(scaled_variance, lit(min_regularity**2)) <= span * span)
        .select(
            "src_ip",
            "dst_ip",
            col("times").alias("starts"),
            col("first").alias("first_start"),
            try_divide(span.cast("double"), num_gaps).alias("mean_gap"),
            try_divide(sqrt(scaled_variance), num_gaps).alias("gap_stddev"),
        )
    )


def upload_heavy_sources(
    flows: DataFrame, min_octets: float = 100_000, ratio: float = 10
) -> DataFrame:
    """Find days when a source sent at least `min_octets` and over `ratio` times what it received.

    Requires raw flows, since cleaning drops the per-direction byte counts.
    """
    sent = col("sent_octets")
    return (
        flows.filter(
            all_not_null(
                "src_ip", "flowStart", "f_octetTotalCount", "b_octetTotalCount"
            )
        )
        .groupBy(utc_date(col("flowStart")).alias("flow_date"), "src_ip")
        .agg(
            count("*").alias("flows"),
            F.sum("f_octetTotalCount").alias("sent_octets"),
            F.sum("b_octetTotalCount").alias("received_octets"),
            count_distinct("dst_ip").alias("destinations"),
        )
        .filter((sent >= min_octets) & (sent > ratio * col("received_octets")))
    )


def source_volume_spikes(
    flows: DataFrame,
    factor: int = 3,
    lookback_days: int = 14,
    min_baseline_days: int = 3,
) -> DataFrame:
    """Find days when a source's bytes exceed `factor` times its average over recent active days."""
    daily_totals = (
        flows.filter(all_not_null("src_ip", "flowStart", "octetTotalCount"))
        .groupBy(utc_date(col("flowStart")).alias("flow_date"), "src_ip")
        .agg(F.sum("octetTotalCount").alias("octets"))
        .withColumn("day", unix_date("flow_date"))
    )
    lookback = (
        Window.partitionBy("src_ip").orderBy("day").rangeBetween(-lookback_days, -1)
    )
    active_days = col("active_days")
    total = col("total")
    return (
        daily_totals.withColumns(
            {
                "active_days": count("*").over(lookback),
                "total": F.sum("octets").over(lookback),
            }
        )
        .filter(active_days >= min_baseline_days)
        .filter(
            widen_integer(col("octets")) * active_days > widen_integer(total) * factor
        )
        .select(
            "flow_date",
            "src_ip",
            "octets",
            active_days.cast("int").alias("baseline_days"),
            (total / active_days).alias("baseline_octets"),
        )
    )


def new_pairs_per_day(flows: DataFrame) -> DataFrame:
    """Count active and new address pairs per day, with a running total of known pairs."""
    # The collected set is bounded: at most one entry per calendar day, regardless of flow count.
    pair_dates = (
        flows.filter(all_not_null("src_ip", "dst_ip", "flowStart"))
        .groupBy("src_ip", "dst_ip")
        .agg(sort_array(collect_set(utc_date(col("flowStart")))).alias("days"))
    )
    daily_counts = (
        pair_dates.select(posexplode("days").alias("earlier_days", "flow_date"))
        .groupBy("flow_date")
        .agg(
            count("*").alias("active_pairs"),
            count_if(col("earlier_days") == 0).alias("new_pairs"),
        )
    )
    return with_running_total(
        daily_counts, [asc("flow_date")], col("new_pairs"), "known_pairs"
    )

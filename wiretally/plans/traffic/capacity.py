"""Capacity planning: flow sessionization, concurrency and bandwidth."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    isnotnull,
    lit,
    sort_array,
    try_subtract,
    zeroifnull,
)

from wiretally.functions.epochs import DAY, utc_date
from wiretally.operators.timeline import (
    merge_intervals,
    peak_overlap,
    prorate_over_slots,
)

# Links are billed by the 95th percentile of their five-minute rates.
BILLING_SLOT_SECONDS = 300
BILLING_PERCENTILE = 0.95


def stitch_long_flows(flows: DataFrame, max_gap: int = 60) -> DataFrame:
    """Merge each flow key's records into connections, allowing gaps of up to `max_gap` seconds."""
    sums = {
        "records": lit(1),
        "packets": col("pktTotalCount"),
        "octets": col("octetTotalCount"),
    }
    records = _to_intervals(flows).filter(isnotnull("flow_key"))
    return merge_intervals(records, ["flow_key"], max_gap, sums).withColumnsRenamed(
        {"start": "connection_start", "end": "connection_end"}
    )


def peak_concurrent_flows(flows: DataFrame) -> DataFrame:
    """Return the peak concurrent flow count per IP protocol and the first second it occurs."""
    return peak_overlap(_to_intervals(flows), ["proto"]).withColumnsRenamed(
        {"intervals": "flows", "peak": "peak_flows"}
    )


def daily_p95_bandwidth(flows: DataFrame) -> DataFrame:
    """Compute daily bytes and the peak and 95th-percentile five-minute rates in bit/s.

    A flow's bytes are prorated evenly over its duration. Flows longer than a day are treated as
    clock errors and excluded.
    """
    valid_flows = _to_intervals(flows).filter(
        (try_subtract("end", "start") <= DAY) & (col("octetTotalCount") >= 0)
    )
    slots = prorate_over_slots(
        valid_flows.withColumnRenamed("octetTotalCount", "amount"), BILLING_SLOT_SECONDS
    )
    slots_per_day = DAY // BILLING_SLOT_SECONDS
    percentile_index = slots_per_day - math.ceil(BILLING_PERCENTILE * slots_per_day)
    rate = col("amount") * 8 / BILLING_SLOT_SECONDS
    return (
        slots.groupBy(utc_date(col("slot") * BILLING_SLOT_SECONDS).alias("flow_date"))
        .agg(
            F.sum("amount").alias("octets"),
            sort_array(collect_list(rate), asc=False).alias("rates"),
        )
        .select(
            "flow_date",
            "octets",
            get("rates", 0).alias("peak_bps"),
            zeroifnull(get("rates", percentile_index)).alias("p95_bps"),
        )
    )


def _to_intervals(flows: DataFrame) -> DataFrame:
    renamed = flows.withColumnsRenamed({"flowStart": "start", "flowEnd": "end"})
    return renamed.filter(col("end") >= col("start"))

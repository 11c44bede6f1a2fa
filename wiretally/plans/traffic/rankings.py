"""Rankings of flows, sources and services by byte volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    desc,
    isnotnull,
    try_divide,
)

from wiretally.functions.epochs import utc_date
from wiretally.functions.nulls import all_not_null
from wiretally.operators.ordering import top_n
from wiretally.operators.ranking import (
    dominant_category,
    top_n_per_group,
    top_n_per_group_with_ties,
)


def largest_flows(flows: DataFrame, n: int = 100) -> DataFrame:
    """Return the top `n` flows by bytes, breaking ties by earliest start time."""
    output_cols = ("flow_key", "src_ip", "dst_ip", "flowStart", "octetTotalCount")
    tiebreakers = map(asc_nulls_last, ("flowStart", "flow_key", "src_ip", "dst_ip"))
    valid_flows = flows.filter(isnotnull("octetTotalCount")).select(*output_cols)
    return top_n(valid_flows, [desc("octetTotalCount"), *tiebreakers], n).select(
        "place", *output_cols
    )


def top_flows_per_source(flows: DataFrame, n: int = 3) -> DataFrame:
    """Return the flows with the `n` largest byte counts per source, including ties."""
    valid_flows = flows.filter(isnotnull("octetTotalCount"))
    return top_n_per_group_with_ties(
        valid_flows, ["src_ip"], "octetTotalCount", n
    ).select(
        "src_ip",
        col("place").alias("size_rank"),
        "flow_key",
        "dst_ip",
        "flowStart",
        "octetTotalCount",
    )


def top_talkers_per_day(flows: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's top `n` sources by bytes, with their share of the daily total."""
    dated_flows = flows.filter(
        all_not_null("src_ip", "flowStart", "octetTotalCount")
    ).withColumn("flow_date", utc_date(col("flowStart")))
    source_totals = dated_flows.groupBy("flow_date", "src_ip").agg(
        count("*").alias("flows"), F.sum("octetTotalCount").alias("octets")
    )
    daily_totals = dated_flows.groupBy("flow_date").agg(
        F.sum("octetTotalCount").alias("day_octets")
    )
    return (
        top_n_per_group(
            source_totals, ["flow_date"], [desc("octets"), asc("src_ip")], n
        )
        .join(daily_totals, "flow_date")
        .withColumn("share", try_divide("octets", "day_octets"))
        .select("flow_date", "place", "src_ip", "flows", "octets", "share")
    )


def dominant_service_per_source(flows: DataFrame) -> DataFrame:
    """Return each source's top web service by bytes, with its share of the source's total."""
    valid_flows = flows.filter(isnotnull("octetTotalCount"))
    return dominant_category(
        valid_flows, ["src_ip"], "web_service", F.sum("octetTotalCount")
    ).select(
        "src_ip",
        "web_service",
        col("weight").alias("service_octets"),
        col("total_weight").alias("source_octets"),
        try_divide("weight", "total_weight").alias("share"),
    )

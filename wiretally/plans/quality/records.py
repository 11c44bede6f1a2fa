"""Validation and deduplication of typed flow records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit

from wiretally.functions.addresses import MAX_PORT, is_ipv4
from wiretally.functions.epochs import utc_date
from wiretally.operators.versions import keep_latest_version, split_duplicate_candidates
from wiretally.schemas import FLOW_DEDUP_KEYS, FLOW_VERSION_COLUMNS


def flow_rule_violations() -> dict[str, Column]:
    """Map each rule name to a predicate that is true when a raw flow record violates it."""
    packets = col("pktTotalCount")
    return {
        "missing_key": isnull("flow_key"),
        "missing_duration": isnull("flowDuration"),
        "not_ipv4_source": ~is_ipv4(col("src_ip")),
        "bad_port": ~col("src_port").between(0, MAX_PORT),
        "no_packets": packets <= 0,
        "bad_times": (col("flowEnd") < col("flowStart")) | (col("flowDuration") < 0),
        "bad_sizes": col("min_ps") > col("max_ps"),
        "direction_mismatch": col("f_pktTotalCount") + col("b_pktTotalCount")
        != packets,
    }


def flow_quality_by_day(flows: DataFrame) -> DataFrame:
    """Count raw flows and violations of each rule, per day."""
    return flows.groupBy(utc_date(col("flowStart")).alias("flow_date")).agg(
        count("*").alias("flows"),
        *(
            count_if(violation).alias(name)
            for name, violation in flow_rule_violations().items()
        ),
    )


def deduplicate_flows(flows: DataFrame) -> DataFrame:
    """Keep the latest version of each flow, with all columns and a `copies` count.

    Records with the same key and start time are duplicates. The one with the latest end time is
    kept, with ties broken by highest packet count, then highest byte count. Records with a null
    key or start time cannot be matched and are all kept.
    """
    unique, candidates = split_duplicate_candidates(flows, FLOW_DEDUP_KEYS)
    copies = count("*").alias("copies")
    deduplicated = keep_latest_version(
        candidates, FLOW_DEDUP_KEYS, FLOW_VERSION_COLUMNS, copies
    )
    return unique.withColumn("copies", lit(1)).unionByName(deduplicated)

"""Distinct counts, quantiles and heavy hitters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    nanvl,
    nullif,
    spark_partition_id,
    struct,
    substring_index,
)

from wiretally.functions.epochs import utc_date
from wiretally.functions.nulls import all_not_null
from wiretally.functions.sketches import distinct_sketch
from wiretally.operators.skew import find_heavy_keys

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# A KLL sketch of this size uses up to 200 KB and has a rank error below 0.04% at 99% confidence.
_SKETCH_SIZE = 8_192
_MERGE_BUCKETS = 1_000


def daily_source_sketches(flows: DataFrame) -> DataFrame:
    """Build a mergeable HLL sketch of source addresses per web service and day."""
    return (
        flows.filter(all_not_null("src_ip", "flowStart"))
        .groupBy("web_service", utc_date(col("flowStart")).alias("flow_date"))
        .agg(count("*").alias("flows"), distinct_sketch(col("src_ip")).alias("sources"))
    )


def estimate_sources_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sources per service by day, month and overall from the daily sketches."""
    day = col("flow_date").cast("string")
    periods = array(day, substring_index(day, "-", 2), lit("all"))
    return (
        sketches.withColumn("period", explode(array_compact(periods)))
        .groupBy("web_service", "period")
        .agg(
            F.sum("flows").alias("flows"),
            hll_sketch_estimate(hll_union_agg("sources")).alias("approx_sources"),
        )
    )


def flow_quantiles(
    flows: DataFrame,
    measures: Sequence[str] = ("flowDuration", "octetTotalCount", "avg_ps", "max_piat"),
) -> DataFrame:
    """Estimate the p50, p95 and p99 of each measure per application protocol.

    Each estimate is an observed value with a rank error below 0.1%. Sketches are built per input
    partition and merged in two stages, so that no single task receives all of them.
    """
    # Sketches ignore NaN, so substitute infinity, which also sorts last.
    infinity = lit(float("inf"))
    values = {name: col(name).cast("double") for name in measures}
    summaries = (
        struct(
            lit(name).alias("measure"),
            count(value).alias("value_count"),
            F.max(value).alias("highest"),
            kll_sketch_agg_double(nanvl(value, infinity), _SKETCH_SIZE).alias("sketch"),
        )
        for name, value in values.items()
    )
    quantiles = {
        name: kll_sketch_get_quantile_double("sketch", lit(rank))
        for name, rank in QUANTILES.items()
    }
    return (
        flows.select("application_protocol", *measures)
        .withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("application_protocol", "lane")
        .agg(array(*summaries).alias("summaries"))
        .select("application_protocol", inline("summaries"))
        .filter(col("value_count") > 0)
        .groupBy("application_protocol", "measure")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.max("highest").alias("highest"),
            kll_merge_agg_double("sketch").alias("sketch"),
        )
        .withColumns(
            {
                name: coalesce(nullif(quantile, infinity), "highest")
                for name, quantile in quantiles.items()
            }
        )
        .drop("highest", "sketch")
    )


def heavy_pairs(flows: DataFrame, inverse_support: int = 1_000) -> DataFrame:
    """Return the address pairs that account for at least `1 / inverse_support` of the flows.

    A fixed-size counter table identifies candidates and only those are counted, so
    `approx_flows` is exact.
    """
    pair_keys = ("src_ip", "dst_ip")
    heavy_keys = find_heavy_keys(
        flows.filter(all_not_null(*pair_keys)), pair_keys, inverse_support
    )
    return heavy_keys.withColumnRenamed("count", "approx_flows")

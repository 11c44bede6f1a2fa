"""Approximate queries over a dataset's flow history."""

from pyspark.sql import DataFrame, SparkSession

from wiretally.plans.estimates import sketches
from wiretally.sinks import Store, scratch_store
from wiretally.sources.dataset import flow_records


def approx_distinct_hosts(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Store daily sketches and estimate distinct sources per service by day, month and overall."""
    store = store or scratch_store(spark)
    store.replace(
        "source_sketches", sketches.daily_source_sketches(flow_records(spark, data_dir))
    )
    return sketches.estimate_sources_per_period(store.read("source_sketches"))


def approx_flow_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of duration, bytes, packet size and inter-arrival time per application."""
    return sketches.flow_quantiles(flow_records(spark, data_dir))


def approx_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the address pairs that account for at least 0.1% of all flows."""
    return sketches.heavy_pairs(flow_records(spark, data_dir))

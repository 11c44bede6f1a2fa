"""Graph analyses of the flow history of a dataset."""

from pyspark.sql import DataFrame, SparkSession

from wiretally.plans.topology import hosts
from wiretally.sources.dataset import flow_records


def host_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts into connected components."""
    return hosts.host_components(flow_records(spark, data_dir))


def host_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each host's centrality in the network using PageRank."""
    return hosts.host_pagerank(flow_records(spark, data_dir))


def relay_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace how far a compromise of the source with the most flows could have spread."""
    return hosts.relay_reach(flow_records(spark, data_dir))

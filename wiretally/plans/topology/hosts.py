"""Connected components, PageRank and temporal reachability on the host graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnotnull, lit

from wiretally.functions.nulls import all_not_null
from wiretally.operators.graph import connected_components, earliest_arrivals, pagerank


def host_components(flows: DataFrame) -> DataFrame:
    """Label each host with the lowest address and the size of its connected component."""
    return connected_components(_build_edges(flows)).withColumnsRenamed(
        {"vertex": "ip", "size": "hosts"}
    )


def host_pagerank(flows: DataFrame) -> DataFrame:
    """Compute each host's PageRank, with edges directed from flow source to destination."""
    return pagerank(_build_edges(flows)).withColumnRenamed("vertex", "ip")


def relay_reach(flows: DataFrame, origin: str | None = None) -> DataFrame:
    """Find hosts reachable from `origin` via time-ordered flows, with earliest arrival times.

    `origin` defaults to the source with the most flows.
    """
    edges = _build_edges(flows).filter(isnotnull("time"))
    if origin is None:
        top_source = edges.groupBy("src").count().orderBy(desc("count"), "src").first()
        origin = top_source.src if top_source else ""
    return earliest_arrivals(edges, origin).select(
        col("vertex").alias("ip"), lit(origin).alias("origin_ip"), "reached_at"
    )


def _build_edges(flows: DataFrame) -> DataFrame:
    valid_flows = flows.filter(all_not_null("src_ip", "dst_ip"))
    return valid_flows.select("src_ip", "dst_ip", "flowStart").toDF(
        "src", "dst", "time"
    )

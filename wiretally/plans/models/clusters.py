"""Cluster source hosts by traffic volume and fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from wiretally.operators.kmeans import refine_clusters
from wiretally.workspace import materialize_with_stats

_FEATURES = ("flows", "destinations", "packets", "octets")


def cluster_sources(flows: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster sources with k-means on four log-transformed, standardised traffic features.

    Clusters are initialised from equal-width bins of the log flow count. This makes the result
    deterministic and at least as good as the initial binning.
    """
    sources = (
        flows.filter(isnotnull("src_ip"))
        .groupBy("src_ip")
        .agg(
            count("*").alias("flows"),
            count_distinct("dst_ip").alias("destinations"),
            F.sum(greatest("pktTotalCount", lit(0))).alias("packets"),
            F.sum(greatest("octetTotalCount", lit(0))).alias("octets"),
        )
    )
    log_features = {name: log1p(name) for name in _FEATURES}
    profiles = materialize_with_stats(
        sources,
        **{
            name: struct(
                avg(feature), stddev_pop(feature), F.min(feature), F.max(feature)
            )
            for name, feature in log_features.items()
        },
    )
    scaled_features = {
        f"{name}_axis": (
            (log_features[name] - mean) / stddev if minimum != maximum else lit(0.0)
        )
        for name, (mean, stddev, minimum, maximum) in profiles.totals.items()
    }
    _, _, minimum, maximum = profiles.totals["flows"]
    initial_cluster = lit(0)
    if minimum != maximum:
        scaled_flows = (log_features["flows"] - minimum) / (maximum - minimum)
        initial_cluster = least(
            floor(scaled_flows * num_clusters), lit(num_clusters - 1)
        )
    points = profiles.rows.withColumns(scaled_features)
    cluster_id = refine_clusters(
        points, list(scaled_features), initial_cluster, num_clusters
    )
    return points.withColumn("cluster_id", cluster_id).drop(*scaled_features)

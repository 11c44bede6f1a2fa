"""k-means with a custom initial assignment, which Spark ML's estimator does not support."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    count_if,
    desc,
    expr,
    get,
    lit,
)

# Floating-point tolerance for comparing squared distances.
_EPSILON = 1e-12


def refine_clusters(
    points: DataFrame,
    feature_cols: Sequence[str],
    initial_cluster: Column,
    num_clusters: int,
    tolerance: float = 0.02,
) -> Column:
    """Refine an initial assignment with Lloyd's algorithm and return a cluster id expression.

    Each iteration is one aggregation and reduces the sum of squared distances. Iteration stops
    when the fraction of points closer to another cluster's centroid is at most `tolerance`. An
    empty cluster is reseeded at the point farthest from all centroids.
    """
    mean = array(*map(avg, feature_cols)).alias("mean")
    min_distance = array_min("distances")
    agg_exprs = (
        mean,
        count("*").alias("points"),
        count_if(get("distances", "cluster") > min_distance + _EPSILON).alias("moved"),
    )
    means = dict(
        points.withColumn("guess", initial_cluster).groupBy("guess").agg(mean).collect()
    )
    if not means:
        return lit(0)
    centroids = [means[label] for label in sorted(means)]
    cluster = _index_of(initial_cluster, lit(sorted(means)))
    while True:
        num_nonempty = len(centroids)
        if num_nonempty < num_clusters:
            centroids += _farthest_point(points, feature_cols, centroids)
        distances = _squared_distances(feature_cols, centroids)
        stats = sorted(
            points.withColumns({"cluster": cluster, "distances": distances})
            .groupBy(_index_of(min_distance, F.col("distances")))
            .agg(*agg_exprs)
            .collect()
        )
        num_reassigned = sum(row.moved for row in stats)
        num_points = sum(row.points for row in stats)
        if num_reassigned <= tolerance * num_points and len(stats) <= num_nonempty:
            return cluster
        cluster = _index_of(array_min(distances), distances)
        centroids = [row.mean for row in stats]


def _farthest_point(
    points: DataFrame, feature_cols: Sequence[str], centroids: Sequence[Sequence[float]]
) -> list[list[float]]:
    """Return the point farthest from all centroids in a list; empty if all lie on a centroid."""
    distances = points.select(
        *feature_cols,
        array_min(_squared_distances(feature_cols, centroids)).alias("gap"),
    )
    farthest = (
        distances.filter(F.col("gap") > _EPSILON)
        .orderBy(desc("gap"), *feature_cols)
        .take(1)
    )
    return [[point[col] for col in feature_cols] for point in farthest]


def _squared_distances(
    feature_cols: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow(`{col}` - {value!r}D, 2)"
            for col, value in zip(feature_cols, centroid)
        )
        for centroid in centroids
    )
    return expr(f"array({', '.join(distance_exprs)})")


def _index_of(value: Column, values: Column) -> Column:
    return (array_position(values, value) - 1).cast("int")

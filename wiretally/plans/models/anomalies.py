"""Score flow anomalies against the baseline distribution of each application protocol."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, covar_pop, log1p, var_pop

from wiretally.functions.numbers import is_finite
from wiretally.operators.lookup import lookup

_AXES = {"x": "pktTotalCount", "y": "octetTotalCount", "z": "flowDuration"}


def flow_anomaly_scores(
    flows: DataFrame, ridge: float = 0.01, threshold: float = 17.0
) -> DataFrame:
    """Score flows on their log-transformed packet count, byte count and duration.

    The score is 1 plus the squared Mahalanobis distance within the flow's application protocol.
    `ridge` is added to the variances, so that small or zero-variance groups can be scored too.
    For normally distributed features, about 0.1% of flows exceed the default `threshold`.
    """
    for name in _AXES.values():
        flows = flows.filter((col(name) >= 0) & is_finite(col(name).cast("double")))
    features = flows.withColumns({axis: log1p(name) for axis, name in _AXES.items()})
    protocol_stats = features.groupBy("application_protocol").agg(
        *(avg(axis).alias(f"mean_{axis}") for axis in _AXES),
        *((var_pop(axis) + ridge).alias(axis * 2) for axis in _AXES),
        *(covar_pop(*pair).alias(pair) for pair in ("xy", "xz", "yz")),
    )
    score = 1 + _squared_mahalanobis_distance()
    return (
        lookup(features, protocol_stats, ["application_protocol"])
        .select("flow_key", "flowStart", "application_protocol", score.alias("score"))
        .withColumn("is_outlier", col("score") > threshold)
    )


def _squared_mahalanobis_distance() -> Column:
    """Sum the squared standardised residuals of each axis, conditioned on the preceding axes."""
    x, y, z = (col(axis) - col(f"mean_{axis}") for axis in _AXES)
    xx, yy, zz, xy, xz, yz = map(col, ("xx", "yy", "zz", "xy", "xz", "yz"))
    y_residual = y - x * xy / xx
    y_variance = yy - xy * xy / xx
    yz_partial_cov = yz - xy * xz / xx
    z_residual = z - x * xz / xx - y_residual * yz_partial_cov / y_variance
    z_variance = zz - xz * xz / xx - yz_partial_cov * yz_partial_cov / y_variance
    return (
        x * x / xx
        + y_residual * y_residual / y_variance
        + z_residual * z_residual / z_variance
    )

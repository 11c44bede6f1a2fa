-- The inverse of the covariance matrix is written out by its cofactors.
WITH points AS (
    SELECT flow_key, flowStart, application_protocol,
        ln(1 + pktTotalCount) AS p, ln(1 + octetTotalCount) AS o, ln(1 + flowDuration) AS d
    FROM flow_records
    WHERE pktTotalCount >= 0 AND octetTotalCount >= 0
        AND flowDuration >= 0 AND isfinite(flowDuration)
), centred AS (
    SELECT flow_key, flowStart, application_protocol,
        p - avg(p) OVER own AS x, o - avg(o) OVER own AS y, d - avg(d) OVER own AS z,
        var_pop(p) OVER own + 0.01 AS xx,
        var_pop(o) OVER own + 0.01 AS yy,
        var_pop(d) OVER own + 0.01 AS zz,
        covar_pop(p, o) OVER own AS xy,
        covar_pop(p, d) OVER own AS xz,
        covar_pop(o, d) OVER own AS yz
    FROM points
    WINDOW own AS (PARTITION BY application_protocol)
)
SELECT flow_key, flowStart, application_protocol,
    1 + (
        x * x * (yy * zz - yz * yz) + y * y * (xx * zz - xz * xz) + z * z * (xx * yy - xy * xy)
        + 2 * x * y * (xz * yz - xy * zz)
        + 2 * x * z * (xy * yz - xz * yy)
        + 2 * y * z * (xy * xz - xx * yz)
    ) / (xx * yy * zz + 2 * xy * yz * xz - xx * yz * yz - yy * xz * xz - zz * xy * xy) AS score,
    score > 17 AS is_outlier
FROM centred

WITH marked AS (
    SELECT *,
        coalesce(flowStart > 60 + max(flowEnd) OVER (
            PARTITION BY flow_key ORDER BY flowStart
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), true) AS opens
    FROM flow_records
    WHERE flow_key IS NOT NULL AND flowEnd >= flowStart
), assigned AS (
    SELECT *,
        max(flowStart) FILTER (opens) OVER (PARTITION BY flow_key ORDER BY flowStart)
            AS connection_start
    FROM marked
)
SELECT flow_key, connection_start, max(flowEnd) AS connection_end, count(*) AS records,
    CAST(sum(pktTotalCount) AS BIGINT) AS packets,
    CAST(sum(octetTotalCount) AS BIGINT) AS octets
FROM assigned
GROUP BY ALL

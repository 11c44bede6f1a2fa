WITH roles AS (
    SELECT src_ip AS ip, dst_ip AS peer, true AS is_source, * FROM flow_records
    UNION ALL
    SELECT dst_ip, src_ip, false, * FROM flow_records
)
SELECT ip,
    count(*) FILTER (is_source) AS flows_as_source,
    count(*) FILTER (NOT is_source) AS flows_as_destination,
    CAST(coalesce(sum(octetTotalCount) FILTER (is_source), 0) AS BIGINT) AS octets_as_source,
    CAST(coalesce(sum(octetTotalCount) FILTER (NOT is_source), 0) AS BIGINT)
        AS octets_as_destination,
    count(DISTINCT peer) FILTER (peer <> ip) AS peers,
    min(flowStart) AS first_seen,
    max(flowStart) AS last_seen
FROM roles
WHERE ip IS NOT NULL
GROUP BY ALL

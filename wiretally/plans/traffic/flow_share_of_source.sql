SELECT flow_key, src_ip, flowStart, octetTotalCount,
    count(flow_key) OVER source AS source_flows,
    CAST(sum(octetTotalCount) OVER source AS BIGINT) AS source_octets,
    avg(flowDuration) OVER source AS source_avg_duration,
    min(avg_ps) OVER source AS source_min_avg_ps,
    octetTotalCount / nullif(source_octets, 0) AS share
FROM flow_records
WINDOW source AS (PARTITION BY src_ip)

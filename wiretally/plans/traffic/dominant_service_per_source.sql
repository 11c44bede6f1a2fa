SELECT src_ip, web_service,
    CAST(sum(octetTotalCount) AS BIGINT) AS service_octets,
    CAST(sum(service_octets) OVER (PARTITION BY src_ip) AS BIGINT) AS source_octets,
    service_octets / nullif(source_octets, 0) AS share
FROM flow_records
WHERE octetTotalCount IS NOT NULL
GROUP BY src_ip, web_service
QUALIFY row_number() OVER (
    PARTITION BY src_ip ORDER BY service_octets DESC, web_service NULLS LAST
) = 1

WITH subnets AS (SELECT ip, regexp_replace(ip, '\d+$', '0/24') AS subnet FROM {{ipv4_addresses}})
SELECT coalesce(source.subnet, 'other') AS src_subnet,
    coalesce(destination.subnet, 'other') AS dst_subnet,
    count(*) AS flows,
    CAST(sum(octetTotalCount) AS BIGINT) AS octets,
    count(DISTINCT src_ip) AS sources
FROM flow_records
LEFT JOIN subnets AS source ON source.ip = src_ip
LEFT JOIN subnets AS destination ON destination.ip = dst_ip
GROUP BY ALL

SELECT date_trunc('hour', started) AS hour_start, proto, application_protocol,
    count(*) AS flows,
    CAST(sum(pktTotalCount) AS BIGINT) AS packets,
    CAST(sum(octetTotalCount) AS BIGINT) AS octets,
    count(DISTINCT src_ip) AS sources
FROM {{dated_flows}}
GROUP BY ALL

SELECT date_trunc('hour', started) AS hour_start, src_ip,
    count(DISTINCT dst_ip) AS destinations,
    count(*) AS flows,
    count(*) FILTER (pktTotalCount = 1) AS single_packet_flows
FROM {{dated_flows}}
WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL AND flowStart IS NOT NULL
GROUP BY ALL
HAVING destinations >= 20

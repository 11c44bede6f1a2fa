SELECT flow_date, count(*) AS flows,
    count(*) FILTER (flow_key IS NULL) AS missing_key,
    count(*) FILTER (flowDuration IS NULL) AS missing_duration,
    count(*) FILTER (plain.ip IS NULL) AS not_ipv4_source,
    count(*) FILTER (src_port NOT BETWEEN 0 AND 65535) AS bad_port,
    count(*) FILTER (pktTotalCount <= 0) AS no_packets,
    count(*) FILTER (flowEnd < flowStart OR flowDuration < 0) AS bad_times,
    count(*) FILTER (min_ps > max_ps) AS bad_sizes,
    count(*) FILTER (f_pktTotalCount + b_pktTotalCount <> pktTotalCount) AS direction_mismatch
FROM {{dated_flows}}
LEFT JOIN {{ipv4_addresses}} AS plain ON plain.ip = src_ip
GROUP BY ALL

SELECT flow_date, src_ip, count(*) AS flows,
    sum(f_octetTotalCount) AS sent_octets,
    sum(b_octetTotalCount) AS received_octets,
    count(DISTINCT dst_ip) AS destinations
FROM {{dated_flows}}
WHERE src_ip IS NOT NULL AND flowStart IS NOT NULL
    AND f_octetTotalCount IS NOT NULL AND b_octetTotalCount IS NOT NULL
GROUP BY ALL
HAVING sent_octets >= 100000 AND sent_octets > 10 * received_octets

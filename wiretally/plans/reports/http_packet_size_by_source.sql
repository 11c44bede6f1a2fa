SELECT src_ip, avg(max_ps) AS avg_max_packet_size, avg(min_ps) AS avg_min_packet_size
FROM flow_records
WHERE application_protocol = 'HTTP'
GROUP BY ALL

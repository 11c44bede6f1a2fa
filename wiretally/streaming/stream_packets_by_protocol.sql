SELECT time_bucket(INTERVAL 10 SECONDS, received_at) AS start,
    start + INTERVAL 10 SECONDS AS "end",
    count(ip) AS different_src_ip,
    protocol
FROM {{decoded_packets}}
WHERE side = 'src'
GROUP BY start, protocol

SELECT time_bucket(INTERVAL 15 SECONDS, received_at) AS start,
    start + INTERVAL 15 SECONDS AS "end",
    port AS src_port,
    stddev_samp(octets) AS stddev_length
FROM {{decoded_packets}}
WHERE side = 'src'
GROUP BY start, port

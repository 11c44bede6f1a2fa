SELECT time_bucket(INTERVAL 10 SECONDS, received_at) AS start,
    start + INTERVAL 10 SECONDS AS "end",
    protocol,
    count(DISTINCT ip) AS distinct_sources
FROM {{decoded_packets}}
WHERE side = 'src'
GROUP BY start, protocol

SELECT time_bucket(INTERVAL 15 SECONDS, received_at) AS start,
    start + INTERVAL 15 SECONDS AS "end",
    count(DISTINCT protocol) AS distinct_protocols
FROM {{decoded_packets}}
WHERE side = 'src'
GROUP BY start

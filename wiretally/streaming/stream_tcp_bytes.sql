SELECT time_bucket(INTERVAL 10 SECONDS, received_at) AS start,
    start + INTERVAL 10 SECONDS AS "end",
    sum(octets) AS sum_length
FROM {{decoded_packets}}
WHERE side = 'src' AND protocol = 'TCP'
GROUP BY start

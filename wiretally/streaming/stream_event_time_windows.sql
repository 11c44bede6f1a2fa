SELECT time_bucket(INTERVAL 10 SECONDS, sent_at) AS start,
    start + INTERVAL 10 SECONDS AS "end",
    protocol,
    count(*) AS packets,
    sum(octets) AS sum_length
FROM {{decoded_packets}}
WHERE side = 'src' AND abs(epoch_us(received_at) - epoch_us(sent_at)) <= 600000000
GROUP BY start, protocol

SELECT ip AS src_ip, count(*) AS packets, sum(octets) AS sum_length,
    min(received_at) AS first_seen,
    max(received_at) AS last_seen,
    last(protocol ORDER BY received_at, msg_partition, msg_offset) AS last_protocol
FROM {{decoded_packets}}
WHERE side = 'src' AND ip IS NOT NULL
GROUP BY ALL

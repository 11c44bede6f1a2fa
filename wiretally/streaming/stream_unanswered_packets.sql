WITH packets AS {{decoded_packets}}
SELECT msg_partition, msg_offset, received_at, ip AS src_ip, port AS src_port, protocol
FROM packets AS sent
WHERE side = 'src' AND ip IS NOT NULL AND NOT EXISTS (
    SELECT 1
    FROM packets AS got
    WHERE got.side = 'dst' AND got.ip = sent.ip
        AND got.received_at BETWEEN sent.received_at AND sent.received_at + INTERVAL 10 SECONDS
)

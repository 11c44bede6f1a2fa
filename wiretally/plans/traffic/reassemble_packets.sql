WITH halves AS (
    SELECT DISTINCT side, sent_at, protocol, length, ip, port
    FROM {{decoded_packets}}
    WHERE ip IS NOT NULL AND port IS NOT NULL
), certain AS (
    SELECT * FROM halves QUALIFY count(*) OVER (PARTITION BY side, sent_at, protocol, length) = 1
)
SELECT sent_at, sent.ip AS src_ip, sent.port AS src_port, received.ip AS dst_ip,
    received.port AS dst_port, protocol, length
FROM certain AS sent JOIN certain AS received USING (sent_at, protocol, length)
WHERE sent.side = 'src' AND received.side = 'dst'

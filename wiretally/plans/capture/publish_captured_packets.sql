WITH packets AS (
    SELECT date_trunc('millisecond', make_timestamp(epoch_us(sent_at))) AS sent_at, protocol,
        src_ip, src_port::VARCHAR AS src_port, dst_ip, dst_port::VARCHAR AS dst_port,
        length::VARCHAR AS length
    FROM captured_packets
    WHERE ip_version = 4 AND src_ip IS NOT NULL AND dst_ip IS NOT NULL
        AND src_port IS NOT NULL AND dst_port IS NOT NULL AND protocol IS NOT NULL
)
SELECT 'network-data-src' AS topic, sent_at,
    to_json(struct_pack(src_ip, src_port, protocol, length))::VARCHAR AS value,
    src_ip AS ip, src_port AS port, protocol, length
FROM packets
UNION ALL
SELECT 'network-data-dst', sent_at,
    to_json(struct_pack(dst_ip, dst_port, protocol, length))::VARCHAR,
    dst_ip, dst_port, protocol, length
FROM packets

-- The captured packets that have both ends, each with the first packet of its connection.
WITH packets AS (
    SELECT *, epoch_us(sent_at) AS time,
        least({'ip': src_ip, 'port': src_port}, {'ip': dst_ip, 'port': dst_port}) AS low,
        greatest({'ip': src_ip, 'port': src_port}, {'ip': dst_ip, 'port': dst_port}) AS high
    FROM captured_packets
    WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL AND src_port IS NOT NULL
        AND dst_port IS NOT NULL AND protocol IS NOT NULL
), marked AS (
    SELECT *, coalesce(time - lag(time) OVER conversation > 60000000, true) AS opens
    FROM packets
    WINDOW conversation AS (PARTITION BY protocol, low, high ORDER BY time, packet_id)
)
SELECT *,
    last_value(
        CASE WHEN opens THEN struct_pack(packet_id, time, src_ip, src_port, dst_ip, dst_port) END
        IGNORE NULLS
    ) OVER (PARTITION BY protocol, low, high ORDER BY time, packet_id) AS opener
FROM marked

WITH counts AS (
    SELECT time_bucket(INTERVAL 10 SECONDS, received_at) AS start, ip, count(*) AS packets
    FROM {{decoded_packets}}
    WHERE side = 'dst' AND ip IS NOT NULL
    GROUP BY ALL
)
SELECT own.start, own.start + INTERVAL 10 SECONDS AS "end", own.ip AS dst_ip, own.packets,
    coalesce(earlier.packets, 0) AS previous_packets
FROM counts AS own
LEFT JOIN counts AS earlier
    ON earlier.ip = own.ip AND earlier.start + INTERVAL 10 SECONDS = own.start
WHERE own.packets >= 20 AND own.packets >= 5 * previous_packets

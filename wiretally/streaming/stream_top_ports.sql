WITH ports AS (
    SELECT time_bucket(INTERVAL 60 SECONDS, received_at) AS start, port, count(*) AS packets
    FROM {{decoded_packets}}
    WHERE side = 'dst' AND port IS NOT NULL
    GROUP BY ALL
)
SELECT start, start + INTERVAL 60 SECONDS AS "end",
    CAST(row_number() OVER (PARTITION BY start ORDER BY packets DESC, port) AS INTEGER) AS place,
    port AS dst_port,
    packets
FROM ports
QUALIFY place <= 5

SELECT time_bucket(INTERVAL 60 SECONDS, received_at) AS start,
    start + INTERVAL 60 SECONDS AS "end",
    ip,
    count(*) FILTER (side = 'src') AS packets_out,
    count(*) FILTER (side = 'dst') AS packets_in,
    coalesce(sum(octets) FILTER (side = 'src'), 0) AS bytes_out,
    coalesce(sum(octets) FILTER (side = 'dst'), 0) AS bytes_in
FROM {{decoded_packets}}
WHERE ip IS NOT NULL
GROUP BY start, ip

WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY side, sent_at, protocol, length) AS occurrence
    FROM {{decoded_packets}}
), packets AS (
    SELECT sent_at, string_agg(side, '+' ORDER BY side) AS sides
    FROM numbered
    GROUP BY sent_at, protocol, length, occurrence
)
SELECT date_trunc('minute', sent_at) AS minute_start,
    count(*) FILTER (sides = 'dst+src') AS matched,
    count(*) FILTER (sides = 'src') AS src_only,
    count(*) FILTER (sides = 'dst') AS dst_only
FROM packets
GROUP BY ALL

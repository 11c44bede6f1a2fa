WITH connections AS (
    SELECT unnest(opener), answered
    FROM (
        SELECT opener, bool_or(src_ip <> opener.src_ip OR src_port <> opener.src_port) AS answered
        FROM {{connected_packets}}
        GROUP BY opener
    )
), spreads AS (
    SELECT *, count(DISTINCT dst_port) OVER (
        PARTITION BY src_ip, dst_ip ORDER BY time RANGE 60000000 PRECEDING
    ) AS spread
    FROM connections
)
SELECT src_ip, dst_ip,
    make_timestamp(min(time) FILTER (spread >= 20)) AS detected_at,
    max(spread) AS peak_ports,
    count(DISTINCT dst_port) AS ports,
    coalesce(list(DISTINCT dst_port ORDER BY dst_port) FILTER (answered), []) AS answered_ports
FROM spreads
GROUP BY src_ip, dst_ip
HAVING peak_ports >= 20

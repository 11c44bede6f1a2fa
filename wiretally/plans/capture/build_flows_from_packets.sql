WITH cut AS (
    SELECT *, (time - opener.time) // 1800000000 AS slice FROM {{connected_packets}}
), timed AS (
    SELECT *, time - lag(time) OVER (PARTITION BY opener, slice ORDER BY time, packet_id) AS gap
    FROM cut
)
SELECT first(packet_id ORDER BY time, packet_id) AS first_packet_id,
    opener.src_ip AS src_ip, opener.src_port AS src_port,
    opener.dst_ip AS dst_ip, opener.dst_port AS dst_port, protocol,
    count(*) AS pktTotalCount,
    count(*) FILTER (timed.src_ip = opener.src_ip AND timed.src_port = opener.src_port)
        AS f_pktTotalCount,
    sum(length)::BIGINT AS octetTotalCount,
    min(length) AS min_ps, max(length) AS max_ps, avg(length) AS avg_ps,
    floor(min(time) / 1e6)::BIGINT AS flowStart, floor(max(time) / 1e6)::BIGINT AS flowEnd,
    (max(time) - min(time)) / 1e6 AS flowDuration,
    coalesce(min(gap), 0) / 1e6 AS min_piat, coalesce(max(gap), 0) / 1e6 AS max_piat
FROM timed
GROUP BY opener, slice, protocol

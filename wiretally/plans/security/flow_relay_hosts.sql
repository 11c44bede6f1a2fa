WITH taken AS (SELECT src_ip, dst_ip, flowStart FROM flow_records WHERE src_ip <> dst_ip)
SELECT incoming.dst_ip AS relay_ip, count(*) AS relays,
    count(DISTINCT incoming.src_ip) AS origins,
    count(DISTINCT outgoing.dst_ip) AS targets
FROM taken AS incoming
JOIN taken AS outgoing ON outgoing.src_ip = incoming.dst_ip
WHERE outgoing.dst_ip <> incoming.src_ip
    AND outgoing.flowStart - incoming.flowStart BETWEEN 0 AND 10
GROUP BY ALL

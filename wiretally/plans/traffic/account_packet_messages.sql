WITH judged AS (
    SELECT *,
        CASE WHEN ip IS NULL OR port IS NULL OR protocol IS NULL OR length IS NULL THEN 'incomplete'
            WHEN row_number() OVER (
                PARTITION BY side, sent_at, ip, port, protocol, length
                ORDER BY received_at, msg_partition, msg_offset
            ) > 1 THEN 'resent' END AS fault
    FROM {{decoded_packets}}
), halves AS (
    SELECT *,
        row_number() OVER (alike ORDER BY received_at, msg_partition, msg_offset) AS place,
        count(*) OVER alike AS rivals
    FROM judged
    WHERE fault IS NULL
    WINDOW alike AS (PARTITION BY side, sent_at, protocol, length)
)
SELECT own.side, own.msg_partition, own.msg_offset,
    CASE WHEN peer.side IS NULL THEN 'unmatched'
        WHEN own.rivals > 1 OR peer.rivals > 1 THEN 'ambiguous'
        ELSE 'matched' END AS verdict,
    peer.msg_partition AS peer_partition, peer.msg_offset AS peer_offset,
    peer.ip AS peer_ip, peer.port AS peer_port
FROM halves AS own LEFT JOIN halves AS peer
    ON own.sent_at = peer.sent_at AND own.protocol = peer.protocol AND own.length = peer.length
        AND own.place = peer.place AND own.side <> peer.side
UNION ALL BY NAME
SELECT side, msg_partition, msg_offset, fault AS verdict FROM judged WHERE fault IS NOT NULL

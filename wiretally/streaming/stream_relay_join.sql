WITH packets AS {{decoded_packets}}
SELECT sent.ip AS src_ip, sent.port AS src_port, sent.protocol AS src_protocol,
    sent.length AS src_length,
    got.ip AS dst_ip, got.port AS dst_port, got.protocol AS dst_protocol, got.length AS dst_length,
    greatest(sent.received_at, got.received_at) AS join_timestamp
FROM packets AS sent JOIN packets AS got ON sent.ip = got.ip
WHERE sent.side = 'src' AND got.side = 'dst'

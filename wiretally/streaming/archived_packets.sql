-- The packet archive without its time of ingestion, which differs from run to run.
SELECT side, msg_partition, msg_offset, sent_at, received_at, ip, port, protocol, length
FROM {{decoded_packets}}

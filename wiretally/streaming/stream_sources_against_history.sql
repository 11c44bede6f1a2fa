WITH senders AS (
    SELECT time_bucket(INTERVAL 60 SECONDS, received_at) AS start, ip, count(*) AS packets
    FROM {{decoded_packets}}
    WHERE side = 'src' AND ip IS NOT NULL
    GROUP BY ALL
)
SELECT start, start + INTERVAL 60 SECONDS AS "end", ip AS src_ip, packets,
    (SELECT count(*) FROM flow_records AS flows WHERE flows.src_ip = ip) AS history_flows,
    (SELECT max(flowStart) FROM flow_records AS flows WHERE flows.src_ip = ip) AS last_flow_start,
    NOT EXISTS (SELECT 1 FROM flow_records AS flows WHERE flows.src_ip = ip) AS is_new
FROM senders

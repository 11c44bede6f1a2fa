SELECT dst_ip,
    avg(max_piat) AS avg_max_interarrival_time,
    avg(min_piat) AS avg_min_interarrival_time
FROM flow_records
WHERE flowDuration > 1
GROUP BY ALL

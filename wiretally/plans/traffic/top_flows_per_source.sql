SELECT src_ip,
    CAST(dense_rank() OVER (PARTITION BY src_ip ORDER BY octetTotalCount DESC) AS INTEGER)
        AS size_rank,
    flow_key, dst_ip, flowStart, octetTotalCount
FROM flow_records
WHERE octetTotalCount IS NOT NULL
QUALIFY size_rank <= 3

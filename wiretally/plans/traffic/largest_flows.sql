SELECT
    CAST(row_number() OVER (
        ORDER BY octetTotalCount DESC, flowStart NULLS LAST, flow_key NULLS LAST,
            src_ip NULLS LAST, dst_ip NULLS LAST
    ) AS INTEGER) AS place,
    flow_key, src_ip, dst_ip, flowStart, octetTotalCount
FROM flow_records
WHERE octetTotalCount IS NOT NULL
QUALIFY place <= 100

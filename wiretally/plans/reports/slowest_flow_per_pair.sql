SELECT flowDuration, pktTotalCount, src_ip, dst_ip, flowEndReason
FROM flow_records
WHERE flowEndReason = 2
QUALIFY row_number() OVER (
    PARTITION BY src_ip, dst_ip
    ORDER BY flowDuration / nullif(pktTotalCount, 0) DESC NULLS LAST,
        flow_key NULLS LAST, flowDuration NULLS LAST, pktTotalCount NULLS LAST
) = 1

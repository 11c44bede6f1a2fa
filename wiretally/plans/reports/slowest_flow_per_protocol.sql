SELECT proto, src_ip, dst_ip, flowDuration, pktTotalCount
FROM flow_records
QUALIFY rank() OVER (
    PARTITION BY proto ORDER BY flowDuration / nullif(pktTotalCount, 0) DESC NULLS LAST
) = 1

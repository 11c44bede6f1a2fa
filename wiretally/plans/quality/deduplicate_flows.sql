SELECT flow_key, flowStart, flowEnd, pktTotalCount, octetTotalCount,
    CASE WHEN flow_key IS NULL OR flowStart IS NULL THEN 1
        ELSE count(*) OVER (PARTITION BY flow_key, flowStart) END AS copies
FROM flow_records
QUALIFY copies = 1 OR row_number() OVER (
    PARTITION BY flow_key, flowStart
    ORDER BY flowEnd DESC NULLS LAST, pktTotalCount DESC NULLS LAST, octetTotalCount DESC NULLS LAST
) = 1

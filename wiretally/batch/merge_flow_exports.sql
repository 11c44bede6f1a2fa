WITH versions AS (
    SELECT *, true AS is_stored FROM flow_records
    UNION ALL BY NAME
    SELECT *, false AS is_stored FROM {{exported_flows}}
)
SELECT flow_key, flowStart, flowEnd, pktTotalCount, octetTotalCount,
    CASE WHEN is_stored THEN 'kept'
        WHEN bool_or(is_stored) OVER (PARTITION BY flow_key, flowStart) THEN 'updated'
        ELSE 'inserted' END AS outcome,
    file_name
FROM versions
WHERE flow_key IS NOT NULL AND flowStart IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY flow_key, flowStart
    ORDER BY is_stored, delivered_at DESC, file_name DESC, line_no DESC,
        flowEnd DESC NULLS LAST, pktTotalCount DESC NULLS LAST, octetTotalCount DESC NULLS LAST
) = 1

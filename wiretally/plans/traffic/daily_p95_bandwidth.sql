WITH touched AS (
    SELECT flowStart, flowEnd, octetTotalCount,
        unnest(generate_series(
            CAST(floor(flowStart / 300) AS BIGINT) * 300, flowEnd, 300
        )) AS slot
    FROM flow_records
    WHERE octetTotalCount >= 0 AND flowEnd - flowStart BETWEEN 0 AND 86400
), parts AS (
    SELECT CAST(floor(slot / 86400) AS BIGINT) * 86400 AS midnight, slot,
        octetTotalCount / (flowEnd - flowStart + 1)
            * (least(flowEnd, slot + 299) - greatest(flowStart, slot) + 1) AS octets
    FROM touched
), slots AS (
    SELECT midnight, slot, sum(octets) AS octets
    FROM (
        SELECT * FROM parts
        UNION ALL
        SELECT midnight, unnest(range(midnight, midnight + 86400, 300)), 0
        FROM (SELECT DISTINCT midnight FROM parts)
    )
    GROUP BY ALL
)
SELECT CAST(make_timestamp(midnight * 1000000) AS DATE) AS flow_date,
    sum(slots.octets) AS octets,
    max(slots.octets) * 8 / 300 AS peak_bps,
    list(slots.octets ORDER BY slots.octets)[274] * 8 / 300 AS p95_bps
FROM slots
GROUP BY midnight

SELECT web_service, count(*) AS flows, CAST(sum(octetTotalCount) AS BIGINT) AS sum_bytes,
    CAST(row_number() OVER (ORDER BY sum_bytes, web_service NULLS LAST) AS INTEGER) AS place
FROM {{dated_flows}}
WHERE start_month = '04' AND proto = 6 AND octetTotalCount / nullif(pktTotalCount, 0) > 45
GROUP BY web_service

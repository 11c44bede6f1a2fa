SELECT web_service
FROM {{dated_flows}}
WHERE start_month = '04' AND proto = 6 AND octetTotalCount / nullif(pktTotalCount, 0) > 45
ORDER BY sum(octetTotalCount) OVER (PARTITION BY web_service), web_service NULLS LAST

SELECT start_hour_of_day, src_ip, src_port, sum(flowDuration) AS sum_flow
FROM {{dated_flows}}
WHERE start_month = '04' AND flowDuration IS NOT NULL
GROUP BY ALL

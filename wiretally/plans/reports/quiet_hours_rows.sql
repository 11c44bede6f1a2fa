SELECT start_hour_of_day, avg(min_piat) OVER same_hour AS avg_min_piat
FROM {{dated_flows}}
WINDOW same_hour AS (PARTITION BY start_hour_of_day)
QUALIFY min(avg_ps) OVER same_hour > 30
ORDER BY avg_min_piat NULLS FIRST

SELECT start_year, start_month, start_day_of_month, flowEndReason
FROM {{dated_flows}}
GROUP BY flow_date, start_year, start_month, start_day_of_month, flowEndReason
QUALIFY row_number() OVER (
    PARTITION BY flow_date ORDER BY count(flow_key) DESC, flowEndReason NULLS LAST
) = 1

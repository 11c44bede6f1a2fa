SELECT proto, src_ip, start_year, start_month, start_day_of_month
FROM {{dated_flows}}
GROUP BY proto, src_ip, flow_date, start_year, start_month, start_day_of_month
QUALIFY row_number() OVER (
    PARTITION BY src_ip, flow_date ORDER BY sum(max_ps) DESC NULLS LAST, proto NULLS LAST
) = 1

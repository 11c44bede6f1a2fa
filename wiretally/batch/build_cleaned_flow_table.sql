SELECT flow_key, src_ip, src_port, dst_ip, proto, pktTotalCount, octetTotalCount, min_ps, max_ps,
    avg_ps, flowStart, flowEnd, flowDuration, min_piat, max_piat, flowEndReason,
    application_protocol, web_service,
    strftime(started, '%Y-%m-%d %H:%M:%S') AS start_timestamp_column,
    strftime(make_timestamp(flowEnd * 1000000), '%Y-%m-%d %H:%M:%S') AS end_timestamp_column,
    start_year, start_month, start_day_of_month, start_hour_of_day
FROM {{dated_flows}}

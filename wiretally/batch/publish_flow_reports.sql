SELECT 'query1' AS result_table, count(*) AS row_count FROM {{http_packet_size_by_source}}
UNION ALL SELECT 'query2', count(*) FROM {{interarrival_by_destination}}
UNION ALL SELECT 'query3', count(*) FROM {{slowest_flow_per_protocol}}
UNION ALL SELECT 'query4', count(*) FROM {{dominant_end_reason_per_day}}
UNION ALL SELECT 'query5', count(*) FROM {{quiet_hours_rows}}
UNION ALL SELECT 'query6', count(*) FROM {{april_flow_time_by_endpoint}}
UNION ALL SELECT 'query7', count(*) FROM {{dominant_protocol_per_source_day}}
UNION ALL SELECT 'query8', count(*) FROM {{slowest_flow_per_pair}}
UNION ALL SELECT 'query9', count(*) FROM {{web_services_by_bytes_rows}}
UNION ALL SELECT 'query10', count(*) FROM {{udp_sources_high_octet}}

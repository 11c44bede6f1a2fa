SELECT 'stream_query1' AS result_table, count(*) AS row_count FROM {{stream_packets_by_protocol}}
UNION ALL SELECT 'stream_query2', count(*) FROM {{stream_tcp_bytes}}
UNION ALL SELECT 'stream_query3', count(*) FROM {{stream_packets_per_window}}
UNION ALL SELECT 'stream_query4', count(*) FROM {{stream_length_stddev_by_port}}
UNION ALL SELECT 'stream_join', count(*) FROM {{stream_relay_join}}

-- One typed flow per record line of the CSV exports.
SELECT file_name, delivered_at, line_no,
    max(text) FILTER (column_name = 'flow_key') AS flow_key,
    max(text) FILTER (column_name = 'src_ip') AS src_ip,
    max(as_int) FILTER (column_name = 'src_port') AS src_port,
    max(text) FILTER (column_name = 'dst_ip') AS dst_ip,
    max(as_int) FILTER (column_name = 'proto') AS proto,
    max(as_bigint) FILTER (column_name = 'pktTotalCount') AS pktTotalCount,
    max(as_bigint) FILTER (column_name = 'octetTotalCount') AS octetTotalCount,
    max(as_int) FILTER (column_name = 'min_ps') AS min_ps,
    max(as_int) FILTER (column_name = 'max_ps') AS max_ps,
    max(as_double) FILTER (column_name = 'avg_ps') AS avg_ps,
    max(as_epoch) FILTER (column_name = 'flowStart') AS flowStart,
    max(as_epoch) FILTER (column_name = 'flowEnd') AS flowEnd,
    max(as_double) FILTER (column_name = 'flowDuration') AS flowDuration,
    max(as_double) FILTER (column_name = 'min_piat') AS min_piat,
    max(as_double) FILTER (column_name = 'max_piat') AS max_piat,
    max(as_int) FILTER (column_name = 'flowEndReason') AS flowEndReason,
    max(text) FILTER (column_name = 'application_protocol') AS application_protocol,
    max(text) FILTER (column_name = 'web_service') AS web_service
FROM {{export_cells}}
GROUP BY ALL

WITH cells AS {{export_cells}},
records AS (SELECT count(*) AS total FROM {{export_lines}} WHERE line_no > 1),
numbers AS (
    SELECT column_name, inferred_type, value_count,
        CASE WHEN inferred_type <> 'string' THEN TRY_CAST(text AS DOUBLE) END AS number
    FROM {{infer_flow_csv_types}} LEFT JOIN cells USING (column_name)
    WHERE column_name NOT IN ('flow_key', 'src_ip', 'src_port', 'dst_ip', 'proto', 'pktTotalCount',
        'octetTotalCount', 'min_ps', 'max_ps', 'avg_ps', 'flowStart', 'flowEnd', 'flowDuration',
        'min_piat', 'max_piat', 'flowEndReason', 'application_protocol', 'web_service')
)
SELECT column_name, inferred_type AS stored_type, value_count,
    (SELECT total FROM records) - value_count AS null_count,
    min(number) AS min_value, max(number) AS max_value, sum(number) AS sum_value
FROM numbers
GROUP BY column_name, inferred_type, value_count

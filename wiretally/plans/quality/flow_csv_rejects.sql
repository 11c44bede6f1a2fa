WITH judged AS (
    SELECT *,
        text IS NOT NULL AND CASE
            WHEN column_name IN ('flowStart', 'flowEnd') THEN as_epoch IS NULL
            WHEN column_type = 'INTEGER' THEN as_int IS NULL
            WHEN column_type = 'BIGINT' THEN as_bigint IS NULL
            WHEN column_type = 'DOUBLE' THEN as_double IS NULL
        END AS is_bad
    FROM {{export_cells}}
    LEFT JOIN (SELECT column_name, column_type FROM (DESCRIBE flow_records)) USING (column_name)
)
SELECT file_name, line_no,
    CASE WHEN surplus < 0 THEN 'too_few_fields' WHEN surplus > 0 THEN 'too_many_fields'
        ELSE 'bad_number' END AS reason,
    arg_min(column_name, position) FILTER (surplus = 0) AS bad_column,
    line
FROM judged
WHERE surplus <> 0 OR is_bad
GROUP BY ALL

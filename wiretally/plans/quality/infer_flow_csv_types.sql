WITH headers AS (
    SELECT column_name, count(DISTINCT file_name) AS file_count
    FROM (SELECT file_name, unnest(fields) AS column_name FROM {{export_lines}} WHERE line_no = 1)
    GROUP BY ALL
)
SELECT column_name, file_count,
    count(text) AS value_count,
    count(*) FILTER (NOT is_number) AS non_numeric_count,
    CASE WHEN value_count = 0 OR non_numeric_count > 0 THEN 'string'
        WHEN count(as_int) = value_count THEN 'int'
        WHEN count(as_bigint) = value_count THEN 'bigint'
        ELSE 'double' END AS inferred_type
FROM headers LEFT JOIN {{export_cells}} USING (column_name)
GROUP BY column_name, file_count

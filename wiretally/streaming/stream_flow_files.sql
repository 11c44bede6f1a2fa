SELECT file_name, count(line_no) AS rows_loaded, CAST(sum(octetTotalCount) AS BIGINT) AS octets,
    min(flowStart) AS first_start, max(flowStart) AS last_start
FROM flow_exports LEFT JOIN {{exported_flows}} USING (file_name)
GROUP BY ALL

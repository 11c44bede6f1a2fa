WITH flow_records AS {{exported_flows}}
SELECT 'cleaned_data' AS result_table, count(*) AS row_count FROM flow_records
UNION ALL SELECT * FROM {{publish_flow_reports}}

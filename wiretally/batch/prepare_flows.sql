WITH flow_records AS {{exported_flows}}
SELECT * FROM {{build_cleaned_flow_table}}

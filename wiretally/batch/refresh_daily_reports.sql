WITH added AS {{exported_flows}},
all_flows AS (SELECT * FROM flow_records UNION ALL BY NAME SELECT * FROM added),
added_days AS (
    WITH flow_records AS (SELECT * FROM added)
    SELECT DISTINCT concat_ws('-', start_year, start_month, start_day_of_month) AS day
    FROM {{dated_flows}}
), report AS (
    WITH flow_records AS (SELECT * FROM all_flows)
    SELECT * FROM {{dominant_protocol_per_source_day}}
)
SELECT *,
    concat_ws('-', start_year, start_month, start_day_of_month)
        IN (SELECT day FROM added_days) AS refreshed
FROM report

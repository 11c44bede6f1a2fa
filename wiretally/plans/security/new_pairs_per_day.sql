WITH active AS (
    SELECT DISTINCT flow_date, src_ip, dst_ip,
        min(flow_date) OVER (PARTITION BY src_ip, dst_ip) AS first_date
    FROM {{dated_flows}}
    WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL AND flowStart IS NOT NULL
)
SELECT flow_date, count(*) AS active_pairs,
    count(*) FILTER (flow_date = first_date) AS new_pairs,
    CAST(sum(new_pairs) OVER (ORDER BY flow_date) AS BIGINT) AS known_pairs
FROM active
GROUP BY flow_date

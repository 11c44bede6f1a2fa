WITH gaps AS (
    SELECT *, flowStart - lag(flowStart) OVER (PARTITION BY src_ip, dst_ip ORDER BY flowStart) AS gap
    FROM (SELECT DISTINCT src_ip, dst_ip, flowStart FROM flow_records)
    WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL AND flowStart IS NOT NULL
)
SELECT src_ip, dst_ip, count(*) AS starts, min(flowStart) AS first_start,
    avg(gap) AS mean_gap, stddev_pop(gap) AS gap_stddev
FROM gaps
GROUP BY ALL
HAVING starts >= 10
    AND 100 * count(gap) * sum(CAST(gap AS HUGEINT) * gap) <= 101 * sum(gap) * sum(gap)

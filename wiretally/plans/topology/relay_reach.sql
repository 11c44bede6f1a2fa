WITH RECURSIVE taken AS (
    SELECT src_ip, dst_ip, flowStart
    FROM flow_records
    WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL AND flowStart IS NOT NULL
), origin AS (
    SELECT src_ip FROM taken GROUP BY src_ip ORDER BY count(*) DESC, src_ip LIMIT 1
), arrivals(ip, origin_ip, arrived_at) AS (
    SELECT dst_ip, src_ip, flowStart FROM taken JOIN origin USING (src_ip)
    UNION
    SELECT dst_ip, origin_ip, flowStart
    FROM arrivals JOIN taken ON src_ip = ip AND flowStart >= arrived_at
)
SELECT ip, origin_ip, min(arrived_at) AS reached_at
FROM arrivals
WHERE ip <> origin_ip
GROUP BY ALL

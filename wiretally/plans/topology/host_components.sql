WITH RECURSIVE taken AS (
    SELECT src_ip, dst_ip FROM flow_records WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL
), neighbours AS (
    SELECT src_ip AS ip, dst_ip AS peer FROM taken UNION SELECT dst_ip, src_ip FROM taken
), labels(ip, component) USING KEY (ip) AS (
    SELECT DISTINCT ip, ip FROM neighbours
    UNION ALL
    SELECT neighbours.peer, min(changed.component)
    FROM labels AS changed
    JOIN neighbours ON neighbours.ip = changed.ip
    JOIN recurring.labels AS known ON known.ip = neighbours.peer
    WHERE changed.component < known.component
    GROUP BY neighbours.peer
)
SELECT ip, component, count(*) OVER (PARTITION BY component) AS hosts FROM labels

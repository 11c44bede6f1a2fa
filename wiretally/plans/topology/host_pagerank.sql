WITH RECURSIVE pairs AS (
    SELECT DISTINCT src_ip, dst_ip FROM flow_records WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL
), hosts AS (
    SELECT ip, count(*) OVER () AS total
    FROM (SELECT src_ip AS ip FROM pairs UNION SELECT dst_ip FROM pairs)
), links AS (
    SELECT *, count(*) OVER (PARTITION BY src_ip) AS out_links FROM pairs WHERE src_ip <> dst_ip
), scores(step, ip, score) AS (
    SELECT 0, ip, CAST(1 AS DOUBLE) / total FROM hosts
    UNION ALL
    SELECT step + 1, ip, 0.15 / total + 0.85 * (coalesce(received, 0) + unlinked / total)
    FROM (
        SELECT step, ip,
            sum(CASE WHEN ip IN (SELECT src_ip FROM links) THEN 0 ELSE score END) OVER ()
                AS unlinked
        FROM scores
        WHERE step < 20
    )
    JOIN hosts USING (ip)
    LEFT JOIN (
        SELECT dst_ip AS ip, sum(score / out_links) AS received
        FROM links JOIN scores ON scores.ip = src_ip
        GROUP BY dst_ip
    ) USING (ip)
)
SELECT ip, score, (SELECT count(*) FROM links WHERE dst_ip = ip) AS in_links
FROM scores
WHERE step = 20

WITH taken AS (SELECT * FROM flow_records WHERE flowEnd >= flowStart),
changes AS (
    SELECT proto, flowStart AS moment, 1 AS change FROM taken
    UNION ALL
    SELECT proto, flowEnd + 1, -1 FROM taken
), levels AS (
    SELECT *, sum(change) OVER (PARTITION BY proto ORDER BY moment) AS open_flows FROM changes
)
SELECT proto, count(*) FILTER (change = 1) AS flows,
    CAST(max(open_flows) AS BIGINT) AS peak_flows,
    first(moment ORDER BY open_flows DESC, moment) AS peak_at
FROM levels
GROUP BY ALL

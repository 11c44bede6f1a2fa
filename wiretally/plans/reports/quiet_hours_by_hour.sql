WITH hours AS (
    SELECT start_hour_of_day, count(*) AS flows, min(avg_ps) AS min_avg_ps,
        avg(min_piat) AS avg_min_piat
    FROM {{dated_flows}}
    GROUP BY ALL
)
SELECT *,
    CAST(row_number() OVER (
        ORDER BY avg_min_piat NULLS FIRST, CAST(start_hour_of_day AS INTEGER) NULLS LAST
    ) AS INTEGER) AS place
FROM hours
WHERE min_avg_ps > 30

WITH services AS (
    SELECT date_trunc('month', started) AS month, start_year, start_month, web_service,
        CAST(sum(octetTotalCount) AS BIGINT) AS octets
    FROM {{dated_flows}}
    WHERE flowStart IS NOT NULL AND octetTotalCount IS NOT NULL
    GROUP BY ALL
)
SELECT own.start_year, own.start_month, own.web_service, own.octets,
    own.octets / nullif(sum(own.octets) OVER (PARTITION BY own.month), 0) AS share,
    own.octets / nullif(earlier.octets, 0) AS growth_factor
FROM services AS own
LEFT JOIN services AS earlier
    ON earlier.web_service IS NOT DISTINCT FROM own.web_service
    AND earlier.month + INTERVAL 1 MONTH = own.month

WITH sources AS (
    SELECT flow_date, src_ip, count(*) AS flows, CAST(sum(octetTotalCount) AS BIGINT) AS octets
    FROM {{dated_flows}}
    WHERE src_ip IS NOT NULL AND flowStart IS NOT NULL AND octetTotalCount IS NOT NULL
    GROUP BY ALL
)
SELECT flow_date,
    CAST(row_number() OVER (PARTITION BY flow_date ORDER BY octets DESC, src_ip) AS INTEGER)
        AS place,
    src_ip, flows, octets,
    octets / nullif(sum(octets) OVER (PARTITION BY flow_date), 0) AS share
FROM sources
QUALIFY place <= 10

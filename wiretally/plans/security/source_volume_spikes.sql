WITH days AS (
    SELECT flow_date, src_ip, CAST(sum(octetTotalCount) AS BIGINT) AS octets
    FROM {{dated_flows}}
    WHERE src_ip IS NOT NULL AND flowStart IS NOT NULL AND octetTotalCount IS NOT NULL
    GROUP BY ALL
)
SELECT own.flow_date, own.src_ip, own.octets,
    CAST(count(*) AS INTEGER) AS baseline_days,
    avg(earlier.octets) AS baseline_octets
FROM days AS own
JOIN days AS earlier
    ON earlier.src_ip = own.src_ip AND own.flow_date - earlier.flow_date BETWEEN 1 AND 14
GROUP BY own.flow_date, own.src_ip, own.octets
HAVING count(*) >= 3 AND own.octets * count(*) > 3 * sum(earlier.octets)

WITH delays AS (
    SELECT side, msg_partition, (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS delay,
        sent_at < lag(sent_at) OVER (PARTITION BY side, msg_partition ORDER BY msg_offset)
            AS is_overtaken
    FROM {{decoded_packets}}
)
SELECT side, msg_partition, count(*) AS messages,
    count(*) FILTER (delay > 10) AS over_10s,
    count(*) FILTER (delay > 600) AS over_600s,
    count(*) FILTER (delay < 0) AS ahead,
    count(*) FILTER (is_overtaken) AS out_of_order,
    max(delay) AS max_delay_seconds
FROM delays
GROUP BY ALL

SELECT side,
    CASE WHEN NOT is_json THEN 'not_json'
        WHEN ip IS NULL OR port IS NULL OR protocol IS NULL OR length IS NULL THEN 'missing_field'
        WHEN NOT regexp_full_match(ip, '(0|[1-9]\d{0,2})(\.(0|[1-9]\d{0,2})){3}')
            OR list_max(TRY_CAST(string_split(ip, '.') AS INTEGER[])) > 255 THEN 'bad_ip'
        WHEN NOT regexp_full_match(port, '\d{1,5}')
            OR TRY_CAST(port AS INTEGER) > 65535 THEN 'bad_port'
        WHEN octets IS NULL THEN 'bad_length'
        ELSE 'ok' END AS verdict,
    count(*) AS messages
FROM {{decoded_packets}}
GROUP BY ALL

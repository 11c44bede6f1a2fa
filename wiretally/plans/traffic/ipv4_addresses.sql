-- The addresses of the flow history that are plain IPv4.
SELECT ip
FROM (SELECT src_ip AS ip FROM flow_records UNION SELECT dst_ip FROM flow_records)
WHERE regexp_full_match(ip, '(0|[1-9]\d{0,2})(\.(0|[1-9]\d{0,2})){3}')
    AND list_max(TRY_CAST(string_split(ip, '.') AS INTEGER[])) <= 255

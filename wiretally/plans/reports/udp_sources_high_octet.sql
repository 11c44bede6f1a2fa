SELECT DISTINCT proto, src_ip, TRY_CAST(piece AS INTEGER) AS last_octet
FROM (SELECT *, split_part(src_ip, '.', 4) AS piece FROM flow_records)
WHERE proto = 17 AND regexp_full_match(piece, ' *[+-]?\d+ *') AND last_octet > 17

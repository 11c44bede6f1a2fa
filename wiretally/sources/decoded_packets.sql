-- The messages of both topics with the text fields of their JSON value.
WITH messages AS (
    SELECT 'src' AS side, *, try(decode(value)) AS text FROM src_packets
    UNION ALL BY NAME
    SELECT 'dst' AS side, *, try(decode(value)) AS text FROM dst_packets
), objects AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS object FROM messages
), fields AS (
    SELECT side, msg_partition, msg_offset,
        make_timestamp(epoch_us(sent_at)) AS sent_at,
        make_timestamp(epoch_us(received_at)) AS received_at,
        object IS NOT NULL AS is_json,
        json_extract_string(object, '$.' || side || '_ip') AS ip,
        json_extract_string(object, '$.' || side || '_port') AS port,
        json_extract_string(object, '$.protocol') AS protocol,
        json_extract_string(object, '$.length') AS length
    FROM objects
)
SELECT *,
    CASE WHEN regexp_full_match(length, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST(length AS DOUBLE)) THEN TRY_CAST(length AS DOUBLE) END AS octets
FROM fields

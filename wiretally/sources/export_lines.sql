-- The lines of all CSV exports that are not blank, with their fields as plain text.
WITH split AS (
    SELECT file_name, delivered_at, string_split(content, chr(10)) AS lines FROM flow_exports
), numbered AS (
    SELECT file_name, delivered_at, generate_subscripts(lines, 1) AS line_no,
        regexp_replace(unnest(lines), '\r$', '') AS line
    FROM split
)
SELECT *,
    list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1),
        lambda field: CASE WHEN field LIKE '"%'
            THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
            ELSE field END
    ) AS fields
FROM numbered
WHERE trim(line, ' ') <> ''

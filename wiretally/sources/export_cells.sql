-- One row per record line and column of its file's header, with the ways its text can be read.
WITH lines AS {{export_lines}},
names AS (
    SELECT file_name, unnest(fields) AS column_name, generate_subscripts(fields, 1) AS position,
        len(fields) AS width
    FROM lines
    WHERE line_no = 1
), cells AS (
    SELECT file_name, delivered_at, line_no, line, len(fields) - width AS surplus, column_name,
        position, nullif(fields[position], '') AS text
    FROM lines JOIN names USING (file_name)
    WHERE line_no > 1
)
SELECT *,
    regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AS is_number,
    CASE WHEN regexp_full_match(text, ' *[+-]?\d+ *') THEN TRY_CAST(text AS BIGINT) END AS as_bigint,
    TRY_CAST(as_bigint AS INTEGER) AS as_int,
    CASE WHEN is_number AND isfinite(TRY_CAST(text AS DOUBLE))
        THEN TRY_CAST(text AS DOUBLE) END AS as_double,
    coalesce(as_bigint, TRY_CAST(trunc(as_double) AS BIGINT)) AS as_epoch
FROM cells

-- Every word of every document with its place, from 1, and with A to Z in lower case.
SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
FROM (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
)

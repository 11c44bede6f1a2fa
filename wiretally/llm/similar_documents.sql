-- Components of documents that share 90% of their three-word shingles, from all overlapping pairs.
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS run
    FROM {{lowered_words}}
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 1 OR lead(word, 2) OVER text IS NOT NULL
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT own.doc_id, other.doc_id AS partner
    FROM sized AS own JOIN sized AS other ON own.run = other.run AND own.doc_id <> other.doc_id
    GROUP BY own.doc_id, other.doc_id, own.size, other.size
    HAVING 100 * count(*) >= 90 * (own.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT partner, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(origin) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached
GROUP BY doc_id

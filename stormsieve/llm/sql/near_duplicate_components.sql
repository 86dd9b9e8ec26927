WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ')
        OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING) AS shingle
    FROM (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
        FROM texts
    )
    QUALIFY place = 0 OR place + 5 <= n_words
), elements AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id, a.size
    FROM elements a JOIN elements b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS reached_id, 0::BIGINT AS size FROM documents
    UNION
    SELECT links.doc_id, reached_id, links.size FROM links JOIN reached ON other_id = reached.doc_id
)
SELECT doc_id, max(size) AS n_shingles, min(reached_id) AS component_id FROM reached GROUP BY doc_id

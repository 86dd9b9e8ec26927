WITH texts AS (
    SELECT row_number() OVER () AS text_no, doc_id, item_id, is_document, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id, NULL AS item_id, true AS is_document, text FROM documents
        UNION ALL
        SELECT NULL, item_id::VARCHAR, false, text FROM benchmark
    )
), stretches AS (
    SELECT * EXCLUDE (word),
        list(word) OVER (PARTITION BY text_no ORDER BY place ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING) AS stretch
    FROM (
        SELECT * EXCLUDE (words), len(words) AS n_words, unnest(words) AS word,
            unnest(range(len(words))) AS place
        FROM texts
    )
), windows AS (
    SELECT DISTINCT item_id, stretch AS words
    FROM stretches WHERE NOT is_document AND len(stretch) = least(n_words, 10)
), hits AS (
    SELECT doc_id, windows.item_id, unnest(range(place, place + len(words))) AS word_no
    FROM stretches JOIN windows ON stretch[1] = words[1]
    WHERE is_document AND stretch[1 : len(words)] = words
), per_document AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(n_hit, 0) > 0 AS contaminated
FROM texts LEFT JOIN per_document USING (doc_id) WHERE is_document

WITH texts AS (
    SELECT doc_id, NULL AS item, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
),
split AS (
    SELECT row_number() OVER () AS text_no, doc_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
positions AS (
    SELECT doc_id, item, n_words, start, list(word) OVER (
        PARTITION BY text_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS ahead
    FROM (
        SELECT text_no, doc_id, item, len(words) AS n_words,
            unnest(words) AS word, generate_subscripts(words, 1) AS start
        FROM split
    )
),
ngrams AS (
    SELECT DISTINCT item, ahead AS ngram
    FROM positions WHERE doc_id IS NULL AND len(ahead) = least(n_words, 13)
),
windows AS (
    SELECT doc_id, start, width, ahead[1:width] AS ngram
    FROM positions, (SELECT DISTINCT len(ngram) AS width FROM ngrams)
    WHERE doc_id IS NOT NULL AND len(ahead) >= width
),
hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (
        SELECT doc_id, item, unnest(range(start, start + width)) AS word_no
        FROM windows JOIN ngrams USING (ngram)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL

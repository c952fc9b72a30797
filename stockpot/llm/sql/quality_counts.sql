WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [
            line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')
        ] AS lines
    FROM documents
),
repeated_windows AS (
    SELECT doc_id, start
    FROM (
        SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
            unnest(words) AS first, unnest(words[2:]) AS second, unnest(words[3:]) AS third
        FROM split
    )
    WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, first, second, third) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT word_no) AS covered
    FROM (SELECT doc_id, unnest(range(start, start + 3)) AS word_no FROM repeated_windows)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)

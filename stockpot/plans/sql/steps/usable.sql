-- uses: text_phrases, phrase_steps
usable AS MATERIALIZED (
    SELECT text, list(token ORDER BY token) AS tokens,
        coalesce(list(token ORDER BY token) FILTER (NOT is_stop_word), []) AS terms
    FROM (
        SELECT *, token IN (SELECT lower(word) FROM stop_words) AS is_stop_word
        FROM (
            SELECT DISTINCT text, unnest(kept_words) AS token FROM phrases NATURAL JOIN phrase_steps
        )
    )
    GROUP BY text
),
text_terms AS (SELECT text, unnest(terms) AS term FROM usable)

phrase_runs AS (
    SELECT phrase, regexp_replace(phrase, '\([^)]*\)', '', 'g') AS without_parentheses,
        regexp_extract_all(
            without_parentheses, '(?:to taste|as needed|[\pL\pN_])[\pL\pN_]*|[^\pL\pN_]+'
        ) AS runs
    FROM (SELECT DISTINCT phrase FROM phrases)
),
phrase_without_noise AS (
    SELECT phrase, without_parentheses, coalesce(array_to_string([r FOR r IN runs IF r NOT IN (
        -- Units and preparation terms.
        'oz', 'ounce', 'g', 'gram', 'kg', 'lb', 'pound', 'cup', 'tbsp', 'tsp', 'ml', 'l',
        'to taste', 'as needed', 'chopped', 'sliced', 'diced', 'minced', 'peeled', 'fresh', 'dried',
        'ground', 'optional'
    )], ''), '') AS without_noise
    FROM phrase_runs
),
phrase_steps AS MATERIALIZED (
    SELECT *,
        regexp_replace(without_noise, '[^a-z0-9\s\pZ\x0b\x1c-\x1f\x85-]', '', 'g')
            AS without_symbols,
        regexp_extract_all(without_symbols, '[a-z0-9-]+') AS words,
        [word FOR word IN words IF length(word) >= 3 AND word NOT IN (
            -- Filler words.
            'and', 'the', 'for', 'with', 'into', 'onto', 'from', 'some', 'other', 'type', 'brand'
        )] AS kept_words
    FROM phrase_without_noise
)

phrases AS (
    SELECT list_id, place,
        lower(regexp_replace(
            piece, '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g'
        )) AS phrase
    FROM (
        SELECT list_id, generate_subscripts(ner, 1) AS place, unnest(ner) AS piece FROM recipe_lists
    )
    WHERE phrase != ''
)

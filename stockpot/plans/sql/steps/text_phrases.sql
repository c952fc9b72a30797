phrases AS (
    SELECT text, place,
        lower(regexp_replace(
            piece, '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g'
        )) AS phrase
    FROM (
        SELECT text, generate_subscripts(pieces, 1) AS place, unnest(pieces) AS piece
        FROM (SELECT text, string_split(text, ',') AS pieces FROM texts)
    )
    WHERE phrase != ''
)

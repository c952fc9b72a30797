-- uses: recipe_texts, usable
SELECT row_id, coalesce(array_to_string(u.tokens, ' '), '') AS tokens,
    coalesce(len(u.tokens), 0)::INT AS token_count
FROM recipes LEFT JOIN usable u ON ner = text

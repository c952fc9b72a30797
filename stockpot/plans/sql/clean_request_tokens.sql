-- uses: request_texts, usable
SELECT request_id, coalesce(array_to_string(u.tokens, ' '), '') AS tokens,
    coalesce(len(u.tokens), 0)::INT AS token_count
FROM checked_requests LEFT JOIN usable u ON ingredients = text
WHERE verdict = 'valid'

-- uses: request_texts, text_labels, routed_requests
SELECT request_id, model_name AS model_used, input_ingredients_string,
    coalesce(array_to_string(tokens, ' '), '') AS tokens,
    coalesce(array_to_string(terms, ' '), '') AS terms,
    if(feature_method = 'tfidf', coalesce(counts, ''), NULL) AS term_counts,
    coalesce(positions, []) AS feature_positions, coalesce(weights, []) AS feature_values,
    cluster AS predicted_cluster
FROM routed_requests
JOIN text_labels USING (model_name, text)
JOIN models USING (model_name)
LEFT JOIN usable USING (text)
LEFT JOIN (
    SELECT text, string_agg(bucket || ':' || term_count, ' ' ORDER BY bucket) AS counts
    FROM text_buckets
    GROUP BY text
) USING (text)
LEFT JOIN (
    SELECT model_name, text,
        list(pos::INT ORDER BY pos) AS positions, list(x ORDER BY pos) AS weights
    FROM features
    WHERE x != 0
    GROUP BY ALL
) USING (model_name, text)

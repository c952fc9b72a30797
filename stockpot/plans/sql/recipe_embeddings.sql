-- uses: recipe_texts, features
SELECT model_name, row_id, len(terms)::INT AS term_count, coalesce(known, 0)::INT AS known_terms,
    coalesce(vector, [0.0::DOUBLE FOR i IN range(100)]) AS features, sqrt(own_norm) AS norm
FROM feature_norms
JOIN models USING (model_name)
JOIN usable USING (text)
JOIN recipes ON ner = text
LEFT JOIN (SELECT model_name, text, list(x ORDER BY pos) AS vector FROM features GROUP BY ALL)
    USING (model_name, text)
LEFT JOIN (
    SELECT model_name, text, count(*) AS known
    FROM text_terms JOIN words ON word = term
    GROUP BY ALL
) USING (model_name, text)
WHERE feature_method = 'word2vec'

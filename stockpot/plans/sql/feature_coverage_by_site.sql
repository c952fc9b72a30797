-- uses: recipe_texts, known_terms
SELECT model_name, site, count(*) AS usable_rows, sum(len(terms))::BIGINT AS term_uses,
    sum(len(terms) - coalesce(seen, 0))::BIGINT AS unknown_uses,
    count(*) - count(seen) AS blind_rows
FROM (
    SELECT unnest((SELECT list(model_name) FROM models)) AS model_name, site, text, terms
    FROM recipes JOIN usable ON ner = text
)
LEFT JOIN (
    SELECT model_name, text, count(*) AS seen FROM text_terms NATURAL JOIN known_terms GROUP BY ALL
) USING (model_name, text)
GROUP BY model_name, site

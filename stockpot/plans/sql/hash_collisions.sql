-- uses: recipe_texts, buckets
SELECT bucket, count(*) AS distinct_terms, doc_freq, clashing_rows,
    first(term ORDER BY n DESC, term) AS top_term, max(n) AS top_term_rows
FROM (SELECT term, count(*) AS n FROM recipes JOIN text_terms ON ner = text GROUP BY term)
JOIN term_buckets USING (term)
JOIN (
    SELECT bucket, count(*) AS doc_freq, count(*) FILTER (term_count > 1) AS clashing_rows
    FROM recipes JOIN text_buckets ON ner = text
    GROUP BY bucket
) USING (bucket)
GROUP BY bucket, doc_freq, clashing_rows
HAVING count(*) > 1

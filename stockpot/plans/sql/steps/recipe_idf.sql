-- uses: recipe_texts, buckets
recipe_idf AS (
    SELECT bucket, count(row_id) AS doc_freq,
        if(doc_freq >= 5,
            ln((SELECT count(*) + 1 FROM recipes JOIN usable ON ner = text) / (doc_freq + 1)), 0
        ) AS idf
    FROM (SELECT range::INT AS bucket FROM range(8000))
    LEFT JOIN (SELECT * FROM recipes JOIN text_buckets ON ner = text) USING (bucket)
    GROUP BY bucket
)

-- uses: recipe_idf
SELECT row_id, bucket, term_count * idf AS weight
FROM recipes JOIN text_buckets ON ner = text JOIN recipe_idf USING (bucket)
WHERE idf != 0

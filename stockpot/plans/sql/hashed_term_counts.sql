-- uses: recipe_texts, buckets
SELECT row_id, bucket, term_count FROM recipes JOIN text_buckets ON ner = text

-- uses: buckets, models
known_terms AS (
    SELECT model_name, term, true AS known
    FROM term_buckets JOIN bucket_weights USING (bucket)
    WHERE weight != 0
    UNION ALL SELECT model_name, word, true FROM words
)

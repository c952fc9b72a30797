-- uses: slices, record_texts, usable
WITH valid AS (
    SELECT spec_id,
        format('recipe_cluster_model_{}_{}_{}_k{}', spec_id, algo, feature_method, k) AS model_name,
        (
            SELECT count(*) FROM records JOIN usable ON ner = text JOIN slices ON file_rank <= files
            WHERE slice_idx = data_fraction_idx
        ) AS usable_rows,
        2 * k::BIGINT AS required_rows
    FROM model_specs
    WHERE algo IN ('kmeans', 'bkm') AND feature_method IN ('tfidf', 'word2vec')
        AND k >= 2 AND data_fraction_idx IN (0, 1, 2)
)
SELECT spec_id,
    CASE WHEN model_name IS NULL THEN 'invalid'
        WHEN usable_rows < required_rows THEN 'too_few_rows' ELSE 'ready' END AS status,
    model_name, usable_rows, required_rows
FROM model_specs LEFT JOIN valid USING (spec_id)

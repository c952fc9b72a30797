leaves AS (
    SELECT model_name, node_no FROM model_centres
    EXCEPT SELECT model_name, parent_no FROM model_centres
),
model_arrays AS (
    SELECT model_name, centre AS numbers FROM model_centres
    UNION ALL SELECT model_name, idf FROM saved_models WHERE feature_method = 'tfidf'
    UNION ALL
    SELECT model_name, embedding FROM model_words NATURAL JOIN saved_models
    WHERE feature_method = 'word2vec'
),
folders AS MATERIALIZED (
    SELECT *, substr(model_name, 22) AS model_id, coalesce(
        model_id != ''
        AND model_name IN (SELECT model_name FROM model_centres WHERE parent_no IS NULL)
        AND (feature_method = 'tfidf'
            OR feature_method = 'word2vec' AND model_name IN (SELECT model_name FROM model_words))
        AND widths = [if(feature_method = 'tfidf', 8000, 100)]
        AND finite,
        false
    ) AS loadable
    FROM saved_models
    LEFT JOIN (
        SELECT model_name, list(DISTINCT coalesce(len(numbers), 0)) AS widths,
            bool_and(len([x FOR x IN numbers IF isfinite(x)]) = len(numbers)) AS finite
        FROM model_arrays
        GROUP BY model_name
    ) USING (model_name)
    WHERE is_folder AND starts_with(model_name, 'recipe_cluster_model_')
),
models AS (SELECT model_name, feature_method, k, idf FROM folders WHERE loadable),
nodes AS MATERIALIZED (
    SELECT c.*, list_dot_product(centre, centre) AS squared_norm
    FROM model_centres c JOIN models USING (model_name)
),
node_values AS MATERIALIZED (
    SELECT * FROM (
        SELECT model_name, node_no, generate_subscripts(centre, 1) - 1 AS pos, unnest(centre) AS c
        FROM nodes
    )
    WHERE c != 0
),
bucket_weights AS MATERIALIZED (
    SELECT model_name, generate_subscripts(idf, 1) - 1 AS bucket, unnest(idf) AS weight
    FROM models
    WHERE feature_method = 'tfidf'
),
words AS (
    SELECT model_name, word, embedding::DOUBLE[] AS embedding
    FROM model_words JOIN models USING (model_name)
    WHERE feature_method = 'word2vec'
)

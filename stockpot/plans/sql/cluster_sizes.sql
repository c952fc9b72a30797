-- uses: recipe_texts, recipe_labels
SELECT model_name, cluster, n AS recipe_count, n / all_rows AS recipe_share,
    (row_number() OVER (PARTITION BY model_name ORDER BY n DESC, cluster))::INT AS size_rank
FROM cluster_rows JOIN models USING (model_name)
QUALIFY k IS NULL OR size_rank - 5 <= k

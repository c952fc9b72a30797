-- uses: recipe_texts, recipe_labels
shared AS (
    SELECT a.model_name AS from_model, a.cluster AS from_cluster,
        b.model_name AS to_model, b.cluster AS to_cluster, count(*) AS shared_rows
    FROM recipe_labels a JOIN recipe_labels b USING (row_id)
    WHERE a.model_name != b.model_name
    GROUP BY ALL
)

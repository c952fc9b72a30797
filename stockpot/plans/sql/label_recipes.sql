-- uses: recipe_texts, recipe_labels
SELECT model_name, row_id, cluster, distance FROM recipe_labels

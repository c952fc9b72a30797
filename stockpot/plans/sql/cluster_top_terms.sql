-- uses: recipe_texts, recipe_labels
SELECT model_name, cluster,
    (row_number() OVER (PARTITION BY model_name, cluster ORDER BY recipe_count DESC, term))::INT
        AS term_rank,
    term, recipe_count, recipe_count / n AS cluster_share,
    cluster_share / (holders / all_rows) AS lift
FROM (
    SELECT model_name, cluster, term, count(*) AS recipe_count
    FROM recipe_labels JOIN text_terms USING (text)
    GROUP BY ALL
)
JOIN cluster_rows USING (model_name, cluster)
JOIN (SELECT term, count(*) AS holders FROM recipes JOIN text_terms ON ner = text GROUP BY term)
    USING (term)
QUALIFY term_rank <= 10

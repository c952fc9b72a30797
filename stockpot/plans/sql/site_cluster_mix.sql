-- uses: recipe_texts, recipe_labels
SELECT model_name, site, cluster, recipe_count,
    recipe_count / sum(recipe_count) OVER (PARTITION BY model_name, site) AS site_share,
    site_share / (n / all_rows) AS lift
FROM (SELECT model_name, site, cluster, count(*) AS recipe_count FROM recipe_labels GROUP BY ALL)
JOIN cluster_rows USING (model_name, cluster)

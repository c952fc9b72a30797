-- uses: recipe_texts, recipe_labels
SELECT model_name, cluster, nearest_cluster, count(*) AS recipe_count,
    sum(distance - least_distance) AS extra_cost
FROM recipe_labels
JOIN (
    SELECT model_name, text, first(node_no ORDER BY distance, node_no) AS nearest_cluster,
        min(distance) AS least_distance
    FROM distances JOIN leaves USING (model_name, node_no)
    GROUP BY ALL
) USING (model_name, text)
WHERE model_name IN (SELECT model_name FROM nodes WHERE parent_no IS NOT NULL)
GROUP BY ALL

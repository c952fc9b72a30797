-- uses: silhouettes
SELECT model_name, count(row_id) AS recipe_count, count(DISTINCT cluster)::INT AS clusters,
    avg(score) AS silhouette
FROM models LEFT JOIN silhouettes USING (model_name)
GROUP BY model_name

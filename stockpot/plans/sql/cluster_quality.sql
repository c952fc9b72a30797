-- uses: silhouettes
WITH shifts AS (
    SELECT model_name, cluster, sqrt(sum((coalesce(mean, 0) - coalesce(c, 0)) ** 2)) AS shift
    FROM (SELECT *, total / n AS mean FROM cluster_totals NATURAL JOIN cluster_rows)
    FULL JOIN (SELECT *, node_no AS cluster FROM node_values) USING (model_name, cluster, pos)
    GROUP BY ALL
)
SELECT model_name, cluster, count(*) AS recipe_count, sum(distance) AS cost,
    coalesce(shift, 0) AS centre_shift, avg(score) AS silhouette
FROM silhouettes LEFT JOIN shifts USING (model_name, cluster)
GROUP BY model_name, cluster, shift

-- uses: recipe_texts, recipe_labels
cluster_totals AS MATERIALIZED (
    SELECT model_name, cluster, pos, sum(x) AS total
    FROM recipe_labels JOIN features USING (model_name, text)
    GROUP BY ALL
),
-- The sum of squared distances from a text to all rows of a cluster.
summed_distances AS (
    SELECT model_name, text, cluster AS other, n,
        greatest(n * own_norm + norms - 2 * coalesce(product, 0), 0) AS summed
    FROM feature_norms
    JOIN (
        SELECT model_name, cluster, count(*) AS n, sum(own_norm) AS norms
        FROM recipe_labels JOIN feature_norms USING (model_name, text)
        GROUP BY ALL
    ) USING (model_name)
    LEFT JOIN (
        SELECT model_name, text, cluster, sum(x * total) AS product
        FROM features JOIN cluster_totals USING (model_name, pos)
        GROUP BY ALL
    ) USING (model_name, text, cluster)
),
silhouettes AS (
    SELECT *, if(b IS NULL, NULL, coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS score
    FROM (
        SELECT model_name, row_id, cluster, distance,
            min(summed / (n - 1)) FILTER (other = cluster AND n > 1) AS a,
            min(summed / n) FILTER (other != cluster) AS b,
            first(other ORDER BY summed / n, other) FILTER (other != cluster) AS better_cluster
        FROM recipe_labels JOIN summed_distances USING (model_name, text)
        GROUP BY model_name, row_id, cluster, distance
    )
)

-- uses: text_labels
recipe_labels AS MATERIALIZED (
    SELECT model_name, row_id, title, site, text, cluster, distance
    FROM usable JOIN text_labels USING (text) JOIN recipes ON ner = text
),
cluster_rows AS (
    SELECT model_name, cluster, count(*) AS n, sum(n) OVER (PARTITION BY model_name) AS all_rows
    FROM recipe_labels
    GROUP BY model_name, cluster
)

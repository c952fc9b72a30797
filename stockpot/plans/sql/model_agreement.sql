-- uses: shared_rows
WITH own_pairs AS (
    SELECT model_name, coalesce(sum(n), 0)::BIGINT AS recipe_count, sum(n * (n - 1) / 2) AS pairs
    FROM models LEFT JOIN cluster_rows USING (model_name)
    GROUP BY model_name
)
SELECT model_a, model_b, recipe_count,
    if(recipe_count < 2, NULL, if(most = chance, 1, (joint - chance) / (most - chance)))
        AS adjusted_rand
FROM (
    SELECT a.model_name AS model_a, b.model_name AS model_b, recipe_count,
        (a.pairs + b.pairs) / 2 AS most,
        a.pairs * b.pairs / nullif(recipe_count * (recipe_count - 1) / 2, 0) AS chance,
        (
            SELECT sum(shared_rows * (shared_rows - 1) / 2) FROM shared
            WHERE from_model = a.model_name AND to_model = b.model_name
        ) AS joint
    FROM own_pairs a JOIN own_pairs b USING (recipe_count)
    WHERE a.model_name < b.model_name
)

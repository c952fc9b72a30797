-- uses: silhouettes
SELECT model_name, row_id, cluster, better_cluster, score FROM silhouettes WHERE score < -0.000001

-- uses: shared_rows
SELECT *, shared_rows / sum(shared_rows) OVER origin AS from_share,
    row_number() OVER (origin ORDER BY shared_rows DESC, to_cluster) = 1 AS best_match
FROM shared
WINDOW origin AS (PARTITION BY from_model, from_cluster, to_model)

-- uses: features
distances AS MATERIALIZED (
    SELECT model_name, text, node_no, parent_no,
        greatest(own_norm + squared_norm - 2 * coalesce(product, 0), 0) AS distance
    FROM feature_norms
    JOIN nodes USING (model_name)
    LEFT JOIN (
        -- Decimals add up the same in any order, which keeps equal centres exactly tied.
        SELECT model_name, text, node_no, sum((x * c)::DECIMAL(38, 24))::DOUBLE AS product
        FROM features JOIN node_values USING (model_name, pos)
        GROUP BY ALL
    ) USING (model_name, text, node_no)
),
nearest_siblings AS MATERIALIZED (
    SELECT * FROM distances
    QUALIFY row_number() OVER (
        PARTITION BY model_name, text, parent_no ORDER BY distance, node_no
    ) = 1
),
descent AS (
    SELECT * FROM nearest_siblings WHERE parent_no IS NULL
    UNION ALL
    SELECT s.*
    FROM descent d JOIN nearest_siblings s USING (model_name, text)
    WHERE s.parent_no = d.node_no
),
text_labels AS MATERIALIZED (
    SELECT model_name, text, node_no AS cluster, distance
    FROM descent JOIN leaves USING (model_name, node_no)
)

-- uses: checked_requests, models
routed_requests AS (
    SELECT request_id, received_at, model_id,
        CASE WHEN m.model_name IS NULL THEN 'no_model'
            WHEN verdict != 'valid' THEN 'bad_request'
            ELSE 'ok' END AS status,
        if(status = 'ok', m.model_name, NULL) AS model_name,
        if(status = 'ok', ingredients, NULL) AS input_ingredients_string,
        coalesce(ingredients, '') AS text
    FROM checked_requests
    LEFT JOIN models m ON m.model_name = 'recipe_cluster_model_' || model_id
)

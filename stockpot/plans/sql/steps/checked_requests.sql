checked_requests AS MATERIALIZED (
    SELECT request_id, received_at, model_id, object ->> 'ingredients' AS ingredients,
        CASE WHEN object IS NULL THEN 'not_an_object'
            WHEN json_exists(object, 'ingredients') THEN 'valid'
            ELSE 'missing_key' END AS verdict
    FROM (
        SELECT DISTINCT *,
            CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS object
        FROM api_requests
    )
)

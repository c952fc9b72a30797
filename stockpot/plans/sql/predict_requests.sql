-- uses: request_texts, text_labels, routed_requests
SELECT request_id, status, model_name AS model_used, input_ingredients_string,
    cluster AS predicted_cluster
FROM routed_requests LEFT JOIN text_labels USING (model_name, text)

-- uses: request_texts, known_terms, routed_requests
SELECT model_name, term, count(*) AS requests,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM routed_requests JOIN text_terms USING (text) ANTI JOIN known_terms USING (model_name, term)
WHERE status = 'ok'
GROUP BY model_name, term
